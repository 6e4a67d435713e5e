"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter first
piece. What matters for packing is then only how many pieces have each length, a
table of at most ``capacity`` rows. ``plan`` works on those counts: for the longest
length left it looks up, in an index of sums, which single length, pair or triple of
lengths fills the rest of the sequence exactly, and uses that combination as often as
the counts allow; lengths without such a complement are packed best-fit, longest
first. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyflow.llm.boundaries import END_ID, with_end
from tallyflow.llm.scratch import stored
from tallyflow.llm.tokens import encoder, tokenizer_file

CAPACITY = 1024
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                  end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, with the task (``block``) that cut them and a ``rank`` within block and length."""
    file = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for first, n, values in encoder(file).encode(batch["text"]):
                n, ids = with_end(n, values[0], end_id)
                ids = ids.astype("<u4")
                pieces = -(-n // capacity)
                doc = np.repeat(np.arange(len(n)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                opening = n - (pieces - 1) * capacity
                start = np.where(number == 0, 0, opening[doc] + (number - 1) * capacity)
                length = np.where(number == 0, opening[doc], capacity)
                place = np.cumsum(length) - length
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
                rank += seen[length]
                seen += counts
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.take(pa.array(doc + first)), "piece": number.astype(np.int32), "start": start,
                    "length": length,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:a + b]) for a, b in zip(place, length)], pa.int64()),
                    "block": np.full(len(doc), block, np.int32), "rank": rank})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, f"{PIECES}, block int, rank long")


class SumIndex:
    """Single lengths, pairs and triples by their sum, as long as ``counts`` has pieces for them.

    Counts only fall, so a combination that can't be had any more is taken out for good
    when a search meets it.
    """

    def __init__(self, counts: np.ndarray):
        self.counts, self.capacity = counts, len(counts) - 1
        self.lengths = np.flatnonzero(counts).tolist()
        self.pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for longer in self.lengths:
            for shorter in self.lengths:
                if shorter > longer or longer + shorter >= self.capacity:
                    break
                self.pairs[longer + shorter].append((longer, shorter))
        #: By sum of three: the lengths that a pair completes, filled when a sum is first asked for.
        self.triples: dict[int, list[int]] = {}

    def _available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def _pair(self, total: int, used: tuple[int, ...]) -> tuple[int, int] | None:
        held = self.pairs.get(total, [])
        for at in range(len(held) - 1, -1, -1):
            if not self._available(held[at]):
                del held[at]
            elif self._available((*used, *held[at])):
                return held[at]
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill a sequence beside ``length``, the longest first."""
        gap = self.capacity - length
        if self._available((length, gap)):
            return (gap,)
        if two := self._pair(gap, (length,)):
            return two
        if gap not in self.triples:
            self.triples[gap] = [x for x in self.lengths if self.pairs.get(gap - x)]
        held = self.triples[gap]
        for at in range(len(held) - 1, -1, -1):
            longest = held[at]
            if self._available((length, longest)) and (two := self._pair(gap - longest, (length, longest))):
                return (longest, *two)
            if not self.counts[longest] or not self.pairs[gap - longest]:
                del held[at]
        return None


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, number of such sequences)`` that use up every piece once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    patterns: list[tuple[tuple[int, ...], int]] = []
    rest: list[tuple[int, int]] = []
    if counts[capacity]:
        patterns.append(((capacity,), int(counts[capacity])))
        counts[capacity] = 0
    index = SumIndex(counts)
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            found = index.complement(length)
            if not found:
                rest.append((length, int(counts[length])))
                counts[length] = 0
                break
            times = min(int(counts[x]) // k for x, k in Counter((length, *found)).items())
            patterns.append(((length, *found), times))
            for x in (length, *found):
                counts[x] -= times
    return patterns + _best_fit(rest, capacity)


def _best_fit(lengths: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over ``(length, count)``, for all pieces of a length at once."""
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in lengths:
        while n:
            room = min((r for r, held in bins.items() if r >= length and held), default=capacity)
            inside, times = bins[room].pop() if bins[room] else ((), n)
            each = min(room // length, n)
            used = min(times, n // each)
            bins[room - each * length].append((inside + (length,) * each, used))
            if inside and times > used:
                bins[room].append((inside, times - used))
            n -= used * each
    return [x for held in bins.values() for x in held]


def places(patterns: list[tuple[tuple[int, ...], int]], capacity: int = CAPACITY) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), in order: where the pieces of a length go."""
    taken, sequence, rows = Counter(), 0, []
    for inside, times in patterns:
        offset = 0
        for length in inside:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: its sequence and its offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null
    or empty text is a piece of one end id. Rows with equal or null doc_ids are packed
    like others; other columns are ignored; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity), "pieces")
    counts = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("_n"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    table = places(plan(lengths, capacity), capacity)
    # One number orders places by length and rank, so that a single search finds a piece's place.
    most = max(lengths.values(), default=0) + 1
    keys = table[:, 0] * most + table[:, 1]

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() * most + rank, side="right") - 1
            out = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(out | {"sequence_id": table[at, 2] + rank - table[at, 1],
                                                    "offset": table[at, 3]})

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(starts, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("_before"))
    return ranked.mapInArrow(put, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
