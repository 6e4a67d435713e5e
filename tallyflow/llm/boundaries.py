"""Token ids of a corpus as one long array, with Elias-Fano coded document boundaries.

The documents' ids lie one after another in ascending ``doc_id`` order, cut into
shards of whole documents. A shard stores where its documents end as an Elias-Fano
sequence: the low bits of each end packed side by side, the high bits in unary, and
the place of every 256th document in the unary part, so that ``select`` finds one
document's offset without reading the others. That takes about two bits a document
more than the low bits, where a table of 64-bit offsets takes 64.

A shard is one row of a Parquet table, so any store that Spark writes to will do:

=============  =======================================================================
part, shard    order of the shards: by ``part``, then by ``shard``
n_docs         documents in it
n_tokens       ids in it, end ids included
doc_ids        the documents' ids, in order
ids            all token ids, little-endian unsigned 32-bit or, if all fit, 16-bit
id_bytes       2 or 4
low_bits       width of the low part of an end
low, high      the packed low parts, and the unary high parts (first bit lowest)
samples        bit position in ``high`` of every 256th document
=============  =======================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyflow.llm.tokens import encoder, tokenizer_file
from tallyflow.session import work_dir

END_ID = 2
SHARD_TOKENS = 4_000_000
SAMPLE_EVERY = 256
SHARD_SCHEMA = ("part int, shard int, n_docs long, n_tokens long, doc_ids array<long>, ids binary, id_bytes int, "
                "low_bits int, low binary, high binary, samples array<long>")


@dataclass
class Boundaries:
    """An ascending sequence of ends in Elias-Fano form."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, ends: np.ndarray) -> "Boundaries":
        n = len(ends)
        low_bits = max(0, int(ends[-1] // n).bit_length() - 1) if n else 0
        bits = (ends[:, None] >> np.arange(low_bits)) & 1
        ones = (ends >> low_bits) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(unary, bitorder="little"), ones[::SAMPLE_EVERY])

    def _low(self, i: int) -> int:
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return chunk >> first % 8 & (1 << self.low_bits) - 1

    def select(self, i: int) -> int:
        """The end of document ``i``, from the nearest sample before it."""
        at = int(self.samples[i // SAMPLE_EVERY])
        left = i % SAMPLE_EVERY
        first = at // 8 * 8
        window = 64
        while True:
            bits = np.flatnonzero(np.unpackbits(self.high[first // 8:first // 8 + window], bitorder="little")) + first
            bits = bits[bits >= at]
            if len(bits) > left:
                return int(bits[left] - i) << self.low_bits | self._low(i)
            window *= 4

    def all(self) -> np.ndarray:
        """Every end, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.count) << self.low_bits) + low


def _shard(part: int, number: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> dict:
    ends, flat = np.cumsum(np.concatenate(lengths)), np.concatenate(ids)
    width = 2 if flat.max() < 1 << 16 else 4
    code = Boundaries.of(ends)
    return {"part": part, "shard": number, "n_docs": len(ends), "n_tokens": len(flat), "doc_ids": doc_ids,
            "ids": flat.astype(f"<u{width}").tobytes(), "id_bytes": width, "low_bits": code.low_bits,
            "low": code.low.tobytes(), "high": code.high.tobytes(), "samples": code.samples}


def with_end(lengths: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and ids of texts after each text has got an end id."""
    return lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                    shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write the id array in ascending ``doc_id`` order to ``path``.

    A null text counts as empty: its document holds the end id alone. Null doc_ids
    come first; documents with equal doc_ids stand together in either order. Other
    columns are ignored, and an empty table gives a table without shards.
    """
    file = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        names, lengths, ids, size = [], [], [], 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, n, values in encoder(file).encode(batch["text"]):
                n, flat = with_end(n, values[0], end_id)
                names += doc_ids[first:first + len(n)]
                lengths.append(n)
                ids.append(flat)
                size += len(flat)
                if size >= shard_tokens:
                    yield pa.RecordBatch.from_pylist([_shard(part, number, names, lengths, ids)], schema)
                    names, lengths, ids, size, number = [], [], [], 0, number + 1
        if names:
            yield pa.RecordBatch.from_pylist([_shard(part, number, names, lengths, ids)], schema)

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("id_bytes", pa.int32()),
                        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
                        ("samples", pa.list_(pa.int64()))])
    # The row number keeps apart rows that share a doc_id, so ranges stay even.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row").drop("_row")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def shard_boundaries(shard: dict) -> Boundaries:
    """The boundaries that a shard row (as a dict) holds."""
    return Boundaries(shard["n_docs"], shard["low_bits"], np.frombuffer(shard["low"], np.uint8),
                      np.frombuffer(shard["high"], np.uint8), np.asarray(shard["samples"], np.int64))


def document_ids(shard: dict, i: int) -> np.ndarray:
    """Token ids of the ``i``-th document of a shard row, found through ``select``."""
    bounds = shard_boundaries(shard)
    first = bounds.select(i - 1) if i else 0
    return np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")[first:bounds.select(i)]


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start in the whole array, n_tokens and ids_crc32.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ends = shard_boundaries(shard).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(ends), shard["part"], np.int32), "shard": np.full(len(ends), shard["shard"], np.int32),
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()), "place": starts, "n_tokens": ends - starts,
                    "ids_crc32": pa.array(sums, pa.int64())})

    # Starts of parts from a running sum over one row per part, starts of shards within their part.
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda order: Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before("part")), F.lit(0)).alias("_part_start"))
    inner = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("_shard_start", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0))).drop("n_tokens")
              .join(parts, "part"))
    found = shards.select("part", "shard", "n_docs", "doc_ids", "ids", "id_bytes", "low_bits", "low", "high", "samples")
    found = found.mapInArrow(unpack, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("_part_start") + F.col("_shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and report each document's place in them."""
    path = work_dir(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_boundaries(spark, path)
