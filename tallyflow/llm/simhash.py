"""SimHash near-duplicates: documents whose fingerprints differ in at most four bits.

With four differing bits over three segments of a fingerprint, some segment has at
most one. So each distinct fingerprint is indexed by its three segments, and by each
segment with one bit taken out. Fingerprints that share an entry are compared; those
that are near are linked. Of a group of many near fingerprints in one entry only a
spanning tree is handed on, never all pairs. Components of the links are the groups.

Random fingerprints share entries too, ever more of them in larger tables. For those
there are longer entries: of five segments, some two together have at most one
differing bit. They give the same links from more entries with fewer chance meetings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tallyflow.llm.components import components
from tallyflow.llm.scratch import aside, stored

SHINGLE_WORDS = 4
HASH_SEED = 42
MOST_BITS = 4
#: What the index entries hold: segments of a fingerprint, each as its first bit and width.
SHORT_KEYS = (((0, 21),), ((21, 21),), ((42, 22),))
LONG_KEYS = tuple(combinations(((0, 13), (13, 13), (26, 13), (39, 13), (52, 12)), 2))
#: A key that holds more than this part of all rows is joined apart from the others.
LARGE_PART = 1 / 10_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; bit ``b`` is set if it is in over half of their hashes.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is
    one shingle, and one without words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(x), HASH_SEED) for x in shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``_fp``, the fingerprint of the whole text as a signed long; a null text counts as empty."""
    names, place = [*docs.columns, "_fp"], docs.columns.index("text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py() or "", words) for x in batch.column(place)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], names)

    return docs.mapInArrow(compute, StructType([*docs.schema.fields, StructField("_fp", LongType())]))


def signatures(prints: DataFrame, segments: tuple = SHORT_KEYS) -> DataFrame:
    """Index entries ``key`` of each ``fp``: every item of ``segments``, whole and with each of its bits taken out.

    An entry names its item, the bit taken out (63: none) and the bits that remain.
    """
    keys = []
    for number, parts in enumerate(segments):
        held, width = F.lit(0).cast("long"), 0
        for first, bits in parts:
            segment = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << bits) - 1))
            held, width = held + F.shiftleft(segment, width), width + bits
        for bit in (63, *range(width)):
            kept = held if bit == 63 else held.bitwiseAND(F.lit((1 << width) - 1 - (1 << bit)))
            keys.append(kept + F.lit((number * 64 + bit) << 26))
    return prints.select("fp", F.explode(F.array(*keys)).alias("key"))


def near_in_group(prints: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected within a group: each print with the one it was reached from."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= most_bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield from ((int(at), int(x)) for x in found)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, segments: tuple = SHORT_KEYS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``most_bits`` (4 or fewer) of each other."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys and prints of sorted rows, cut only between keys."""
        keys, values = [], []
        for batch in batches:
            key, value = batch["key"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            if not len(key):
                continue
            if key[0] != key[-1]:
                cut = int(np.searchsorted(key, key[-1]))
                yield np.concatenate([*keys, key[:cut]]), np.concatenate([*values, value[:cut]])
                keys, values, key, value = [], [], key[cut:], value[cut:]
            keys.append(key)
            values.append(value)
        if keys:
            yield np.concatenate(keys), np.concatenate(values)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, value in groups(batches):
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            size = np.diff(np.r_[first, len(key)])
            pairs = first[size == 2]
            pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= most_bits]
            links = [(value[pairs], value[pairs + 1])]
            for a, n in zip(first[size > 2], size[size > 2]):
                if found := list(near_in_group(value[a:a + n], most_bits)):
                    links.append(np.array(found, np.uint64).T)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in links]).view(np.int64)) for i in (0, 1)], ["a", "b"])

    entries = signatures(prints, segments).repartition("key").sortWithinPartitions("key")
    return entries.mapInArrow(link, "a long, b long")


def with_large_keys(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``found``, which has one row for each ``key`` and in ``n`` how many of ``rows`` have it.

    Rows of a key with more than ``LARGE_PART`` of them all would fill one task of a
    shuffle. There are at most 10,000 such keys in any table, so they are broadcast.
    """
    found, least = stored(found, "keys"), rows.count() * LARGE_PART
    large = found.where(F.col("n") > least)
    first = rows.join(F.broadcast(large), key)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(found.where(F.col("n") <= least), key)
    return first.unionByName(rest).drop("n")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    segments: tuple = SHORT_KEYS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the least doc_id that a chain of links reaches.

    Empty and null texts share fingerprint 0 and so one group. Repeated rows and ids
    are rows of their own; a null doc_id never names a group unless all of it are null.
    Other columns are ignored; an empty table gives no rows. ``LONG_KEYS`` as
    ``segments`` suit tables of billions of different texts; the groups are the same.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(fingerprints(rows, words).select("doc_id", F.col("_fp").alias("fp")), "fingerprints")
    rooted = rooted_prints(prints, F.min("doc_id"), most_bits, segments)
    groups = rooted.groupBy("root").agg(F.min("found").alias("component_id"), F.count("fp").alias("n"))
    named = with_large_keys(rooted.select("fp", "root", F.col("n").alias("documents")), groups, "root")
    return with_large_keys(prints, named.select("fp", "component_id", F.col("documents").alias("n")), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def rooted_prints(prints: DataFrame, chosen: Column, most_bits: int = MOST_BITS, segments: tuple = SHORT_KEYS) -> DataFrame:
    """Each distinct ``fp`` with its group's ``root``, its number of rows ``n`` and the aggregate ``chosen`` over them, ``found``."""
    least = stored(prints.groupBy("fp").agg(chosen.alias("found"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    roots = components(near_links(least.select("fp"), most_bits, segments))
    return stored(least.join(roots, least["fp"] == roots["node"], "left").select(
        "fp", "found", "n", F.coalesce("root", "fp").alias("root")), "rooted-fingerprints")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                      segments: tuple = SHORT_KEYS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the least doc_id (null last)."""
    docs, restore = aside(docs, ("doc_id", "text"))
    rows = stored(fingerprints(docs, words).withColumn("_row", F.monotonically_increasing_id()), "fingerprinted")
    # Of equal doc_ids the first row stays.
    order = F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", "_row")
    rooted = rooted_prints(rows.select(F.col("_fp").alias("fp"), "doc_id", "_row"), F.min(order), most_bits, segments)
    chosen = rooted.groupBy("root").agg(F.min("found").alias("found")).select(F.col("found._row").alias("_row"))
    return restore(rows.join(chosen, "_row", "left_semi"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
