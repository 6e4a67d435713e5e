"""Dense row numbering, chunk planning and chunk slicing.

``monotonically_increasing_id`` is not dense: partition ``p`` starts at
``p * 2**33``, so treating it as ``0..N-1`` drops rows once the input has more
than one partition. ``dense_row_id`` numbers rows ``0..N-1`` exactly, in the
order of a (group, sequence) key such as (source_file, line_no) or
(partition, offset), without sending all rows to one task:

1. Rows are cut into buckets of ``bucket_size`` consecutive sequence values
   within their group. Counting rows per bucket is a partial aggregate.
2. Bucket start offsets are running sums over the bucket counts: over groups
   (one small window over the count table) and over the buckets of a group.
3. Each row gets ``bucket start + row_number() within its bucket``. The window
   is partitioned by bucket, so no task holds more than one bucket's rows,
   however large one file or topic partition is.

The result depends only on the data, never on how it is partitioned, so a task
lost and rerun on another executor produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BUCKET = 1 << 16
CHUNK_SIZE = 1000


def _bucket_of(seq: str, bucket_size: int) -> Column:
    # Floor division that stays exact for any 64-bit value.
    return F.expr(f"(`{seq}` - pmod(`{seq}`, {int(bucket_size)})) div {int(bucket_size)}").cast("bigint")


def bucket_offsets(df: DataFrame, group: str, seq: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per (group, bucket) with its row count and the row id of its first row."""
    counts = (df.select(F.col(group).alias("_g"), _bucket_of(seq, bucket_size).alias("_b"))
              .groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n")))
    per_group = counts.groupBy("_g").agg(F.sum("_n").alias("_gn"))
    # Running sum over the (few) groups: one row per file or topic partition.
    group_start = per_group.select(
        "_g",
        (F.coalesce(F.sum("_gn").over(Window.orderBy(F.col("_g").asc_nulls_first())
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("_gs"))
    in_group = counts.withColumn(
        "_bs", F.coalesce(F.sum("_n").over(Window.partitionBy("_g").orderBy("_b")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (in_group.join(group_start, in_group["_g"].eqNullSafe(group_start["_g"]))
            .select(in_group["_g"], "_b", "_n", (F.col("_gs") + F.col("_bs")).cast("bigint").alias("_start")))


def dense_row_id(df: DataFrame, group: str, seq: str, id_col: str = "row_id",
                 bucket_size: int = DEFAULT_BUCKET, id_range: tuple[int, int] | None = None,
                 offsets: DataFrame | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 0..N-1 by (group, seq); rows equal in both may take either order.

    With ``id_range=(lo, hi)`` only rows whose id falls in ``[lo, hi)`` are
    returned, and only the buckets that overlap the range are numbered. With stored
    ``offsets`` of these rows (see ``bucket_offsets``) they aren't counted again.
    """
    stored = offsets is not None
    if not stored:
        offsets = bucket_offsets(df, group, seq, bucket_size)
    if id_range is not None:
        lo, hi = id_range
        offsets = offsets.where((F.col("_start") < F.lit(hi)) & (F.col("_start") + F.col("_n") > F.lit(lo)))
    # Plain equality on these keys lets the window below reuse the join's partitioning.
    kind = df.schema[group].dataType
    plain = lambda g: (F.coalesce(g, F.lit("0").cast(kind)).alias("_k"), g.isNull().alias("_none"))
    keyed = df.select("*", *plain(F.col(group)), _bucket_of(seq, bucket_size).alias("_b"))
    starts = offsets.select(*plain(F.col("_g")), "_b", "_start")
    # Equi-join on (group, bucket); the bucket table is small, so adaptive
    # execution broadcasts it once its measured size is under the threshold.
    joined = keyed.join(starts, ["_k", "_none", "_b"])
    bucket = ["_k", "_none", "_b"]
    if stored:
        # Each bucket has a start of its own, which stands for its group too: the shuffled rows need no more.
        joined, bucket = joined.drop(group, *bucket), ["_start"]
    w = Window.partitionBy(*bucket).orderBy(F.col(seq))
    numbered = joined.withColumn(id_col, (F.col("_start") + F.row_number().over(w) - 1).cast("bigint"))
    if stored:
        numbered = numbered.join(offsets.select(F.col("_g").alias(group), "_start"), "_start")
    out = numbered.select(*df.columns, id_col)
    if id_range is not None:
        out = out.where((F.col(id_col) >= F.lit(id_range[0])) & (F.col(id_col) < F.lit(id_range[1])))
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: every row counted, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def chunk_id(row_id: str = "row_id", size: int = CHUNK_SIZE) -> Column:
    """Chunk of a dense row id: ``row_id div size``."""
    return F.expr(f"`{row_id}` div {int(size)}").cast("bigint")


def chunk_plan(numbered: DataFrame, size: int = CHUNK_SIZE, row_id: str = "row_id") -> DataFrame:
    """One row per chunk: its id, row count and first and last row id. No rows for empty input."""
    return (numbered.select(chunk_id(row_id, size).alias("chunk_id"), F.col(row_id))
            .groupBy("chunk_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(row_id).alias("first_row_id"),
                 F.max(row_id).alias("last_row_id")))


def total_rows(df: DataFrame) -> int:
    """Number of rows as a driver-side integer (one aggregate, no data moved)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def chunk_slice(df: DataFrame, group: str, seq: str, index: int, size: int = CHUNK_SIZE,
                bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Rows of chunk ``index`` (``index*size <= row_id < (index+1)*size``), without the id."""
    lo, hi = index * size, (index + 1) * size
    return dense_row_id(df, group, seq, "_row_id", bucket_size, id_range=(lo, hi)).drop("_row_id")


def last_chunk_index(df: DataFrame, size: int = CHUNK_SIZE) -> int:
    """Index of the last chunk, ``ceil(N/size) - 1`` (-1 for empty input)."""
    n = total_rows(df)
    return -(-n // size) - 1


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "position") -> DataFrame:
    """Add a 1-based position in a total order without a single-partition window.

    The frame is range-partitioned and sorted; each row's place inside its
    partition comes from ``monotonically_increasing_id`` and each partition's
    start from a running sum over the small table of partition sizes. The
    sorted frame is checkpointed to the shared folder first, so both passes see
    the same partitions even if an executor is lost in between. The order must
    be total (break ties with a key) for positions to be reproducible.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    sizes = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    joined = tagged.join(starts, part == starts["_p"])
    return joined.withColumn(pos_col, (F.col("_start") + local + 1).cast("int")).drop("_mid", "_p", "_start")
