"""How far two sets of contact records differ, field by field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ..schemas import INT_FIELDS, TEXT_FIELDS

#: Integer values whose counts are put in order by one task.
BUCKET = 1 << 16


def _counts(rows: DataFrame, fields: Sequence[str], side: str, other: str) -> DataFrame:
    """How often each field has each value, as a column ``side``."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    return rows.select(cells.alias("c")).groupBy("c.field", "c.value").agg(F.count(F.lit(1)).alias(side)).withColumn(
        other, F.lit(0).cast("bigint"))


def _both(left: DataFrame, right: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field``, ``value`` and its count on either side."""
    return _counts(left, fields, "n_left", "n_right").unionByName(_counts(right, fields, "n_right", "n_left")).groupBy(
        "field", "value").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))


def drift(left: DataFrame, right: DataFrame, text_fields: Sequence[str] = tuple(TEXT_FIELDS),
          int_fields: Sequence[str] = tuple(INT_FIELDS)) -> DataFrame:
    """``field``, ``drift`` (0: alike, 1: nothing in common) and the share of nulls on both sides.

    Text: half the sum of the differences between the shares of each value, null being one.
    Integers: the largest difference between the shares of non-null values up to some number;
    null if a side has none. Counts are combined before they are shuffled, and running sums
    go over one bucket of values at a time.
    """
    sizes = lambda n: F.sum(n).cast("double")
    null = lambda n: F.sum(F.when(F.col("value").isNull(), F.col(n)).otherwise(0))
    nulls = [F.try_divide(null(n), sizes(n)).alias(a) for n, a in (("n_left", "nulls_left"), ("n_right", "nulls_right"))]

    texts = _both(left, right, text_fields)
    totals = texts.groupBy("field").agg(sizes("n_left").alias("all_left"), sizes("n_right").alias("all_right"), *nulls)
    apart = F.abs(F.try_divide("n_left", "all_left") - F.try_divide("n_right", "all_right"))
    of_texts = texts.join(totals, "field").groupBy("field").agg(
        (F.sum(apart) / 2).alias("drift"), F.first("nulls_left").alias("nulls_left"), F.first("nulls_right").alias("nulls_right"))

    numbers = _both(left, right, int_fields)
    shares = numbers.groupBy("field").agg(*nulls)
    known = numbers.where(F.col("value").isNotNull()).withColumn("bucket", F.floor(F.col("value") / BUCKET))
    buckets = known.groupBy("field", "bucket").agg(F.sum("n_left").alias("in_left"), F.sum("n_right").alias("in_right"))
    before = Window.partitionBy("field").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("field")
    for side in ("left", "right"):
        buckets = buckets.withColumn(f"below_{side}", F.coalesce(F.sum(f"in_{side}").over(before), F.lit(0))).withColumn(
            f"all_{side}", F.sum(f"in_{side}").over(whole))
    upto = Window.partitionBy("field", "bucket").orderBy("value")
    share = lambda side: F.try_divide(F.col(f"below_{side}") + F.sum(f"n_{side}").over(upto), F.col(f"all_{side}").cast("double"))
    steps = known.join(buckets, ["field", "bucket"]).select("field", F.abs(share("left") - share("right")).alias("apart"))
    of_numbers = shares.join(steps.groupBy("field").agg(F.max("apart").alias("drift")), "field", "left").select(
        "field", "drift", "nulls_left", "nulls_right")
    return of_texts.unionByName(of_numbers)
