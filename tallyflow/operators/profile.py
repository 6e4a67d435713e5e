"""Data profiles of the contact fields: spellings, distinct counts, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..schemas import CONTACT_FIELDS, TEXT_FIELDS


def text_field_profile(df: DataFrame, fields: Sequence[str] = tuple(TEXT_FIELDS)) -> DataFrame:
    """Rows per (field, exact stored value); null is a value. Sums to the row count per field."""
    long = df.select(*fields).unpivot([], list(fields), "field", "value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_per_field(df: DataFrame, fields: Sequence[str] = tuple(CONTACT_FIELDS),
                              log_entries: int = 13) -> DataFrame:
    """Distinct non-null values per field, from one theta sketch per field in a single aggregate.

    A sketch keeps up to ``2 ** log_entries`` hashes and is exact below that; beyond,
    its standard error is about 1.1% with 13. An empty table gives 0 for every field.
    """
    counts = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(F.col(f).cast("string"), log_entries)).alias(f)
                      for f in fields])
    return counts.select(*[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in fields]).unpivot(
        [], list(fields), "field", "n_distinct")


def approx_quantiles_by(df: DataFrame, key: str, value: str,
                        probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                        names: Sequence[str] = ("q25", "q50", "q75"),
                        accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per ``key`` (null key is a group).

    ``percentile_approx`` keeps a mergeable sketch per group, so a group with
    most of the rows is summarised map-side instead of sorted on one task; each
    quantile is a value that occurs in the group, within ``1/accuracy`` of rank.
    """
    kept = df.where(F.col(value).isNotNull())
    agg = kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
