"""Reports that merge the per-batch partial logs into dashboard numbers.

The logs hold one row per group per micro-batch, so every report first sums
the additive measures (counts) per key and only then derives ratios, shares and
orderings. Rates stored per batch are never added or averaged, which keeps the
results independent of where batch boundaries fell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.codec import format_count, ratio
from ..schemas import NO, YES
from .numbering import global_positions


def raw_row_total(raw: DataFrame) -> DataFrame:
    """Rows in the raw table, as a count and as text with thousands separators."""
    n = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    return n.select("n_rows", format_count("n_rows").alias("n_rows_text"))


def merged_totals(log: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum of ``measure`` per key over every stored row; a null key is its own group."""
    return log.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))


def job_totals(log: DataFrame, key: str = "job") -> DataFrame:
    """Total yes outcomes per job across all batches."""
    return merged_totals(log, [key], "nb_depots")


def share_of_total(log: DataFrame, key: str, measure: str = "nb_depots") -> DataFrame:
    """Total per key and its share of the grand total.

    The grand total is a scalar subquery, one partially combined sum over the log,
    so no task gathers the totals of all keys.
    """
    totals = merged_totals(log, [key], measure)
    grand = log.agg(F.sum(measure)).scalar()
    return totals.withColumn("share", ratio(F.col(measure), grand))


def contact_rate(log: DataFrame, key: str = "contact") -> DataFrame:
    """Pooled rate per key: summed yes counts over summed totals."""
    return (log.groupBy(key)
            .agg(F.sum("total").cast("bigint").alias("total"),
                 F.sum("yes_count").cast("bigint").alias("yes_count"))
            .withColumn("yes_rate", ratio("yes_count", "total")))


def job_ranking(log: DataFrame, key: str = "job") -> DataFrame:
    """Jobs by total yes outcomes, largest first; ties by job (code point order, null last)."""
    totals = job_totals(log, key)
    ranked = global_positions(totals, [F.col("nb_depots").desc(), F.col(key).asc_nulls_last()])
    return ranked.select("position", key, "nb_depots")


def housing_totals(log: DataFrame, keys: Sequence[str] = ("housing", "deposit")) -> DataFrame:
    """Partial counts summed per (housing, deposit); rows with a null key are dropped."""
    kept = log.dropna(subset=list(keys))
    return merged_totals(kept, list(keys), "nb")


def housing_pivot(log: DataFrame, values: Sequence[str] = (NO, YES), row_key: str = "housing",
                  column_key: str = "deposit", names: Sequence[str] | None = None) -> DataFrame:
    """One row per housing value, one count column per listed outcome; a missing cell is 0.

    Outcome spellings not in ``values`` count in no column, but their housing
    value still gets a row. Columns are called by their outcome, or by ``names``.
    """
    totals = housing_totals(log, (row_key, column_key))
    cells = [F.sum(F.when(F.col(column_key) == F.lit(v), F.col("nb")).otherwise(F.lit(0)))
             .cast("bigint").alias(n) for v, n in zip(values, names or values)]
    return totals.groupBy(row_key).agg(*cells)


def column_names(values: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each value: the value itself, numbered (``YES_2``) where only letter case sets it apart.

    Spark treats names that differ in case as equal. Values keep their order, so the
    same values always get the same names.
    """
    used, names = {t.lower() for t in taken}, []
    for value in values:
        name, n = value, 1
        while name.lower() in used:
            n += 1
            name = f"{value}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def housing_pivot_discovered(log: DataFrame, row_key: str = "housing", column_key: str = "deposit") -> DataFrame:
    """Pivot whose columns are all outcome values found in the log, by code point (see ``column_names``)."""
    found = log.where(F.col(row_key).isNotNull() & F.col(column_key).isNotNull()).select(column_key).distinct()
    # The values become columns, so the driver has to know them.
    values = sorted(r[0] for r in found.collect())
    if not values:
        return housing_totals(log, (row_key, column_key)).select(row_key).distinct()
    return housing_pivot(log, values, row_key, column_key, column_names(values, [row_key]))


def rate_aggregation_audit(log: DataFrame, key: str = "contact") -> DataFrame:
    """Pooled rate next to the sum and the mean of stored per-batch rates."""
    return (log.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 ratio(F.sum("yes_count"), F.sum("total")).alias("pooled_rate"),
                 F.sum("yes_rate").alias("sum_of_rates"))
            .withColumn("mean_of_rates", ratio("sum_of_rates", "n_rows")))


def partial_logs_consistency(job: DataFrame, marital: DataFrame, education: DataFrame,
                             contact: DataFrame, housing: DataFrame) -> DataFrame:
    """Per batch_id, the totals and yes counts each log implies, and whether they agree.

    The five logs are brought to one long shape and summed in a single
    aggregate, so no join between logs is needed.
    """
    cols = ["contact_total", "housing_total", "contact_yes", "housing_yes", "job_yes",
            "marital_yes", "education_yes"]

    def shaped(df: DataFrame, **measures) -> DataFrame:
        return df.where(F.col("batch_id").isNotNull()).select(
            "batch_id", *[(measures[c] if c in measures else F.lit(0)).cast("bigint").alias(c) for c in cols])

    long = (shaped(contact, contact_total=F.col("total"), contact_yes=F.col("yes_count"))
            .unionByName(shaped(housing, housing_total=F.col("nb"),
                                housing_yes=F.when(F.col("deposit") == F.lit(YES), F.col("nb")).otherwise(0)))
            .unionByName(shaped(job, job_yes=F.col("nb_depots")))
            .unionByName(shaped(marital, marital_yes=F.col("nb_depots")))
            .unionByName(shaped(education, education_yes=F.col("nb_depots"))))
    sums = long.groupBy("batch_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    consistent = ((F.col("contact_total") == F.col("housing_total"))
                  & (F.col("contact_yes") == F.col("housing_yes"))
                  & (F.col("contact_yes") == F.col("job_yes"))
                  & (F.col("contact_yes") == F.col("marital_yes"))
                  & (F.col("contact_yes") == F.col("education_yes")))
    return sums.withColumn("consistent", consistent)


def retried_batches(log: DataFrame, key: str = "contact") -> DataFrame:
    """Batches whose rows were appended more than once: a group stored twice in one batch."""
    per_group = (log.where(F.col("batch_id").isNotNull())
                 .groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_c")))
    return (per_group.groupBy("batch_id")
            .agg(F.max("_c").cast("bigint").alias("copies"), F.sum("_c").cast("bigint").alias("n_rows"))
            .where(F.col("copies") > 1))
