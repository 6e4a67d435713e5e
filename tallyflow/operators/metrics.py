"""The consumer's per-batch aggregates in three general forms.

* ``filtered_count``: rows with an exact outcome value, counted per key
  (deposit_by_job, deposit_by_marital, deposit_by_education).
* ``rate_by``: all rows per key, the rows with the outcome, and their ratio
  (yes_rate_by_contact, yes_rate_by_month).
* ``cross_count``: frequency of every key combination present
  (deposit_by_housing, cross_count_loan_deposit).

The same functions serve a whole table and one micro-batch. A null key is its
own group; a key with no matching rows is absent rather than zero. Every form
is a hash aggregate with a map-side partial step, so a hot key is combined
before the shuffle and never lands whole on one task.

``partial_logs`` computes all five consumer logs of one micro-batch in a single
scan and a single shuffle (grouping sets) instead of five.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.codec import outcome_flag, ratio
from ..schemas import LOG_SCHEMAS, OUTCOME, YES


def filter_outcome(df: DataFrame, column: str = OUTCOME, value: str = YES) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly: case-sensitive, untrimmed; null fails."""
    return df.where(F.col(column) == F.lit(value))


def filtered_count(df: DataFrame, key: str, outcome: str = OUTCOME, value: str = YES,
                   measure: str = "nb_depots") -> DataFrame:
    """Count of rows with the outcome value, per distinct key."""
    return (filter_outcome(df, outcome, value)
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(measure)))


def rate_by(df: DataFrame, key: str, outcome: str = OUTCOME, value: str = YES) -> DataFrame:
    """Per key: all rows (``total``), rows with the outcome (``yes_count``) and their ratio."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(outcome_flag(outcome, value)).cast("bigint").alias("yes_count"))
            .withColumn("yes_rate", ratio("yes_count", "total")))


def cross_count(df: DataFrame, keys: Sequence[str], measure: str = "nb") -> DataFrame:
    """Frequency of every key combination present; null is a value in any position."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))


# The five consumer logs: name -> (grouping keys, kind).
LOG_FORMS = {
    "deposit_by_job": (("job",), "filtered"),
    "deposit_by_marital": (("marital",), "filtered"),
    "deposit_by_education": (("education",), "filtered"),
    "yes_rate_by_contact": (("contact",), "rate"),
    "deposit_by_housing": (("housing", "deposit"), "cross"),
}


def partial_logs(batch: DataFrame, outcome: str = OUTCOME, value: str = YES, by: Sequence[str] = ()) -> DataFrame:
    """All five partial logs of one batch, or of each group of the columns ``by``, in one aggregate.

    Returns a long table with ``log`` (the log name), the union of the key
    columns, ``n`` (rows) and ``n_yes`` (rows with the outcome). ``grouping()``
    tells which log a row belongs to, so a real null key stays distinct from a
    column that is not part of that grouping set.
    """
    keys = ["job", "marital", "education", "contact", "housing", "deposit"]
    sets = [[*by, *k] for k, _ in LOG_FORMS.values()]
    flagged = batch.select(*by, *[F.col(k) for k in keys],
                           outcome_flag(outcome, value).alias("_yes"))
    agg = flagged.groupingSets(sets, *by, *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_yes").cast("bigint").alias("n_yes"),
        *[F.grouping(k).alias(f"_g_{k}") for k in ("job", "marital", "education", "contact", "housing")],
    )
    log = (F.when(F.col("_g_job") == 0, F.lit("deposit_by_job"))
           .when(F.col("_g_marital") == 0, F.lit("deposit_by_marital"))
           .when(F.col("_g_education") == 0, F.lit("deposit_by_education"))
           .when(F.col("_g_contact") == 0, F.lit("yes_rate_by_contact"))
           .otherwise(F.lit("deposit_by_housing")))
    return agg.select(*by, log.alias("log"), *keys, "n", "n_yes")


def log_rows(partials: DataFrame, log: str, batch_id: Column | None = None) -> DataFrame:
    """Rows of one log, in its stored column order, from ``partial_logs`` output."""
    keys, kind = LOG_FORMS[log]
    rows = partials.where(F.col("log") == log)
    bid = (batch_id if batch_id is not None else F.lit(None)).cast("bigint").alias("batch_id")
    if kind == "filtered":
        out = rows.where(F.col("n_yes") > 0).select(bid, *keys, F.col("n_yes").alias("nb_depots"))
    elif kind == "rate":
        out = rows.select(bid, *keys, F.col("n").alias("total"), F.col("n_yes").alias("yes_count"),
                          ratio("n_yes", "n").alias("yes_rate"))
    else:
        out = rows.select(bid, *keys, F.col("n").alias("nb"))
    schema = LOG_SCHEMAS[log]
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
