"""Compare the partial logs with the raw table, group by group.

The logs only ever add up, so a batch stored twice or lost shows as a difference to
what the raw table gives for the same group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..schemas import YES
from .metrics import LOG_FORMS, partial_logs

GROUP = ["log", "label", "series"]


def log_figures(log: DataFrame, name: str) -> DataFrame:
    """Rows of one stored log as ``log``, ``label``, ``series`` and ``n``.

    The rate log gives two series for each contact, ``total`` and ``yes``; the housing
    log has its outcomes as series; the others count ``yes`` only.
    """
    keys, kind = LOG_FORMS[name]
    if kind == "rate":
        series = [(F.lit("total"), "total"), (F.lit(YES), "yes_count")]
    elif kind == "cross":
        series = [(F.col(keys[1]), "nb")]
    else:
        series = [(F.lit(YES), "nb_depots")]
    found = F.explode(F.array(*[F.struct(s.alias("series"), F.col(n).alias("n")) for s, n in series]))
    return log.select(F.lit(name).alias("log"), F.col(keys[0]).alias("label"), found.alias("_f")).select(
        "log", "label", "_f.series", "_f.n")


def raw_figures(raw: DataFrame) -> DataFrame:
    """The same figures worked out from the raw table, in one pass over it."""
    label, found = F.lit(None).cast("string"), F.lit(None)
    for name, (keys, kind) in LOG_FORMS.items():
        here = F.col("log") == name
        label = F.when(here, F.col(keys[0])).otherwise(label)
        yes = F.struct(F.lit(YES).alias("series"), F.col("n_yes").alias("n"))
        if kind == "rate":
            own = F.array(F.struct(F.lit("total").alias("series"), F.col("n").alias("n")), yes)
        elif kind == "cross":
            own = F.array(F.struct(F.col(keys[1]).alias("series"), F.col("n").alias("n")))
        else:
            own = F.filter(F.array(yes), lambda f: f["n"] > 0)
        found = F.when(here, own).otherwise(found)
    return partial_logs(raw).select("log", label.alias("label"), F.explode(found).alias("_f")).select(
        "log", "label", "_f.series", "_f.n")


def audit_logs(raw: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """``raw_count``, ``log_count`` and their difference ``surplus`` for every group that either side has.

    Every stored row counts, whatever its batch. A side without the group counts 0;
    null is a value of its own. All surpluses are 0 if every row was ingested once.
    """
    none = F.lit(0).cast("long")
    stored = reduce(DataFrame.unionByName, [log_figures(df, name) for name, df in logs.items()])
    both = raw_figures(raw).select(*GROUP, F.col("n").alias("raw_count"), none.alias("log_count")).unionByName(
        stored.select(*GROUP, none.alias("raw_count"), F.col("n").alias("log_count")))
    sums = both.groupBy(*GROUP).agg(F.sum("raw_count").alias("raw_count"), F.sum("log_count").alias("log_count"))
    return sums.withColumn("surplus", F.col("log_count") - F.col("raw_count"))
