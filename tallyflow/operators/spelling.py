"""One spelling for each value of a text field.

Values that are equal without outer white space and letter case are spellings of one
value. Each is replaced by the spelling that most rows hold, so that reports neither
split a group nor miss part of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import TEXT_FIELDS
from ..session import work_dir


def folded(value: Column) -> Column:
    """What the spellings of one value share: no spaces, tabs or line breaks around it, and lower case."""
    return F.lower(F.btrim(value, F.lit(" \t\r\n")))


def spelling_variants(records: DataFrame, fields: Sequence[str] = tuple(TEXT_FIELDS)) -> DataFrame:
    """``field``, ``variant`` and the ``usual`` spelling that should stand there instead.

    Ties go to the smallest spelling by code point. Usual spellings and nulls have no row.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("variant")) for f in fields]))
    counts = (records.select(cells.alias("_cell")).select("_cell.*").where(F.col("variant").isNotNull())
              .groupBy("field", "variant").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_folded", folded(F.col("variant"))))
    usual = counts.groupBy("field", "_folded").agg(
        F.min(F.struct((-F.col("_n")).alias("_n"), F.col("variant").alias("usual"))).alias("_best"))
    return (counts.join(usual, ["field", "_folded"])
            .select("field", "variant", F.col("_best.usual").alias("usual"))
            .where(F.col("variant") != F.col("usual")))


def unify_spellings(records: DataFrame, fields: Sequence[str] = tuple(TEXT_FIELDS)) -> DataFrame:
    """``records`` with each of ``fields`` in its usual spelling; other columns and the number of rows stay.

    The variants are stored first: their size on disk tells Spark whether it may
    broadcast them to the records or has to join by a shuffle.
    """
    spark, path = records.sparkSession, work_dir(records.sparkSession, "spellings")
    spelling_variants(records, fields).write.partitionBy("field").parquet(path)
    variants = spark.read.schema("variant string, usual string, field string").parquet(path)
    out = records
    for i, name in enumerate(fields):
        own = variants.where(F.col("field") == name).select(
            F.col("variant").alias(f"_variant_{i}"), F.col("usual").alias(f"_usual_{i}"))
        out = out.join(own, F.col(name) == F.col(f"_variant_{i}"), "left")
    changed = {name: F.coalesce(f"_usual_{i}", name).alias(name) for i, name in enumerate(fields)}
    return out.select(*[changed.get(c, F.col(c)) for c in records.columns])
