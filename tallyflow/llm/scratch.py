"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared checkpoint folder, and read back.

    Later steps then start from files that outlive any executor, and rows that a
    step numbered keep their numbers. Columns keep their names and types.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def aside(df: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with all columns but the ``used`` ones under neutral names, and a function that undoes it.

    An operator can then add columns of its own, whatever the others are called.
    """
    names = df.columns
    inner = [n if n in used else f"other_{i}" for i, n in enumerate(names)]
    return df.toDF(*inner), lambda out: out.select(*inner).toDF(*names)
