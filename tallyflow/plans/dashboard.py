"""All dashboard tiles from the raw table and the five partial logs, in one consistent read.

The logs are appended batch by batch, possibly while the dashboard reads.
Reading them at one cut keeps the tiles in agreement: every log is limited to
complete batches. The housing log is written last and has a row for every batch
with messages, so it tells which batches are complete; a batch without a "yes" row,
which some logs don't mention, still counts. Rows without a batch id, written before
ids were stored, are always included. The tiles come back as one long
table: ``tile``, ``label`` (the group), ``series`` (what is counted: all, or rows of one
outcome), ``position`` (the rank of a job), ``amount`` and ``ratio`` (a share or rate).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators import reports
from ..schemas import CONTACT_SCHEMA, LOG_SCHEMAS, RAW_TABLE, YES
from ..sources.tables import read_table
from ..sources.versions import Version


def consistent_cut(logs: dict[str, DataFrame], last_written: str = "deposit_by_housing") -> dict[str, DataFrame]:
    """Limit every log to the batches that ``last_written`` holds, and to rows without a batch id."""
    complete = logs[last_written].select("batch_id").distinct()

    def limited(df: DataFrame) -> DataFrame:
        return df.join(complete, "batch_id", "left_semi").unionByName(df.where(F.col("batch_id").isNull()))

    return {n: df if n == last_written else limited(df) for n, df in logs.items()}


def _tile(df: DataFrame, tile: str, label: Column | None, series: Column | None, amount: str,
          ratio: str | None = None, position: str | None = None) -> DataFrame:
    def column(name: str | None) -> Column:
        return F.lit(None) if name is None else F.col(name)

    text = [F.lit(None) if c is None else c for c in (label, series)]
    return df.select(F.lit(tile).alias("tile"), text[0].cast("string").alias("label"), text[1].cast("string").alias("series"),
                     column(position).cast("int").alias("position"), column(amount).cast("bigint").alias("amount"),
                     column(ratio).cast("double").alias("ratio"))


def dashboard_tiles(raw: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """All tiles from the raw table and the five logs, laid out as the module says."""
    logs = consistent_cut(logs)
    shares = {key: reports.share_of_total(logs[f"deposit_by_{key}"], key) for key in ("marital", "education")}
    rate = reports.contact_rate(logs["yes_rate_by_contact"])
    yes = F.lit(YES)
    tiles = [
        _tile(reports.raw_row_total(raw), "raw_rows", F.col("n_rows_text"), None, "n_rows"),
        *[_tile(df, key, F.col(key), yes, "nb_depots", ratio="share") for key, df in shares.items()],
        _tile(reports.job_ranking(logs["deposit_by_job"]), "job", F.col("job"), yes, "nb_depots", position="position"),
        _tile(rate, "contact", F.col("contact"), F.lit("total"), "total"),
        _tile(rate, "contact", F.col("contact"), yes, "yes_count", ratio="yes_rate"),
        _tile(reports.housing_totals(logs["deposit_by_housing"]), "housing", F.col("housing"), F.col("deposit"), "nb"),
    ]
    return reduce(DataFrame.unionByName, tiles)


def version_tiles(version: Version) -> DataFrame:
    """All tiles from one version of the ingest tables, so that they agree whatever is being written."""
    return dashboard_tiles(version.read(RAW_TABLE, CONTACT_SCHEMA), {n: version.read(n, s) for n, s in LOG_SCHEMAS.items()})


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tiles from the stored tables."""
    return dashboard_tiles(read_table(spark, tables_dir, "bank_records"),
                           {n: read_table(spark, tables_dir, n) for n in LOG_SCHEMAS})
