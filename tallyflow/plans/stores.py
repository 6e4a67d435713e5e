"""Jobs that exercise the retry-safe table stores on the stored partial logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import LOG_SCHEMAS
from ..session import work_dir
from ..sources.sinks import ParquetStore
from ..sources.tables import read_table


def offer_batches(store: ParquetStore, table: str, rows: DataFrame) -> None:
    """Offer rows to a per-batch log: each batch_id present replaces its earlier copy.

    Rows without a batch_id cannot be matched to an earlier copy and are
    appended as they are.
    """
    store.replace_batch(rows.where(F.col("batch_id").isNotNull()), table)
    store.append(rows.where(F.col("batch_id").isNull()), table)


def partial_log_sink(spark: SparkSession, tables_dir: str, table: str = "deposit_by_job") -> DataFrame:
    """Replay a stored log into an empty one, offering every batch twice, as a retry does.

    A batch is the set of distinct stored rows of one batch id. The resulting log holds
    each batch once, and the rows without a batch id as often as they were stored.
    """
    schema = LOG_SCHEMAS[table]
    stored = read_table(spark, tables_dir, table)
    batches = stored.where(F.col("batch_id").isNotNull()).distinct()
    store = ParquetStore(spark, work_dir(spark, "partial-log"))
    store.create_if_absent(table, schema)
    offer_batches(store, table, batches)
    offer_batches(store, table, batches)
    store.append(stored.where(F.col("batch_id").isNull()), table)
    return store.read(table, schema)
