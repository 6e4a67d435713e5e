"""The ingest job: message stream -> raw table + five per-batch partial logs.

Each micro-batch is decoded once, written unfiltered to the raw table, and
aggregated from there into the five partial logs in one grouping-sets pass
(one shuffle instead of five). For a database the decoded rows are persisted
instead of read back. Every write is keyed by the batch id:

* batch 0 of a new checkpoint replaces all six tables (``reset_on_first_batch``),
  so replaying the topic over existing tables never counts anything twice;
* with the reset off, a new run numbers its batches on from the highest stored
  batch id; that starting point is kept beside the offsets, so a retry reuses it;
* any other batch replaces only its own rows, so a batch that is re-run after a
  failure (Spark re-runs the last uncommitted batch on restart, even when it
  stopped between two of its writes) leaves exactly one copy.

With a ``VersionedStore`` all tables of a batch show together when its last write has
ended, so readers never see a part of a batch.

Offsets and batch ids live in the checkpoint, so a restart resumes where the
last committed batch ended. A small progress table records the input size of
every batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import decode_to_store
from ..operators.metrics import LOG_FORMS, log_rows, partial_logs
from ..schemas import CONTACT_SCHEMA, LOG_SCHEMAS, RAW_TABLE
from ..session import settings
from ..sources.sinks import JdbcStore, ParquetStore
from ..sources.transport import _fs_exists
from ..sources.versions import VersionedStore

log = logging.getLogger(__name__)

PROGRESS_TABLE = "ingest_progress"
TASKS_PER_CORE = 4
#: What ``after_write`` is told in place of a table when all writes of a batch show.
BATCH_ENDED = "batch ended"
_BATCH_ID = T.StructType([T.StructField("batch_id", T.LongType(), True)])


@dataclass
class IngestJob:
    """Fan each micro-batch out to the raw table and the five partial logs."""

    store: ParquetStore | JdbcStore | VersionedStore
    checkpoint: str
    reset_on_first_batch: bool = True
    after_write: Callable[[int, str], None] | None = None
    #: Fields of a message. Those that a message lacks are null, so columns can be added while older messages are read.
    schema: T.StructType = field(default_factory=lambda: CONTACT_SCHEMA)

    def _written(self, batch_id: int, table: str) -> None:
        if self.after_write is not None:
            self.after_write(batch_id, table)

    def _first_batch_id(self) -> int:
        """What this run adds to Spark's batch ids: 0, or with the reset off the first id free when it began."""
        if self.reset_on_first_batch:
            return 0
        spark, path = self.store.spark, f"{self.checkpoint.rstrip('/')}/first-batch-id"
        if not _fs_exists(spark, f"{path}/_SUCCESS"):
            ids = [self.store.read(t, _BATCH_ID).agg(F.max("batch_id")).first()[0]
                   for t in (RAW_TABLE, *LOG_FORMS) if self.store.exists(t)]
            first = max((i for i in ids if i is not None), default=-1) + 1
            spark.createDataFrame([(first,)], _BATCH_ID).write.mode("overwrite").parquet(path)
        return spark.read.schema(_BATCH_ID).parquet(path).first()[0]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        reset = self.reset_on_first_batch and batch_id == 0
        batch_id += self._first_batch_id()
        decoded = decode_to_store(batch, self.schema)
        if isinstance(self.store, JdbcStore):
            decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        partials = None
        try:
            self.store.replace_batch(decoded, RAW_TABLE, batch_id, reset=reset)
            self._written(batch_id, RAW_TABLE)
            # Reading a few columns of the new files takes less time and memory than keeping all decoded rows.
            rows = decoded if isinstance(self.store, JdbcStore) else self.store.read_batch(RAW_TABLE, self.schema, batch_id)
            partials = partial_logs(rows).persist(StorageLevel.MEMORY_AND_DISK)
            bid = F.lit(batch_id)
            for name in LOG_FORMS:
                self.store.replace_batch(log_rows(partials, name, bid), name, batch_id, reset=reset)
                self._written(batch_id, name)
            progress = (partials.where(F.col("log") == "yes_rate_by_contact")
                        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_input_rows"))
                        .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "num_input_rows"))
            self.store.replace_batch(progress, PROGRESS_TABLE, batch_id, reset=reset)
            self.store.commit()
            self._written(batch_id, BATCH_ENDED)
            log.info("micro-batch %d written to %s and %d partial logs", batch_id, RAW_TABLE, len(LOG_FORMS))
        finally:
            if partials is not None:
                partials.unpersist()
            decoded.unpersist()

    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
        """Start the stream over ``messages`` (a streaming DataFrame with a binary ``value``)."""
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .outputMode("append")
                  .option("checkpointLocation", self.checkpoint))
        if query_name:
            writer = writer.queryName(query_name)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, messages: DataFrame) -> StreamingQuery:
        """Process every available message, then stop.

        Files of a folder topic are dealt to several tasks a core. With about one each, as Spark
        has it by default, the few tasks left over decode alone at the end of every batch.
        """
        spark = messages.sparkSession
        with settings(spark, {"spark.sql.files.minPartitionNum": str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)}):
            query = self.start(messages, available_now=True)
            query.awaitTermination()
        return query

    def raw_table(self) -> DataFrame:
        return self.store.read(RAW_TABLE, self.schema)

    def log_table(self, name: str) -> DataFrame:
        return self.store.read(name, LOG_SCHEMAS[name])

    def progress(self) -> DataFrame:
        schema = T.StructType([T.StructField("batch_id", T.LongType(), True),
                               T.StructField("num_input_rows", T.LongType(), True)])
        return self.store.read(PROGRESS_TABLE, schema)
