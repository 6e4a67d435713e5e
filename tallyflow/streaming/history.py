"""Figures of every micro-batch, stored when it ends, so that they outlive the session."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ..sources.transport import _fs_exists
from ..sources.versions import names_in, write_text

SCHEMA = ("batch_id bigint, run_no int, num_input_rows bigint, started_at string, duration_ms bigint, state_rows bigint, "
          "watermark string")


#: Name under which ``counted`` reports the messages of a batch.
READ = "messages_read"


def counted(messages: DataFrame) -> DataFrame:
    """The stream with its messages counted once, also where a query reads it in several branches."""
    return messages.observe(READ, F.count(F.lit(1)).alias("n"))


class BatchHistory(StreamingQueryListener):
    """Stores a row for each micro-batch of the query called ``name``; add it to ``spark.streams`` before the start.

    A run is the time from one start of the query to its end. A batch that a stop interrupted
    has only the row of the run that completed it. Each row is a small file of its own, so
    rows stored once are never written again.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.path, self.name = spark, path.rstrip("/"), name
        done = [r["run_no"] for r in batch_history(spark, path).select(F.max("run_no").alias("run_no")).collect()]
        self.run_no = (done[0] or 0) + 1
        self.ended = threading.Event()
        self.run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        file = f"{self.path}/{batch.batchId:012d}.json"
        # A query that waits for messages reports its last batch again.
        if batch.name != self.name or "addBatch" not in batch.durationMs or _fs_exists(self.spark, file):
            return
        watermark, read = batch.eventTime.get("watermark"), batch.observedMetrics.get(READ)
        write_text(self.spark, file, json.dumps({
            "batch_id": batch.batchId, "run_no": self.run_no, "num_input_rows": batch.numInputRows if read is None else read["n"],
            "started_at": batch.timestamp, "duration_ms": batch.durationMs["triggerExecution"],
            "state_rows": sum(s.numRowsTotal for s in batch.stateOperators),
            "watermark": None if watermark is None or watermark.startswith("1970-01-01T00:00:00") else watermark}))

    def onQueryIdle(self, event) -> None:
        """Nothing to store: no batch ran."""

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


def batch_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished micro-batch."""
    if not names_in(spark, path):
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.schema(SCHEMA).json(path)
    return rows.withColumns({c: F.to_timestamp(c) for c in ("started_at", "watermark")})
