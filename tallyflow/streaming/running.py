"""Stream queries over the message topic: running aggregates, text, backlog accounting.

Running aggregates keep their totals in Spark's state store (one row per key),
checkpointed so a restart continues from the last committed batch. Each batch
emits the complete, small result table, which takes the place of the previous one
by one rename, so readers always see one whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.codec import outcome_flag, ratio
from ..operators.messages import decode_messages, decode_value
from ..schemas import NO, OUTCOME, YES
from ..session import settings
from ..sources.versions import VersionedStore


RESULT = "result"
_STATE = "spark.sql.streaming.stateStore"
#: Keeps a stream's state on the executors' disks; what they hold of it in memory has one bound for all partitions.
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_complete(aggregated: DataFrame, result_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode; each batch puts a new result in place of the last one.

    Read it with ``read_result``, also while the stream runs.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        store = VersionedStore(df.sparkSession, result_path)
        store.overwrite(df, RESULT)
        store.commit()

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_result(aggregated: DataFrame, result_path: str) -> DataFrame:
    """The newest whole result of a stream that ``run_complete`` runs; no rows before its first batch."""
    return VersionedStore(aggregated.sparkSession, result_path).read(RESULT, aggregated.schema)


def running_rate(messages: DataFrame, key: str = "contact", outcome: str = OUTCOME, value: str = YES) -> DataFrame:
    """Streaming total, outcome count per key over decoded messages (ratio added on read)."""
    decoded = decode_messages(messages, keep=())
    return decoded.groupBy(key).agg(F.count(F.lit(1)).alias("total"),
                                    F.sum(outcome_flag(outcome, value)).cast("bigint").alias("yes_count"))


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("yes_rate", ratio("yes_count", "total"))


def running_pivot(messages: DataFrame, row_key: str = "housing", column_key: str = OUTCOME,
                  values: tuple[str, ...] = (NO, YES)) -> DataFrame:
    """Streaming pivot: per row key, one running count per listed outcome; null keys dropped."""
    decoded = decode_messages(messages, keep=()).where(
        F.col(row_key).isNotNull() & F.col(column_key).isNotNull())
    return decoded.groupBy(row_key).agg(*[
        F.sum(F.when(F.col(column_key) == F.lit(v), 1).otherwise(0)).cast("bigint").alias(v) for v in values])


def backlog_accounting(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages read, smallest and largest offset and time."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def start_to_files(stream: DataFrame, result_path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append all available messages of a stream to Parquet files (exactly once through the sink's metadata log).

    Such a stream may remember every message, so its state is kept on disk. An earlier checkpoint keeps the store it has.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    # A query takes over the session's settings when it starts.
    with settings(stream.sparkSession, STATE_ON_DISK):
        return (writer.queryName(name) if name else writer).trigger(availableNow=True).start(result_path)


def run_to_files(stream: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """``start_to_files``, and wait until all messages are read."""
    query = start_to_files(stream, result_path, checkpoint)
    query.awaitTermination()
    return query


def message_text(messages: DataFrame) -> DataFrame:
    """Position and value text of each message; key and other metadata dropped."""
    return decode_value(messages, keep=("partition", "offset"))

