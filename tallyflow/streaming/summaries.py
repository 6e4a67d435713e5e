"""Small daily summaries of the message stream that answer questions about any span of days.

A day's summary holds exact counts, a sketch of its different values and a sketch of its
call durations. Sketches of several days can be merged, so a span needs no messages. A late
message changes only the summary of its own day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import decode_messages
from ..sources.versions import Version, VersionedStore, batch_of

DAYS = "day_summaries"
#: Note of the last micro-batch that the summaries hold.
LAST_BATCH = "last_stream_batch"
#: Size of the distinct sketch (standard error 0.8%) and of the duration sketch (rank error about 0.2%).
DISTINCT_BITS, DURATION_SIZE = 14, 2000
SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("n_messages", T.LongType()), T.StructField("distinct", T.BinaryType()),
    T.StructField("n_durations", T.LongType()), T.StructField("durations", T.BinaryType())])


def _merged(days: DataFrame) -> DataFrame:
    """One summary for each ``batch_id``, the number of the day since 1970-01-01."""
    return days.groupBy("batch_id").agg(
        F.sum("n_messages").alias("n_messages"), F.hll_union_agg("distinct").alias("distinct"),
        F.sum("n_durations").alias("n_durations"),
        F.kll_merge_agg_bigint("durations", DURATION_SIZE).alias("durations"))


def summarise(messages: DataFrame) -> DataFrame:
    """A summary of each UTC day on which one of the messages has its timestamp."""
    day = F.floor(F.unix_seconds("timestamp") / 86_400).cast("bigint").alias("batch_id")
    return decode_messages(messages, keep=("timestamp", "value")).groupBy(day).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_agg(F.when(F.length("value") > 0, F.col("value")), DISTINCT_BITS).alias("distinct"),
        F.count("duration").alias("n_durations"),
        F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), DURATION_SIZE).alias("durations"))


def run_summaries(messages: DataFrame, store: VersionedStore, checkpoint: str) -> StreamingQuery:
    """Add all available messages of a stream to the stored summaries; a batch that runs again adds nothing."""
    def add(batch: DataFrame, batch_id: int) -> None:
        now = store.version()
        if batch_id <= now.notes.get(LAST_BATCH, -1):
            return
        new = summarise(batch).persist(StorageLevel.MEMORY_AND_DISK)
        days = {r[0] for r in new.select("batch_id").collect()}
        old = now.read(DAYS, SCHEMA, [p for p in now.tables.get(DAYS, []) if batch_of(p) in days])
        store.replace_batch(_merged(old.unionByName(new)), DAYS)
        store.commit(**{LAST_BATCH: batch_id})
        new.unpersist()

    query = (messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def rolling_profile(version: Version, days: int = 30) -> DataFrame:
    """For each day with messages: figures of that day and the ``days - 1`` calendar days before it.

    Each day hands its summary to the days that it counts for. ``median_duration`` is null without durations.
    """
    stored = version.read(DAYS, SCHEMA)
    handed = stored.withColumn("own", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    spans = _merged(handed.withColumn("batch_id", F.col("batch_id") + F.col("own"))).join(
        stored.select("batch_id"), "batch_id", "left_semi")
    median = F.when(F.col("n_durations") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(0.5)))
    return spans.select(F.date_from_unix_date(F.col("batch_id").cast("int")).alias("day"), "n_messages",
                        F.hll_sketch_estimate("distinct").alias("n_distinct"), "n_durations",
                        median.cast("int").alias("median_duration"))
