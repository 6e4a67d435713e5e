import json

from pyspark.sql import functions as F
from tallyflow.session import work_dir
from tallyflow.sources.transport import FolderTopic, KafkaTopic


def test_readers_skip_a_write_that_is_not_complete(spark):
    path = work_dir(spark, "test-topic")
    topic = FolderTopic(spark, path)
    rows = spark.range(3).select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
    assert topic.append(rows, "0") and not topic.append(rows, "0")
    rows.write.parquet(f"{path}/_writing-1-x")
    assert topic.read().count() == 3


def test_kafka_rows_stay_in_order_within_a_partition(spark):
    rows = spark.range(5000).select(F.col("id").alias("row_id"), F.expr("id div 1000").alias("chunk_id"),
                                    F.lit(None).cast("string").alias("key"), F.col("id").cast("string").alias("value"))
    out = KafkaTopic("broker:9092", "contacts", partitions=3).outgoing(rows, 4, ["row_id"])
    assert out.columns == ["key", "value", "partition"]
    seen = {}
    for r in out.withColumn("task", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect():
        seen.setdefault(r["partition"], []).append((r["task"], int(r["value"])))
    assert sum(map(len, seen.values())) == 5000
    for got in seen.values():
        assert len({t for t, _ in got}) == 1 and [v for _, v in got] == sorted(v for _, v in got)
