import uuid

from pyspark.sql import functions as F

from tallyflow.plans.stores import partial_log_sink
from tallyflow.schemas import CONTACT_FIELDS, CONTACT_SCHEMA, LOG_SCHEMAS
from tallyflow.session import work_dir
from tallyflow.sources.sinks import JdbcStore, ParquetStore
from tallyflow.sources.tables import jdbc_scan, jdbc_write, read_table
from tallyflow.sources.transport import FolderTopic, KafkaTopic

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replace_batch_is_idempotent(spark):
    store = ParquetStore(spark, work_dir(spark, "test-store"))
    schema = LOG_SCHEMAS["deposit_by_job"]
    rows = spark.createDataFrame([(1, "a", 2), (1, None, 1)], schema)
    store.replace_batch(rows.drop("batch_id"), "deposit_by_job", 1)
    store.replace_batch(rows.drop("batch_id"), "deposit_by_job", 1)
    store.replace_batch(rows.drop("batch_id").limit(1), "deposit_by_job", 2)
    assert store.read("deposit_by_job", schema).count() == 3
    store.replace_batch(rows.drop("batch_id"), "deposit_by_job", 0, reset=True)
    assert store.read("deposit_by_job", schema).count() == 2


def test_partial_log_sink_keeps_one_copy_per_batch(spark, odd_dir):
    got = partial_log_sink(spark, odd_dir)
    stored = read_table(spark, odd_dir, "deposit_by_job")
    want = stored.where(F.col("batch_id").isNotNull()).distinct().unionAll(stored.where(F.col("batch_id").isNull()))
    assert _same(got, want)


def test_jdbc_roundtrip_and_partitioned_load(spark, odd_dir):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY}
    log = read_table(spark, odd_dir, "deposit_by_housing")
    jdbc_write(log, url, "deposit_by_housing", "overwrite", props)
    back = jdbc_scan(spark, url, "deposit_by_housing", props, column="batch_id", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert _same(back.select(*log.columns), log)


def test_jdbc_store_replaces_batches(spark, small_dir):
    url = f"jdbc:derby:memory:s{uuid.uuid4().hex[:8]};create=true"
    store = JdbcStore(spark, url, {"driver": DERBY})
    rec = read_table(spark, small_dir, "bank_records").select(*CONTACT_FIELDS).limit(50)
    store.replace_batch(rec, "bank_data", 0, reset=True)
    store.replace_batch(rec, "bank_data", 1)
    store.replace_batch(rec, "bank_data", 1)
    back = store.read("bank_data", CONTACT_SCHEMA)
    assert back.count() == 100


def test_folder_topic_retry_adds_nothing(spark, small_dir):
    topic = FolderTopic(spark, f"{work_dir(spark, 'test-topic')}/t")
    msgs = read_table(spark, small_dir, "topic_messages").select("key", "value")
    assert topic.append(msgs, "w1") is True
    assert topic.append(msgs, "w1") is False
    assert _same(topic.read().select("key", "value"), msgs)


def test_kafka_options():
    k = KafkaTopic("broker:9092", "bank-contacts")
    opts = k.reader_options(max_offsets_per_trigger=1000, min_partitions=16)
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["subscribe"] == "bank-contacts"
    assert k.writer_options()["topic"] == "bank-contacts"
