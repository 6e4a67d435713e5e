from pyspark.sql import functions as F

from tallyflow.operators import metrics, reports
from tallyflow.operators.messages import decode_messages
from tallyflow.plans import bank
from tallyflow.session import work_dir
from tallyflow.sources.sinks import ParquetStore
from tallyflow.sources.tables import read_table
from tallyflow.sources.transport import FolderTopic
from tallyflow.streaming import running
from tallyflow.streaming.ingest import IngestJob


def _staged(spark, d, files=5):
    root = work_dir(spark, "test-stream")
    topic = FolderTopic(spark, f"{root}/topic")
    topic.append(read_table(spark, d, "topic_messages"), "0", num_files=files, order_by=["partition", "offset"])
    return root, topic


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_writes_raw_and_per_batch_logs(spark, odd_dir):
    root, topic = _staged(spark, odd_dir)
    job = bank.ingest_job(spark, root)
    job.run(topic.stream(max_files_per_trigger=2))
    msgs = read_table(spark, odd_dir, "topic_messages")
    decoded = decode_messages(msgs, keep=())
    assert _same(job.raw_table(), decoded)
    progress = job.progress().collect()
    assert sorted(r["batch_id"] for r in progress) == list(range(3))
    assert sum(r["num_input_rows"] for r in progress) == msgs.count()
    merged = reports.contact_rate(job.log_table("yes_rate_by_contact"))
    assert _same(merged, metrics.rate_by(decoded, "contact"))
    cons = reports.partial_logs_consistency(*[job.log_table(n) for n in
                                              ["deposit_by_job", "deposit_by_marital", "deposit_by_education",
                                               "yes_rate_by_contact", "deposit_by_housing"]])
    assert all(r["consistent"] for r in cons.collect())


def test_crash_between_writes_then_restart(spark, odd_dir):
    root, topic = _staged(spark, odd_dir)
    fired = []

    def hook(batch_id, table):
        if batch_id == 1 and table == "deposit_by_marital" and not fired:
            fired.append(1)
            raise RuntimeError("injected stop")

    try:
        bank.ingest_job(spark, root, after_write=hook).run(topic.stream(max_files_per_trigger=2))
    except Exception:
        pass
    assert fired
    job = bank.ingest_job(spark, root)
    job.run(topic.stream(max_files_per_trigger=2))
    decoded = decode_messages(read_table(spark, odd_dir, "topic_messages"), keep=())
    assert _same(job.raw_table(), decoded)
    assert _same(reports.job_totals(job.log_table("deposit_by_job")), metrics.filtered_count(decoded, "job"))


def test_replay_with_new_checkpoint_resets_tables(spark, odd_dir):
    root, topic = _staged(spark, odd_dir)
    bank.ingest_job(spark, root, checkpoint=f"{root}/a").run(topic.stream(max_files_per_trigger=2))
    job = bank.ingest_job(spark, root, checkpoint=f"{root}/b")
    job.run(topic.stream(max_files_per_trigger=3))
    decoded = decode_messages(read_table(spark, odd_dir, "topic_messages"), keep=())
    assert job.raw_table().count() == decoded.count()
    totals = reports.merged_totals(job.log_table("deposit_by_housing"), ["housing", "deposit"], "nb")
    assert _same(totals, metrics.cross_count(decoded, ["housing", "deposit"]))


def test_running_aggregates_equal_batch(spark, small_dir):
    rate = bank.stream_running_contact_rate(spark, small_dir)
    decoded = decode_messages(read_table(spark, small_dir, "topic_messages"), keep=())
    assert _same(rate.select("contact", "total", "yes_count"),
                 metrics.rate_by(decoded, "contact").select("contact", "total", "yes_count"))
    pivot = bank.stream_running_housing_pivot(spark, small_dir)
    kept = decoded.where(F.col("housing").isNotNull() & F.col("deposit").isNotNull())
    want = kept.groupBy("housing").agg(
        F.sum(F.when(F.col("deposit") == "no", 1).otherwise(0)).cast("bigint").alias("no"),
        F.sum(F.when(F.col("deposit") == "yes", 1).otherwise(0)).cast("bigint").alias("yes"))
    assert _same(pivot.select("housing", "no", "yes"), want)


def test_running_state_survives_restart(spark, odd_dir):
    root, topic = _staged(spark, odd_dir, files=4)
    agg = running.running_rate(topic.stream(max_files_per_trigger=2))
    running.run_complete(agg, f"{root}/result", f"{root}/ck")
    more = FolderTopic(spark, topic.path)
    more.append(read_table(spark, odd_dir, "topic_messages"), "1", num_files=2)
    agg = running.running_rate(topic.stream(max_files_per_trigger=2))
    running.run_complete(agg, f"{root}/result", f"{root}/ck")
    got = running.read_result(agg, f"{root}/result")
    decoded = decode_messages(read_table(spark, odd_dir, "topic_messages"), keep=())
    want = metrics.rate_by(decoded.unionAll(decoded), "contact").select("contact", "total", "yes_count")
    assert _same(got.select("contact", "total", "yes_count"), want)


def test_stream_dedupe_drops_republished_copies(spark):
    import datetime as dt

    from tallyflow.operators.messages import dedupe_republished_stream
    # Made-up messages: three values, two of them republished an hour later.
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [("t", 0, i, base + dt.timedelta(minutes=i), None, f'{{"age":{i % 3}}}'.encode()) for i in range(3)]
    rows += [("t", 1, 10 + i, base + dt.timedelta(hours=1, minutes=i), None, f'{{"age":{i}}}'.encode())
             for i in range(2)]
    root = work_dir(spark, "test-dedupe")
    topic = FolderTopic(spark, f"{root}/topic")
    topic.append(spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                             "key binary, value binary"), "0", num_files=2)
    out = dedupe_republished_stream(topic.stream(max_files_per_trigger=1), delay="1 day")
    running.run_to_files(out, f"{root}/result", f"{root}/ck")
    got = spark.read.parquet(f"{root}/result")
    assert got.count() == 3 and got.select("value").distinct().count() == 3


def test_ingest_deals_files_to_more_tasks_than_cores(spark):
    root = work_dir(spark, "test-tasks")
    topic = FolderTopic(spark, f"{root}/topic")
    cores = spark.sparkContext.defaultParallelism
    topic.append(spark.range(100 * cores).selectExpr("CAST(to_json(struct(id AS age)) AS binary) AS value"), "0", num_files=3 * cores)
    tasks = []

    class Watched(IngestJob):
        def process_batch(self, batch, batch_id):
            tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    Watched(ParquetStore(spark, f"{root}/tables"), f"{root}/ck").run(topic.stream())
    assert tasks == [3 * cores]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_remembered_messages_are_kept_on_disk(spark):
    root = work_dir(spark, "test-state")
    topic = FolderTopic(spark, f"{root}/topic")
    topic.append(spark.range(40).selectExpr("CAST(CAST(id % 30 AS string) AS binary) AS value"), "0")
    kept = topic.stream().withWatermark("timestamp", "1 day").dropDuplicatesWithinWatermark(["value"])
    query = running.run_to_files(kept, f"{root}/result", f"{root}/ck")
    state = next(p.stateOperators[0] for p in query.recentProgress if p.stateOperators)
    assert state.numRowsTotal == 30 and any(name.startswith("rocksdb") for name in state.customMetrics)
    assert not [name for name in running.STATE_ON_DISK if spark.conf.get(name, None) is not None]
