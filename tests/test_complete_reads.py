"""Cases in which rows must not get lost: quiet batches, odd headers, repeated runs."""

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.messages import dedupe_republished_stream
from tallyflow.operators.profile import approx_distinct_per_field
from tallyflow.operators.reports import column_names, housing_pivot_discovered, share_of_total
from tallyflow.plans import bank, stores
from tallyflow.plans.dashboard import consistent_cut
from tallyflow.schemas import CONTACT_FIELDS, CONTACT_SCHEMA, LOG_SCHEMAS
from tallyflow.session import work_dir
from tallyflow.sources import landing
from tallyflow.sources.tables import read_table
from tallyflow.sources.transport import FolderTopic


def test_batches_without_yes_rows_stay_in_all_logs(spark):
    housing = spark.createDataFrame([(0, "no", "yes", 2), (1, "no", "no", 3), (None, "no", "no", 1)], LOG_SCHEMAS["deposit_by_housing"])
    contact = spark.createDataFrame([(0, "cell", 2, 2, 1.0), (1, "cell", 3, 0, 0.0), (2, "cell", 9, 0, 0.0), (None, "cell", 1, 0, 0.0)],
                                    LOG_SCHEMAS["yes_rate_by_contact"])
    job = spark.createDataFrame([(0, "clerk", 2)], LOG_SCHEMAS["deposit_by_job"])
    cut = consistent_cut({"deposit_by_job": job, "yes_rate_by_contact": contact, "deposit_by_housing": housing})
    # Batch 2 is still being written: its housing rows are missing.
    assert sorted(r["total"] for r in cut["yes_rate_by_contact"].collect()) == [1, 2, 3]
    assert cut["deposit_by_housing"].count() == 3 and cut["deposit_by_job"].count() == 1


def test_distinct_counts_of_an_empty_table_are_zero(spark):
    got = approx_distinct_per_field(spark.createDataFrame([], CONTACT_SCHEMA)).collect()
    assert {r["field"]: r["n_distinct"] for r in got} == dict.fromkeys(CONTACT_FIELDS, 0)


def test_discovered_pivot_can_be_stored(spark):
    rows = [(0, "own", "no", 1), (0, "own", "NO", 2), (0, "own", "yes", 3), (1, "rent", "Yes", 4), (1, "own", "YES", 5), (1, "own", None, 9)]
    path = work_dir(spark, "test-pivot")
    housing_pivot_discovered(spark.createDataFrame(rows, LOG_SCHEMAS["deposit_by_housing"])).write.parquet(path)
    got = {r["housing"]: r.asDict() for r in spark.read.parquet(path).collect()}
    assert got["own"] == {"housing": "own", "NO": 2, "YES": 5, "Yes_2": 0, "no_2": 1, "yes_3": 3}
    assert got["rent"]["Yes_2"] == 4 and sum(v for k, v in got["rent"].items() if k != "housing") == 4
    assert column_names(["a", "A", "a_2"]) == ["a", "A_2", "a_2_2"]


def test_shares_come_from_the_grand_total(spark):
    log = spark.createDataFrame([(0, "single", 1), (1, "single", 2), (1, "married", 9)], LOG_SCHEMAS["deposit_by_marital"])
    got = {r["marital"]: (r["nb_depots"], r["share"]) for r in share_of_total(log, "marital").collect()}
    assert got == {"single": (3, 0.25), "married": (9, 0.75)}


def test_schema_follows_column_names_in_any_order(spark, capsys):
    lines = [("a.csv", 1, "n,s"), ("a.csv", 2, "7,x"), ("b.csv", 1, "s,n,extra"), ("b.csv", 2, "y,8,1.5"), ("b.csv", 3, "z,,2,9")]
    got = landing.infer_landing_schema(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    found = [(r["column_name"], r["data_type"]) for r in sorted(got.collect(), key=lambda r: r["position"])]
    assert found == [("n", "int"), ("s", "string"), ("extra", "double")]
    landing.schema_tree(got)
    assert "n: integer" in capsys.readouterr().out


def test_landing_outputs_hold_every_line_once(spark, odd_dir):
    lines = read_table(spark, odd_dir, "landing_lines")
    path = work_dir(spark, "test-landing")
    landing.store_landing(lines, path)
    good, bad = landing.stored_records(spark, path), landing.stored_quarantine(spark, path)
    judged = landing.judged_lines(lines)
    assert good.count() == judged.where("reason is null").count()
    assert bad.count() == judged.where("reason is not null").count() > 0
    published = bank.publish_landing_files(spark, odd_dir)
    assert published.count() == good.count() == published.agg(F.max("row_id")).first()[0] + 1


def test_stream_dedupe_keeps_blank_values(spark):
    root = work_dir(spark, "test-dedupe")
    rows = spark.createDataFrame([(None,), (None,), ("",), ("a",), ("a",)], "v string").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"))
    topic = FolderTopic(spark, f"{root}/topic")
    topic.append(rows, "0")
    query = (dedupe_republished_stream(topic.stream(), "90 days").writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{root}/checkpoint").start(f"{root}/out"))
    query.awaitTermination()
    got = [r["value"] and bytes(r["value"]) for r in spark.read.parquet(f"{root}/out").collect()]
    assert sorted(map(str, got)) == sorted(map(str, [None, None, b"", b"a"]))


@pytest.mark.parametrize("reset, copies", [(True, 1), (False, 2)])
def test_second_run_replaces_or_adds(spark, small_dir, reset, copies):
    root = work_dir(spark, "test-runs")
    for run in ("a", "b"):
        job = bank.ingest_job(spark, root, reset_on_first_batch=reset, checkpoint=f"{root}/checkpoint-{run}")
        job.run(bank.topic_source(spark, small_dir))
    n = read_table(spark, small_dir, "topic_messages").count()
    assert job.raw_table().count() == copies * n
    assert job.log_table("yes_rate_by_contact").agg(F.sum("total")).first()[0] == copies * n


def test_log_sink_keeps_each_batch_once(spark, odd_dir):
    stored = read_table(spark, odd_dir, "deposit_by_job")
    want = sorted(map(tuple, stored.where("batch_id is not null").distinct().union(stored.where("batch_id is null")).collect()), key=str)
    assert sorted(map(tuple, stores.partial_log_sink(spark, odd_dir).collect()), key=str) == want
