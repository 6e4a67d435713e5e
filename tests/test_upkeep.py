"""Spellings, the audit of the logs, the daily trend and the way from uploads to tiles."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from tallyflow.operators.audit import audit_logs
from tallyflow.operators.metrics import LOG_FORMS, log_rows, partial_logs
from tallyflow.operators.spelling import unify_spellings
from tallyflow.plans import bank
from tallyflow.schemas import TEXT_FIELDS
from tallyflow.session import work_dir
from tallyflow.sources import landing
from tallyflow.sources.tables import read_table
from tallyflow.sources.transport import FolderTopic
from tallyflow.streaming.running import read_result, run_complete
from tallyflow.streaming.trend import running_days, with_last_days

from fixtures import golden_df


def test_variants_become_the_usual_spelling(spark):
    values = ["yes", "yes", " YES\t", "No", "no", "No", "Été ", "étÉ", "oui", None, "admin", "admin.", ""]
    rows = spark.createDataFrame(list(enumerate(values)), "line_no int, deposit string")
    once = unify_spellings(rows, ["deposit"])
    got = [r["deposit"] for r in once.orderBy("line_no").collect()]
    assert got == ["yes", "yes", "yes", "No", "No", "No", "Été ", "Été ", "oui", None, "admin", "admin.", ""]
    assert [r["deposit"] for r in unify_spellings(once, ["deposit"]).orderBy("line_no").collect()] == got


def test_no_field_keeps_two_spellings(spark, odd_dir):
    records = read_table(spark, odd_dir, "bank_records")
    got = bank.unify_spellings(spark, odd_dir)
    assert got.columns == records.columns
    before, after = records.toPandas(), got.toPandas()
    others = [c for c in records.columns if c not in TEXT_FIELDS]
    assert sorted(map(str, before[others].values.tolist())) == sorted(map(str, after[others].values.tolist()))
    for field in TEXT_FIELDS:
        counts, best = Counter(before[field].dropna()), {}
        for value in sorted(counts, key=lambda v: (-counts[v], v)):
            best.setdefault(value.strip(" \t\r\n").lower(), value)
        assert Counter(after[field].dropna()) == Counter(best[v.strip(" \t\r\n").lower()] for v in before[field].dropna())


def test_audit_shows_what_is_stored_twice_or_lost(spark):
    raw = golden_df(spark)
    logs = {name: log_rows(partial_logs(raw), name) for name in LOG_FORMS}
    assert audit_logs(raw, logs).where("surplus != 0").count() == 0
    logs["deposit_by_job"] = logs["deposit_by_job"].unionAll(logs["deposit_by_job"])
    logs["deposit_by_housing"] = logs["deposit_by_housing"].where("deposit = 'no'")
    found = {(r["log"], r["label"], r["series"]): (r["raw_count"], r["log_count"], r["surplus"])
             for r in audit_logs(raw, logs).where("surplus != 0").collect()}
    assert found["deposit_by_job", "admin", "yes"] == (2, 4, 2)
    assert found["deposit_by_job", None, "yes"] == (1, 2, 1)
    assert found["deposit_by_housing", "yes", "yes"] == (1, 0, -1)
    assert found["deposit_by_housing", "yes", None] == (1, 0, -1)
    assert {log for log, *_ in found} == {"deposit_by_job", "deposit_by_housing"}


def test_trend_sums_calendar_days(spark):
    root, start = work_dir(spark, "test-trend"), datetime.date(2026, 3, 1)
    # Day and outcome of each message; the last file brings a late one.
    sent = [[(0, "yes"), (0, "no"), (5, "yes")], [(6, "no"), (7, "yes"), (20, "YES")], [(0, "yes")]]
    topic = FolderTopic(spark, f"{root}/topic")
    for i, part in enumerate(sent):
        rows = spark.createDataFrame([(d, f'{{"deposit":"{v}"}}') for d, v in part], "d int, v string")
        first = int(datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc).timestamp())
        topic.append(rows.select(F.timestamp_seconds(F.col("d") * 86400 + first + 86399).alias("timestamp"),
                                 F.col("v").cast("binary").alias("value")), str(i), num_files=1)
    days = running_days(topic.stream(max_files_per_trigger=1))
    run_complete(days, f"{root}/days", f"{root}/checkpoint")
    got = {(r["day"] - start).days: tuple(r)[1:] for r in with_last_days(read_result(days, f"{root}/days")).collect()}
    assert got == {0: (3, 2, 2 / 3, 3, 2, 2 / 3), 5: (1, 1, 1.0, 4, 3, 3 / 4), 6: (1, 0, 0.0, 5, 3, 3 / 5),
                   7: (1, 1, 1.0, 3, 2, 2 / 3), 20: (1, 0, 0.0, 1, 0, 0.0)}


def test_uploads_reach_every_tile(spark, odd_dir):
    good = landing.judged_lines(read_table(spark, odd_dir, "landing_lines")).where("reason is null").count()
    path = work_dir(spark, "test-uploads")
    landing.store_landing(read_table(spark, odd_dir, "landing_lines"), path)
    records = landing.stored_records(spark, path).toPandas()
    tiles = bank.uploads_to_dashboard(spark, odd_dir).toPandas()
    amount = tiles.groupby("tile")["amount"].sum()
    yes = int((records["deposit"] == "yes").sum())
    assert amount["raw_rows"] == good == len(records)
    assert amount["marital"] == amount["education"] == amount["job"] == yes
    contact = tiles[tiles["tile"] == "contact"]
    assert contact[contact["series"] == "total"]["amount"].sum() == good
    assert contact[contact["series"] == "yes"]["amount"].sum() == yes
    assert amount["housing"] == len(records.dropna(subset=["housing", "deposit"]))


def test_stream_keeps_one_copy_of_each_value(spark, odd_dir):
    messages = [(r["topic"], r["value"] and bytes(r["value"])) for r in read_table(spark, odd_dir, "topic_messages").collect()]
    got = [(r["topic"], r["value"] and bytes(r["value"])) for r in bank.stream_dedupe_within_watermark(spark, odd_dir).collect()]
    want = Counter({m for m in messages if m[1]}) + Counter(m for m in messages if not m[1])
    assert Counter(got) == want
