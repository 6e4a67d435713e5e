import csv
import math
from collections import Counter
from datetime import timedelta

from tallyflow.operators.drift import drift
from tallyflow.operators.messages import decode_messages
from tallyflow.plans import bank
from tallyflow.schemas import CONTACT_SCHEMA, EXTENDED_SCHEMA, INT_FIELDS
from tallyflow.sources import landing
from tallyflow.sources.tables import read_table


def test_next_upload_continues_the_numbers(spark, small_dir):
    rows = bank.number_new_uploads(spark, small_dir).orderBy("row_id").collect()
    records = sorted((r["source_file"], r["line_no"]) for r in read_table(spark, small_dir, "bank_records").collect())
    lines = sorted((r["file_name"], r["line_no"]) for r in landing.landing_records(read_table(spark, small_dir, "landing_lines")).collect())
    assert [r["row_id"] for r in rows] == list(range(len(records) + len(lines)))
    assert [tuple(r)[1:] for r in rows] == records + lines


def test_uploads_with_headers_of_their_own(spark, odd_dir):
    got = Counter(map(tuple, bank.ingest_changed_uploads(spark, odd_dir).collect()))
    files = {}
    for r in read_table(spark, odd_dir, "changed_uploads").collect():
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"].removesuffix("\r")
    wanted = Counter()
    for lines in files.values():
        header = next(csv.reader([lines[1].removeprefix("﻿")]))
        for n, line in lines.items():
            values = next(csv.reader([line]), [])
            if n == 1 or not line.strip() or len(values) != len(header):
                continue
            fields = {k: v for k, v in zip(header, values) if v != ""}
            try:
                for name in [*INT_FIELDS, "score"]:
                    if name in fields:
                        assert " " not in fields[name] and "_" not in fields[name]
                        fields[name] = float(fields[name]) if name == "score" else int(fields[name])
                        assert name == "score" or abs(fields[name]) < 2 ** 31
            except (ValueError, AssertionError):
                continue
            wanted[tuple(fields.get(n) for n in EXTENDED_SCHEMA.names)] += 1
    assert got == wanted


def test_older_messages_decode_as_before(spark, odd_dir):
    messages = read_table(spark, odd_dir, "topic_messages")
    old, new = decode_messages(messages, CONTACT_SCHEMA), decode_messages(messages, EXTENDED_SCHEMA)
    assert new.drop("channel", "score").exceptAll(old).count() == 0 and new.count() == old.count()


def test_rolling_profile_is_within_its_error_limits(spark, odd_dir):
    messages = decode_messages(read_table(spark, odd_dir, "topic_messages"), keep=("timestamp", "value")).select(
        "timestamp", "value", "duration").collect()
    days = {}
    for r in messages:
        days.setdefault(r["timestamp"].date(), []).append(r)
    got = {r["day"]: r for r in bank.rolling_profile_from_daily_summaries(spark, odd_dir).collect()}
    assert set(got) == set(days)
    for day, row in got.items():
        span = [r for i in range(30) for r in days.get(day - timedelta(days=i), [])]
        different = len({bytes(r["value"]) for r in span if r["value"]})
        durations = sorted(r["duration"] for r in span if r["duration"] is not None)
        assert (row["n_messages"], row["n_durations"]) == (len(span), len(durations))
        assert abs(row["n_distinct"] - different) <= (0 if different <= 100 else 0.05 * different)
        if durations:
            places = [i + 1 for i, d in enumerate(durations) if d == row["median_duration"]]
            middle = math.ceil(len(durations) / 2)
            assert min(abs(p - middle) for p in places) <= 0.01 * len(durations)
        else:
            assert row["median_duration"] is None


def test_drift_equals_the_definition(spark, odd_dir):
    records = read_table(spark, odd_dir, "bank_records").select(*CONTACT_SCHEMA.names)
    messages = decode_messages(read_table(spark, odd_dir, "topic_messages"), keep=())
    left, right = records.toPandas().astype(object), messages.toPandas().astype(object)
    got = {r["field"]: r for r in drift(records, messages).collect()}
    assert set(got) == set(CONTACT_SCHEMA.names)
    for name, row in got.items():
        a, b = (Counter(None if v is None or v != v else v for v in side[name]) for side in (left, right))
        n, m = sum(a.values()), sum(b.values())
        assert abs(row["nulls_left"] - a[None] / n) < 1e-12 and abs(row["nulls_right"] - b[None] / m) < 1e-12
        if name in INT_FIELDS:
            del a[None], b[None]
            n, m, x, y, apart = sum(a.values()), sum(b.values()), 0, 0, 0
            for v in sorted({*a, *b}):
                x, y = x + a[v], y + b[v]
                apart = max(apart, abs(x / n - y / m))
        else:
            apart = sum(abs(a[v] / n - b[v] / m) for v in {*a, *b}) / 2
        assert abs(row["drift"] - apart) < 1e-9, name
    empty = {r["field"]: r["drift"] for r in drift(records, messages.limit(0)).collect()}
    assert empty["age"] is None
    assert all(r["drift"] == 0 for r in drift(records, records.unionByName(records)).collect())
