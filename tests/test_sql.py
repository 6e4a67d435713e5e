"""Every job that plain SQL can state gives the same rows as its statement in another engine."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tallyflow.operators.messages import decode_messages
from tallyflow.plans import bank, bank_sql
from tallyflow.sources.tables import read_table

STATEMENTS = {
    bank.deposit_by_job: bank_sql.DEPOSIT_BY_JOB_SQL,
    bank.deposit_by_marital: bank_sql.DEPOSIT_BY_MARITAL_SQL,
    bank.deposit_by_education: bank_sql.DEPOSIT_BY_EDUCATION_SQL,
    bank.yes_rate_by_contact: bank_sql.YES_RATE_BY_CONTACT_SQL,
    bank.deposit_by_housing: bank_sql.DEPOSIT_BY_HOUSING_SQL,
    bank.yes_rate_by_month: bank_sql.YES_RATE_BY_MONTH_SQL,
    bank.cross_count_loan_deposit: bank_sql.CROSS_COUNT_LOAN_DEPOSIT_SQL,
    bank.filter_outcome: bank_sql.FILTER_OUTCOME_SQL,
    bank.row_count: bank_sql.ROW_COUNT_SQL,
    bank.raw_row_total: bank_sql.RAW_ROW_TOTAL_SQL,
    bank.dense_row_id: bank_sql.DENSE_ROW_ID_SQL,
    bank.chunk_plan: bank_sql.CHUNK_PLAN_SQL,
    bank.chunk_slice: bank_sql.LAST_CHUNK_SLICE_SQL,
    bank.text_field_profile: bank_sql.TEXT_FIELD_PROFILE_SQL,
    bank.repeated_message_report: bank_sql.REPEATED_MESSAGE_REPORT_SQL,
    bank.housing_totals: bank_sql.HOUSING_TOTALS_SQL,
    bank.housing_pivot: bank_sql.HOUSING_PIVOT_SQL,
    bank.marital_share: bank_sql.MARITAL_SHARE_SQL,
    bank.education_share: bank_sql.EDUCATION_SHARE_SQL,
    bank.job_totals: bank_sql.JOB_TOTALS_SQL,
    bank.job_ranking: bank_sql.JOB_RANKING_SQL,
    bank.contact_rate: bank_sql.CONTACT_RATE_SQL,
    bank.rate_aggregation_audit: bank_sql.RATE_AGGREGATION_AUDIT_SQL,
    bank.partial_logs_consistency: bank_sql.PARTIAL_LOGS_CONSISTENCY_SQL,
    bank.retried_batch_report: bank_sql.RETRIED_BATCH_REPORT_SQL,
    bank.events_json_roundtrip: bank_sql.EVENTS_ROUNDTRIP_SQL,
    bank.message_source_text: bank_sql.MESSAGE_TEXT_SQL,
    bank.backlog_replay: bank_sql.BACKLOG_REPLAY_SQL,
    bank.message_sink_roundtrip: bank_sql.MESSAGE_SINK_ROUNDTRIP_SQL,
    bank.raw_table_sink: bank_sql.RAW_TABLE_SINK_SQL,
    bank.compact_old_batches: bank_sql.COMPACT_OLD_BATCHES_SQL,
}


def plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value.replace(tzinfo=None) if getattr(value, "tzinfo", None) else value


def rows_of(rows):
    return Counter(repr(tuple(map(plain, r))) for r in rows)


@pytest.fixture(scope="module")
def other_engine(small_dir):
    engine = duckdb.connect()
    engine.execute("SET TimeZone='UTC'")
    for name in os.listdir(small_dir):
        engine.execute(f"""CREATE VIEW "{name.removesuffix('.parquet')}" AS SELECT * FROM read_parquet('{small_dir}/{name}')""")
    return engine


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda f: f.__name__)
def test_job_equals_its_statement(spark, small_dir, other_engine, job):
    assert rows_of(job(spark, small_dir).collect()) == rows_of(other_engine.execute(STATEMENTS[job]).fetchall())


def test_partials_of_each_batch(spark, odd_dir):
    messages = sorted(decode_messages(read_table(spark, odd_dir, "topic_messages")).collect(), key=lambda r: (r["partition"], r["offset"]))
    total, yes = Counter(), Counter()
    for i, m in enumerate(messages):
        total[i // 500, m["contact"]] += 1
        yes[i // 500, m["contact"]] += m["deposit"] == "yes"
    got = {(r["batch_id"], r["contact"]): tuple(r)[2:] for r in bank.per_batch_partials(spark, odd_dir, size=500).collect()}
    assert got == {k: (n, yes[k], yes[k] / n) for k, n in total.items()}
