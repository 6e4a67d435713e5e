import pandas as pd
import pytest

from tallyflow.operators import reports
from tallyflow.sources.tables import read_table


def _pdf(spark, d, name):
    return read_table(spark, d, name).toPandas()


def test_contact_rate_is_pooled(spark, odd_dir):
    log = read_table(spark, odd_dir, "yes_rate_by_contact")
    pdf = log.toPandas()
    got = {r["contact"]: (r["total"], r["yes_count"], r["yes_rate"]) for r in reports.contact_rate(log).collect()}
    g = pdf.groupby(pdf["contact"].fillna("<null>"))[["total", "yes_count"]].sum()
    for key, row in g.iterrows():
        k = None if key == "<null>" else key
        assert got[k][:2] == (row["total"], row["yes_count"])
        assert got[k][2] == pytest.approx(row["yes_count"] / row["total"])


def test_shares_sum_to_one(spark, odd_dir):
    log = read_table(spark, odd_dir, "deposit_by_marital")
    shares = [r["share"] for r in reports.share_of_total(log, "marital").collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_housing_pivot_keeps_rows_without_listed_outcomes(spark):
    log = spark.createDataFrame(
        [(1, "yes", "no", 3), (2, "yes", "no", 2), (1, "yes", "yes", 1), (1, "unknown", "YES", 4),
         (None, None, "yes", 9), (2, "no", None, 5)],
        "batch_id bigint, housing string, deposit string, nb bigint")
    got = {r["housing"]: (r["no"], r["yes"]) for r in reports.housing_pivot(log).collect()}
    assert got == {"yes": (5, 1), "unknown": (0, 0)}


def test_job_ranking_ties(spark):
    log = spark.createDataFrame([(1, "b", 2), (2, "a", 2), (1, None, 5), (1, "c", 1), (3, "a", 1)],
                                "batch_id bigint, job string, nb_depots bigint")
    got = [(r["position"], r["job"], r["nb_depots"]) for r in reports.job_ranking(log).orderBy("position").collect()]
    assert got == [(1, None, 5), (2, "a", 3), (3, "b", 2), (4, "c", 1)]


def test_consistency_and_retries(spark, odd_dir):
    logs = {n: read_table(spark, odd_dir, n) for n in
            ["deposit_by_job", "deposit_by_marital", "deposit_by_education", "yes_rate_by_contact",
             "deposit_by_housing"]}
    cons = reports.partial_logs_consistency(*logs.values())
    c = logs["yes_rate_by_contact"].toPandas()
    c = c[c["batch_id"].notna()]
    want = c.groupby("batch_id")["total"].sum()
    got = {r["batch_id"]: r["contact_total"] for r in cons.collect()}
    for b, t in want.items():
        assert got[int(b)] == t
    retried = {r["batch_id"]: (r["copies"], r["n_rows"]) for r in reports.retried_batches(logs["yes_rate_by_contact"]).collect()}
    per = c.assign(contact=c["contact"].fillna("<null>")).groupby(["batch_id", "contact"]).size()
    mx = per.groupby(level=0).max()
    assert set(retried) == {int(b) for b, m in mx.items() if m > 1}


def test_raw_row_total(spark, small_dir):
    rec = read_table(spark, small_dir, "bank_records")
    r = reports.raw_row_total(rec).first()
    assert r["n_rows"] == rec.count() and r["n_rows_text"] == f"{rec.count():,}"
