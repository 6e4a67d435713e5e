import math

from pyspark.sql import functions as F

from tallyflow.operators.profile import approx_distinct_per_field, approx_quantiles_by, text_field_profile
from tallyflow.schemas import CONTACT_FIELDS, TEXT_FIELDS
from tallyflow.sources.tables import read_table


def test_distinct_counts_within_bounds(spark, odd_dir):
    df = read_table(spark, odd_dir, "bank_records")
    got = {r["field"]: r["n_distinct"] for r in approx_distinct_per_field(df).collect()}
    assert set(got) == set(CONTACT_FIELDS)
    for f in CONTACT_FIELDS:
        exact = df.where(F.col(f).isNotNull()).select(f).distinct().count()
        if exact <= 100:
            assert got[f] == exact, f
        else:
            assert abs(got[f] - exact) <= 0.05 * exact, f


def test_quantiles_are_values_near_their_rank(spark, odd_dir):
    df = read_table(spark, odd_dir, "bank_records")
    got = approx_quantiles_by(df, "deposit", "duration").collect()
    pdf = df.select("deposit", "duration").where(F.col("duration").isNotNull()).toPandas()
    for r in got:
        group = pdf[pdf["deposit"].isna()] if r["deposit"] is None else pdf[pdf["deposit"] == r["deposit"]]
        values = sorted(group["duration"].tolist())
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in values
            target = math.ceil(p * n)
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_text_profile_sums_to_row_count(spark, odd_dir):
    df = read_table(spark, odd_dir, "bank_records")
    prof = text_field_profile(df)
    sums = {r["field"]: r["s"] for r in prof.groupBy("field").agg(F.sum("n").alias("s")).collect()}
    assert sums == {f: df.count() for f in TEXT_FIELDS}
