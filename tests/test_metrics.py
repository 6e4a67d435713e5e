from pyspark.sql import functions as F

from tallyflow.operators import metrics
from tallyflow.operators.metrics import LOG_FORMS, log_rows, partial_logs

from fixtures import golden_df


def as_dict(df, key_cols, val_cols):
    return {tuple(r[k] for k in key_cols): tuple(r[v] for v in val_cols) for r in df.collect()}


def test_filter_outcome_is_exact(spark):
    df = golden_df(spark)
    assert metrics.filter_outcome(df).count() == 7


def test_filtered_counts(spark):
    df = golden_df(spark)
    assert as_dict(metrics.filtered_count(df, "job"), ["job"], ["nb_depots"]) == {
        ("admin",): (2,), ("technician",): (2,), ("retired",): (1,), ("student",): (1,), (None,): (1,)}
    assert as_dict(metrics.filtered_count(df, "marital"), ["marital"], ["nb_depots"]) == {
        ("married",): (3,), ("single",): (3,), ("divorced",): (1,)}
    assert as_dict(metrics.filtered_count(df, "education"), ["education"], ["nb_depots"]) == {
        ("tertiary",): (3,), ("secondary",): (2,), ("primary",): (1,), ("unknown",): (1,)}


def test_rate_and_cross_count(spark):
    df = golden_df(spark)
    rate = as_dict(metrics.rate_by(df, "contact"), ["contact"], ["yes_count", "total"])
    assert rate == {("cellular",): (5, 7), ("telephone",): (1, 2), ("unknown",): (1, 2), (None,): (0, 1)}
    cross = as_dict(metrics.cross_count(df, ["housing", "deposit"]), ["housing", "deposit"], ["nb"])
    assert cross == {("no", "yes"): (5,), ("yes", "no"): (3,), ("yes", "yes"): (1,), ("yes", None): (1,),
                     (None, "yes"): (1,), ("unknown", "YES"): (1,)}


def test_one_pass_partials_equal_separate_aggregates(spark, odd_dir):
    from tallyflow.sources.tables import read_table
    df = read_table(spark, odd_dir, "bank_records")
    partials = partial_logs(df).cache()
    expected = {
        "deposit_by_job": metrics.filtered_count(df, "job"),
        "deposit_by_marital": metrics.filtered_count(df, "marital"),
        "deposit_by_education": metrics.filtered_count(df, "education"),
        "yes_rate_by_contact": metrics.rate_by(df, "contact"),
        "deposit_by_housing": metrics.cross_count(df, ["housing", "deposit"]),
    }
    for name in LOG_FORMS:
        got = log_rows(partials, name, F.lit(7)).drop("batch_id")
        want = expected[name].select(*got.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_per_batch_rates_from_fixture(spark):
    df = golden_df(spark)
    from tallyflow.operators.numbering import dense_row_id
    numbered = dense_row_id(df.withColumn("g", F.lit("f")).withColumn("s", F.monotonically_increasing_id()),
                            "g", "s")
    batched = numbered.withColumn("batch_id", F.expr("row_id div 5"))
    rows = (batched.groupBy("batch_id", "contact")
            .agg(F.count(F.lit(1)).alias("total"), F.sum(F.when(F.col("deposit") == "yes", 1).otherwise(0)).alias("y"))
            .collect())
    got = {(r["batch_id"], r["contact"]): (r["y"], r["total"]) for r in rows}
    assert got == {(0, "cellular"): (3, 4), (0, "telephone"): (0, 1), (1, "cellular"): (1, 2),
                   (1, "telephone"): (1, 1), (1, "unknown"): (1, 2), (2, "cellular"): (1, 1), (2, None): (0, 1)}
