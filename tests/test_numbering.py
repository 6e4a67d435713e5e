from pyspark.sql import functions as F

from tallyflow.operators import numbering
from tallyflow.sources.tables import read_table


def _expected_ids(pdf):
    ordered = pdf.sort_values(["source_file", "line_no"], kind="mergesort").reset_index(drop=True)
    return list(zip(ordered["source_file"], ordered["line_no"]))


def test_dense_ids_cover_every_row_once(spark, odd_dir):
    rec = read_table(spark, odd_dir, "bank_records").select("source_file", "line_no")
    pdf = rec.toPandas()
    for parts in (1, 7):
        ids = numbering.dense_row_id(rec.repartition(parts), "source_file", "line_no", bucket_size=64)
        got = sorted((r["row_id"], r["source_file"], r["line_no"]) for r in ids.collect())
        assert [g[0] for g in got] == list(range(len(pdf)))
        # Python sorts text by code point, like Spark.
        assert [(g[1], g[2]) for g in got] == sorted(_expected_ids(pdf))


def test_chunk_plan_and_slice(spark, small_dir):
    rec = read_table(spark, small_dir, "bank_records")
    n = rec.count()
    plan = numbering.chunk_plan(numbering.dense_row_id(rec, "source_file", "line_no"), size=1000)
    rows = sorted(plan.collect())
    assert [r["chunk_id"] for r in rows] == list(range(-(-n // 1000)))
    assert sum(r["n_rows"] for r in rows) == n
    assert all(r["n_rows"] == 1000 for r in rows[:-1])
    last = numbering.last_chunk_index(rec)
    sliced = numbering.chunk_slice(rec, "source_file", "line_no", last)
    full = numbering.dense_row_id(rec, "source_file", "line_no")
    want = full.where(F.col("row_id") >= last * 1000).drop("row_id")
    assert sliced.exceptAll(want).count() == 0 and want.exceptAll(sliced).count() == 0


def test_empty_input_has_no_chunks(spark, small_dir):
    rec = read_table(spark, small_dir, "bank_records").where(F.lit(False))
    assert numbering.chunk_plan(numbering.dense_row_id(rec, "source_file", "line_no")).count() == 0
    assert numbering.last_chunk_index(rec) == -1


def test_global_positions(spark):
    df = spark.createDataFrame([(f"k{i % 37}", i % 5) for i in range(200)], "k string, v int").distinct()
    ranked = numbering.global_positions(df.repartition(4), [F.col("v").desc(), F.col("k").asc()])
    got = [(r["v"], r["k"]) for r in ranked.orderBy("position").collect()]
    assert got == sorted(((r["v"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(r["position"] for r in ranked.collect()) == list(range(1, df.count() + 1))


def test_stored_offsets_number_like_counted_ones_and_shuffle_no_group(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("file-"), F.col("id") % 3)).alias("f"),
                                    (F.col("id") * 7 % 3001).alias("n"))
    offsets = numbering.bucket_offsets(rows, "f", "n", 1 << 16).localCheckpoint()
    got = numbering.dense_row_id(rows, "f", "n", offsets=offsets)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, numbering.dense_row_id(rows, "f", "n").collect()))
    assert got.columns == ["f", "n", "row_id"]
    assert "hashpartitioning(_start" in got._jdf.queryExecution().executedPlan().toString()
