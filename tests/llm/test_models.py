"""Classifiers on held-out rows, and neighbours against all inner products."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyflow.llm.neighbours import cells_in_order, nearest_neighbours
from tallyflow.llm.quality import document_quality, quality_scores
from tallyflow.llm.toxicity import document_toxicity, toxicity_scores

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.94)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = job(spark, folder).where("held_out").join(labels, "doc_id")
    assert got.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    assert got.where("score < 0 or score > 1").count() == 0


def test_odd_rows_get_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(2, 0, 0), (4, 1, 0), (4, 1, 0), (5, None, 1), (None, 1, 1), (6, 1, None)], LABELS)
    for scores in (quality_scores, toxicity_scores):
        for known in (labels, labels.limit(0)):
            got = scores(odd_docs, known, F.lit(False)).collect()
            assert len(got) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in got)
        assert scores(no_docs, labels, F.lit(False)).count() == 0


def test_rare_toxic_texts_are_learned_from_all_labels(spark):
    """Made-up texts: few are toxic, and they come last in the order in which samples are drawn."""
    rng = random.Random(2)
    ids = [r["id"] for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    toxic = set(ids[-24:])
    plain = ["river", "stone", "market", "window", "paper", "garden", "winter", "letter"]
    rows = [(i, " ".join(rng.choices(plain, k=12) + ["zgrobnak"] * (i in toxic)), int(i in toxic)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity_scores(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.col("doc_id") % 5 == 0)
    assert {r["doc_id"] for r in got.where("predicted = 1").collect()} == toxic


def test_cells_come_in_order():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=6), rng.normal(size=5)
    sums = [a[i] + b[j] for i, j in cells_in_order(a, b)]
    assert len(sums) == 30 and sums == sorted(sums, reverse=True)


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)] + [(1000 + i, [1.0] * 8) for i in range(400)]
    bad = [(2000, None), (2020, [0.0] * 8), (2040, [1.0, None] + [1.0] * 6), (2060, [float("nan")] * 8), (2080, [float("inf")] * 8), (2100, [1.0])]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    names = np.array([i for i, _ in rows])
    hits = 0
    for q, v in zip(names, x):
        if q % 20 == 0:
            scores = (x * v).sum(axis=1)
            scores[names == q] = -np.inf
            hits += len(set(names[np.lexsort((names, -scores))[:20]]) & set(got[q]))
    assert set(got) == {i for i in names if i % 20 == 0} and hits >= 0.9 * 20 * len(got)
    # Equal vectors tie, and the smaller ids win.
    assert got[1000] == [x for x in range(1001, 1021)] or set(got[1000]) - set(range(1001, 1021)) <= set(range(600))
    few = vectors.where("vec_id < 8 or vec_id = 20")
    assert nearest_neighbours(few).groupBy("query_id").count().where("count = 8").count() == 2
    assert nearest_neighbours(vectors.limit(0)).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, odd_docs, no_docs, small_dir):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, small_dir).columns == docs.columns
    assert corpus_pipeline.run(spark, small_dir).count() > 0
