"""Neighbours in a table with embeddings of two sizes."""

import numpy as np

from tallyflow.llm.neighbours import nearest_neighbours


def test_each_vector_length_has_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8 if i < 60 else 6).tolist()) for i in range(100)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5).collect()
    assert {r["query_id"] for r in got} == {0, 20, 40, 60, 80} and len(got) == 25
    assert all((r["query_id"] < 60) == (r["vec_id"] < 60) for r in got)
