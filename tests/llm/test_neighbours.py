"""Neighbours of stored vectors against all inner products."""

import os

import numpy as np
import pytest

from tallyflow.llm import neighbours


@pytest.fixture(scope="module")
def stored_vectors(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))


def all_products(vectors):
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect() if r["embedding"]]
    names, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    products = {}
    for name, v in zip(names, x):
        if name % 20 == 0:
            scores = (x * v).sum(axis=1)
            products[name] = {int(n): s for n, s in zip(names, scores) if n != name}
    return products


def by_query(found):
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return lists


@pytest.mark.parametrize("share, least", [(None, 0.9), (1.0, 1.0)])
def test_recall_ranks_and_scores(stored_vectors, monkeypatch, share, least):
    # Small shelves and groups, so that queries meet their entries in many places.
    monkeypatch.setattr(neighbours, "ENTRIES", 300)
    monkeypatch.setattr(neighbours, "QUERIES", 40)
    products, hits = all_products(stored_vectors), 0
    got = by_query(neighbours.nearest_neighbours(stored_vectors, share=share))
    assert set(got) == set(products)
    for query, found in got.items():
        best = sorted(products[query].items(), key=lambda x: (-x[1], x[0]))[:20]
        assert [r[0] for r in found] == list(range(1, 21))
        assert [r[1:] for r in found] == sorted((r[1:] for r in found), key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(products[query][name], abs=1e-12) for _, name, score in found)
        hits += len({n for n, _ in best} & {r[1] for r in found})
    assert hits >= least * 20 * len(products)


def test_clustered_vectors_need_few_entries():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([c + 0.05 * rng.normal(size=(50, 16)) for c in centres])[rng.permutation(2000)]
    books = [neighbours.fit_centroids(x[:, :8], 22), neighbours.fit_centroids(x[:, 8:], 22)]
    assert neighbours.needed_share(x, books, 20) < 0.3
    assert neighbours.needed_share(x[:1], books, 20) == 1.0


def test_large_cells_lie_on_several_shelves():
    assert neighbours.shelves({0: 3, 1: 4, 2: 25, 5: 9, 6: 1, 7: 1}, 10) == [
        (0, 0, 1), (1, 0, 1), (2, 1, 3), (5, 4, 1), (6, 4, 1), (7, 5, 1)]
