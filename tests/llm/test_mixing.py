"""The weighted sample of each source against a plain sorted version."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import mixing


def plainly_taken(rows, goals):
    """Times each row is taken: whole epochs, then documents in the order of their keys, then the one that fits best."""
    taken = {}
    for source, goal in goals.items():
        own = sorted((r["_key"], r["_hash"], r["_size"], r["doc_id"]) for r in rows if r["source"] == source)
        size = sum(r[2] for r in own)
        epochs, left = int(goal // size), goal - goal // size * size
        chosen = set()
        while len(chosen) < len(own) and own[len(chosen)][2] <= left:
            left -= own[len(chosen)][2]
            chosen.add(own[len(chosen)][3])
        near = [(abs(n - left), key, doc) for key, _, n, doc in own if doc not in chosen and abs(n - left) < left]
        chosen |= {min(near)[2]} if near else set()
        taken |= {doc: epochs + (doc in chosen and epochs < 3) for *_, doc in own}
    return taken


@pytest.mark.parametrize("ranges, sorted_rows", [(4096, 10_000), (16, 5)])
def test_sample_equals_sorted_documents(make_docs, monkeypatch, ranges, sorted_rows):
    monkeypatch.setattr(mixing, "KEY_RANGES", ranges)
    monkeypatch.setattr(mixing, "SORTED_ROWS", sorted_rows)
    rng = random.Random(8)
    # One source holds nothing but symbols, whose weights are all the least.
    text = {"symbols": "## %% 11", "prose": "plain words here", None: "half ## of it"}
    docs = make_docs([(i, " ".join([text[s]] * rng.randrange(1, 30)), s)
                      for i, s in enumerate(rng.choices(list(text), (5, 4, 1), k=1500))])
    got = mixing.mix_sources(docs).collect()
    rows = mixing._keyed(docs).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["_size"]
    want = plainly_taken(rows, mixing.targets(dict(sizes)))
    assert {r["doc_id"]: r["taken"] // r["size"] for r in got} == want


def test_heavier_documents_are_taken_more_often(make_docs):
    docs = make_docs([(i, f"word {i}", "a" if i < 4000 else "b") for i in range(5000)])
    got = mixing.mix_sources(docs, F.when(F.length("text") % 2 == 0, 1.0).otherwise(4.0)).collect()
    shares = defaultdict(list)
    for r in got:
        if r["doc_id"] < 4000:
            shares[len(f"word {r['doc_id']}") % 2].append(r["taken"] > 0)
    light, heavy = (sum(x) / len(x) for x in (shares[0], shares[1]))
    # Of documents four times as heavy a share 1 - (1 - light) ** 4 is expected.
    assert heavy == pytest.approx(1 - (1 - light) ** 4, abs=0.05)


def test_documents_without_words_are_left_out(make_docs):
    docs = make_docs([(1, "", "a"), (2, None, "a"), (3, " \n", "b"), (4, "one two", "b")])
    assert {r["doc_id"] for r in mixing.mixed_documents(docs).collect()} == {4}
    assert {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 2}
