"""Gated attention against its definition, one document at a time."""

import numpy as np
import pytest

from tallyflow.llm.quality import Attention

SHAPES = {"encode": (5, 3), "shift": 3, "see": (3, 3), "gate": (3, 3), "attend": 3, "score": 3, "base": ()}


@pytest.fixture
def bags():
    draw = np.random.default_rng(4)
    weights = {k: np.asarray(draw.normal(0, 0.7, s)) for k, s in SHAPES.items()}
    return Attention(np.zeros(5), np.ones(5), weights), [draw.normal(size=(n, 5)) for n in (1, 4, 7, 2)], np.array([1, 0, 0, 1])


def plain_score(w, passages):
    coded = [np.tanh(x @ w["encode"] + w["shift"]) for x in passages]
    raw = np.array([w["attend"] @ (np.tanh(c @ w["see"]) / (1 + np.exp(-c @ w["gate"]))) for c in coded])
    share = np.exp(raw) / np.exp(raw).sum()
    return 1 / (1 + np.exp(-(sum(s * c for s, c in zip(share, coded)) @ w["score"] + w["base"])))


def plain_loss(w, documents, labels):
    scores = np.array([plain_score(w, x) for x in documents])
    return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))


def together(documents):
    sizes = np.array([len(x) for x in documents])
    return np.concatenate(documents), np.cumsum(sizes) - sizes


def test_scores_equal_the_definition(bags):
    model, documents, _ = bags
    assert np.allclose(model.scores(*together(documents)), [plain_score(model.weights, x) for x in documents])


def test_slopes_equal_small_differences_of_the_loss(bags):
    model, documents, labels = bags
    found = model.slopes(*together(documents), labels)
    for name, weight in model.weights.items():
        for place in np.ndindex(weight.shape):
            step = np.zeros(weight.shape)
            step[place] = 1e-5
            up, down = (plain_loss(model.weights | {name: weight + s * step}, documents, labels) for s in (1, -1))
            assert np.isclose(np.asarray(found[name])[place], (up - down) / 2e-5, atol=1e-7), name
