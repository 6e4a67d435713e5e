import hashlib
import random

import numpy as np

from tallyflow.llm.repeats import find_runs, repeated_runs, run_summary


def runs_by_definition(words):
    """Every run, by trying every period at every place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smallest = next(p for p in range(1, q + 1) if all(words[k] == words[k + p] for k in range(i, i + length - p)))
            if smallest == q and length >= max(6, 4 * q):
                found.append((i, length, q))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_text(rng):
    """Made-up words with stretches of random periods, also within each other."""
    words = []
    for _ in range(rng.randint(0, 3)):
        period = [rng.randint(0, rng.choice([1, 3, 300])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33]))]
        if len(period) < 9 and rng.random() < 0.3:
            period = period * rng.randint(4, 6) + [rng.randint(0, 9)]
        length = int(len(period) * rng.uniform(0.5, 7))
        words += (period * 8)[:length]
    return words


def test_runs_equal_those_by_definition():
    rng = random.Random(5)
    for _ in range(25):
        texts = [some_text(rng) for _ in range(4)]
        texts = [t or [0] for t in texts]
        firsts = np.cumsum([0] + [len(t) for t in texts[:-1]])
        wanted = [(int(f) + s, n, q) for f, t in zip(firsts, texts) for s, n, q in runs_by_definition(t)]
        assert list(map(tuple, find_runs(np.concatenate(texts).astype(np.int32), firsts).tolist())) == wanted


def test_collapsed_text_keeps_the_first_period(make_docs):
    rows = [(1, "x " + "a b c " * 5 + "y", None), (2, "no run here", "s"), (3, "ha " * 6, "s"), (4, "ha " * 5, "s")]
    got = {r["doc_id"]: r for r in repeated_runs(make_docs(rows)).collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 15, 3)] and got[1]["collapsed"] == "x a b c y"
    assert got[2]["runs"] == [] and got[2]["collapsed"] == "no run here"
    assert [tuple(r) for r in got[3]["runs"]] == [(0, 6, 1)] and got[3]["collapsed"] == "ha"
    assert got[4]["runs"] == [] and got[4]["collapsed"] == "ha ha ha ha ha"


def test_summary_reports_the_run_with_most_copies(make_docs):
    row = run_summary(make_docs([(7, "a b " * 4 + "c " * 9, None)])).first()
    assert tuple(row)[:6] == (7, 2, 8, 9, 1, 9000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,8,2\n8,9,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = run_summary(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    blank = [r for r in rows if r["doc_id"] in (1, 2, 3)]
    assert all(tuple(r)[1:6] == (0, None, None, None, None) for r in blank)
    assert {r["collapsed_sha256"] for r in blank} == {hashlib.sha256(b"").hexdigest()}
    assert run_summary(no_docs).collect() == []
