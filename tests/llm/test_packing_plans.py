"""Packing plans of few pieces against the least number of sequences there can be."""

import random
from collections import Counter

import numpy as np

from tallyflow.llm.packing import SumIndex, plan


def fewest(lengths, capacity):
    """Number of sequences of the best packing, by trying every place for every piece."""
    best = len(lengths)

    def put(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[at]:
                others = list(rooms)
                others.remove(room)
                put(at + 1, [*others, room - lengths[at]])
        put(at + 1, [*rooms, capacity - lengths[at]])

    put(0, [])
    return best


def test_small_cases_need_hardly_more_than_the_fewest_sequences():
    rng, more = random.Random(3), Counter()
    for _ in range(400):
        lengths = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 10))), reverse=True)
        used = sum(times for _, times in plan(dict(Counter(lengths)), 20))
        more[used - fewest(lengths, 20)] += 1
    assert set(more) <= {0, 1} and more[0] >= 380


def test_index_finds_a_complement_whenever_there_is_one():
    rng = random.Random(6)
    for _ in range(300):
        counts = np.array([0, *(rng.choice([0, 0, 0, 1, 2]) for _ in range(23)), 0])
        index = SumIndex(counts)
        for length in np.flatnonzero(counts).tolist():
            left = [x for x, n in enumerate(counts) for _ in range(n)]
            left.remove(length)
            sums = {0: {0}, 1: set(), 2: set(), 3: set()}
            for x in left:
                for n in (3, 2, 1):
                    sums[n] |= {s + x for s in sums[n - 1]}
            found = index.complement(length)
            wanted = next((n for n in (1, 2, 3) if 24 - length in sums[n]), None)
            assert (found and len(found)) == wanted
            assert not found or (sum(found) == 24 - length and not Counter(found) - Counter(left))
