"""Periodic runs of words: stretches that repeat one passage at least four times over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal), at least ``COPIES * q`` and ``SHORTEST`` words long, that no neighbouring word
extends. Short periods are found by comparing all words with those a fixed lag later.
Longer ones are found by minimizers at doubling scales: inside a run, the least gram of a
window comes back one period later, so two equal minimizers that far apart are a seed,
which is then extended word by word. The work grows with the number of words times its
logarithm, whatever the texts repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallyflow.llm.words import runs as text_runs, split_words

#: Copies of its period, and words, that a run has at least.
COPIES, SHORTEST = 4, 6
#: Shorter periods are found by direct comparison; a power of two.
FIRST_WINDOW = 8


def _mixed(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """One 64-bit hash for each pair of ``a`` and ``b``."""
    h = (a ^ a >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _over_windows(pick: Callable, values: np.ndarray, window: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``window`` values from each place on; ``window`` is a power of two."""
    width = 1
    while width < window:
        values = pick(values, np.roll(values, -width))
        width *= 2
    return values


def _seeds(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal minimizers that are ``window`` to ``2 * window - 1`` apart.

    A place is a minimizer if no gram of some window around it is smaller.
    """
    least = _over_windows(np.minimum, grams, window)
    at = np.flatnonzero(np.roll(_over_windows(np.maximum, least, window), window - 1) == grams)
    at = at[np.argsort(grams[at], kind="stable")]
    apart = np.diff(at)
    found = (np.diff(grams[at]) == 0) & (apart >= window) & (apart < 2 * window)
    return at[:-1][found], apart[found]


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many values of ``a`` and ``b`` are equal before the first that differ."""
    low, step = 0, 64
    while low < min(len(a), len(b)):
        high = min(low + step, len(a), len(b))
        differ = a[low:high] != b[low:high]
        if differ.any():
            return low + int(differ.argmax())
        low, step = high, step * 2
    return low


def _repeats(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether the stretch also has a period that divides ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if _equal_ahead(words[start:start + length - lag], words[start + lag:start + length]) == length - lag:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_runs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, one row each, by start and period.

    ``words`` holds the numbers of the words of all texts and ``firsts`` where each text
    begins. A run stays within its text.
    """
    ends = np.append(firsts[1:], len(words))
    # A number of its own after each text keeps stretches of two texts from being equal.
    top = int(words.max(initial=0)) + 1
    text = np.insert(words.astype(np.int64), ends, top + np.arange(len(ends)))
    sizes = ends - firsts + 1
    found: set[tuple[int, int, int]] = set()

    def keep(start: int, equal: int, period: int) -> None:
        length = equal + period
        if length >= max(SHORTEST, COPIES * period) and not _repeats(text, start, length, period):
            found.add((start, length, period))

    for lag in range(1, FIRST_WINDOW):
        same = np.concatenate([[False], text[:-lag] == text[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] >= max(SHORTEST, COPIES * lag) - lag
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            keep(start, end - start, lag)

    place, grams, width, window = np.arange(len(text)), _mixed(text.astype(np.uint64)), 1, FIRST_WINDOW
    while (sizes > COPIES * window).any():
        # Texts too short for a run of this scale drop out.
        left = np.repeat(sizes > COPIES * window, sizes)
        place, grams, sizes = place[left], grams[left], sizes[sizes > COPIES * window]
        while width < 2 * window:
            grams, width = _mixed(grams, np.roll(grams, -width)), width * 2
        at, apart = _seeds(grams, window)
        order = np.lexsort((at, apart))
        seen = (0, 0)
        for start, lag in zip(place[at[order]].tolist(), apart[order].tolist()):
            if seen[0] == lag and start < seen[1]:
                continue
            end = start + _equal_ahead(text[start:], text[start + lag:])
            begin = start - _equal_ahead(text[:start][::-1], text[:start + lag][::-1])
            seen = lag, end
            keep(begin, end - begin, lag)
        window *= 2

    rows = np.array(sorted((start, period, length) for start, length, period in found), np.int64).reshape(-1, 3)
    # Back to places among the words alone.
    rows[:, 0] -= np.searchsorted(ends + np.arange(len(ends)), rows[:, 0])
    return rows[:, [0, 2, 1]]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs`` (doc_id, text).

    ``runs`` lists start (number of a word, from 0), length and period by start, then
    period. ``collapsed`` is the text without the words that only repeat: of each run its
    first period stays. Its words are joined by one space. A text that is null, empty or
    white space has no runs and collapses to nothing; repeated rows are handled each, and
    further columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_runs(batch["text"]):
                words, firsts, distinct = split_words(texts)
                found = find_runs(words, firsts)
                text = np.searchsorted(firsts, found[:, 0], side="right") - 1
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                offsets = np.append(np.add.reduceat(kept, firsts, dtype=np.int64), 0)
                lists = pa.LargeListArray.from_arrays(np.cumsum(offsets) - offsets, distinct.take(pa.array(words[kept])))
                places = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0] - firsts[text]), pa.array(found[:, 1]), pa.array(found[:, 2])],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:row + len(texts)],
                     pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), places),
                     pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with most copies, and checksums of its runs and collapsed text.

    ``exponent_milli`` is the run's length in periods, in thousandths, rounded down. Of
    equal ones the run that starts first counts, then the one of the shorter period.
    Documents without runs have nulls there.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("_copies"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    line = lambda r: F.concat_ws(",", *(r[n].cast("string") for n in ("start", "length", "period")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    found = repeated_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("_best"),
                                       F.sha2(lines, 256).alias("runs_sha256"),
                                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", *(f"_best.{n}" for n in ("start", "length", "period")),
                        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
