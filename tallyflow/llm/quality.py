"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Each passage is
encoded from its character kinds and repetitions; a gated attention layer learns from
the document labels which passages matter, and the weighted sum of the encodings is
scored. So a stretch of junk in a long text counts, though its passages have no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyflow.llm.toxicity import known_labels
from tallyflow.llm.words import code_points, runs, split_words

PASSAGE_WORDS = 32
#: Labelled documents to learn from, with all their passages.
TRAINING_DOCUMENTS = 4_000
#: Passages whose gradient is computed at a time.
BLOCK_PASSAGES = 1 << 16
#: Kinds of characters: lower-case, upper-case and other letters, digits, and ASCII marks one by one.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 4 + len(MARKS)
FEATURES = KINDS + 4
HIDDEN = 12


def _kinds() -> np.ndarray:
    table = np.full(129, 2)
    table[97:123], table[65:91], table[48:58] = 0, 1, 3
    table[[ord(c) for c in MARKS]] = 4 + np.arange(len(MARKS))
    return table


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of ``texts``, and where each text's passages begin.

    Features are the share of each character kind, the share of words that occur
    again in the passage or right after themselves, word length, and fullness.
    """
    words, firsts, distinct = split_words(texts)
    codes, begin = code_points(distinct)
    kind = _kinds()[np.minimum(codes, 128)]
    word = np.repeat(np.arange(len(distinct)), np.diff(np.r_[begin, len(codes)]))
    solid = codes != 10
    held = np.bincount(word[solid] * KINDS + kind[solid], minlength=len(distinct) * KINDS)
    held = held.reshape(-1, KINDS).astype(np.float32)

    sizes = np.diff(np.r_[firsts, len(words)])
    counts = -(-sizes // PASSAGE_WORDS)
    first_passage = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first_passage, counts)
    starts = np.repeat(firsts, counts) + within * PASSAGE_WORDS
    length = np.diff(np.r_[starts, len(words)])
    owner = np.repeat(np.arange(len(starts)), length)

    # A few thousand passages at a time, so that a very long text needs little memory.
    ends = np.r_[starts[1:], len(words)]
    chars = np.concatenate([np.add.reduceat(held[words[starts[i]:ends[i:i + 4096][-1]]], starts[i:i + 4096] - starts[i], axis=0)
                            for i in range(0, len(starts), 4096)])
    total = np.maximum(chars.sum(axis=1), 1)
    different = np.bincount(np.unique(owner * len(distinct) + words) // len(distinct), minlength=len(starts))
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    features = np.column_stack([
        np.sqrt(chars / total[:, None]), 1 - different / length, np.add.reduceat(again, starts) / length,
        np.log1p(total / length) / 3, length / PASSAGE_WORDS])
    return features.astype(np.float32), first_passage


@dataclass
class Attention:
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(np.r_[firsts, len(x)])
        coded = np.tanh(x @ w["encode"] + w["shift"])
        seen, gate = np.tanh(coded @ w["see"]), 1 / (1 + np.exp(-coded @ w["gate"]))
        raw = (seen * gate) @ w["attend"]
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, firsts), sizes))
        share = power / np.repeat(np.add.reduceat(power, firsts), sizes)
        bag = np.add.reduceat(share[:, None] * coded, firsts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["base"], -30, 30)))
        return {"coded": coded, "seen": seen, "gate": gate, "share": share, "bag": bag, "score": score}

    def scores(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward((features - self.mean) / self.spread, firsts)["score"]

    def slopes(self, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, f, sizes = self.weights, self._forward(x, firsts), np.diff(np.r_[firsts, len(x)])
        off = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(off[:, None] * w["score"], sizes, axis=0)
        to_share = (to_bag * f["coded"]).sum(axis=1)
        inner = np.repeat(np.add.reduceat(f["share"] * to_share, firsts), sizes)
        to_raw = (f["share"] * (to_share - inner))[:, None] * w["attend"]
        to_seen = to_raw * f["gate"] * (1 - f["seen"] ** 2)
        to_gate = to_raw * f["seen"] * f["gate"] * (1 - f["gate"])
        to_coded = f["share"][:, None] * to_bag + to_seen @ w["see"].T + to_gate @ w["gate"].T
        to_code = to_coded * (1 - f["coded"] ** 2)
        raw = (f["share"] * (to_share - inner)) @ (f["seen"] * f["gate"])
        return {"encode": x.T @ to_code, "shift": to_code.sum(axis=0), "see": f["coded"].T @ to_seen,
                "gate": f["coded"].T @ to_gate, "attend": raw, "score": f["bag"].T @ off, "base": off.sum()}


def train(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.03,
          decay: float = 1e-4, seed: int = 7) -> Attention:
    """Fit to labelled bags with Adam; the same bags always give the same weights."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (features.shape[1], HIDDEN), "shift": HIDDEN, "see": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": HIDDEN, "score": HIDDEN, "base": ()}
    weights = {k: np.asarray(draw.normal(0, 0.3, s)) * (k not in ("shift", "base")) for k, s in shapes.items()}
    model = Attention(features.mean(axis=0, dtype=float), features.std(axis=0, dtype=float) + 0.02, weights)
    # Whole documents, in blocks that bound what a step needs beside the features.
    cuts = [*np.unique(firsts // BLOCK_PASSAGES, return_index=True)[1], len(firsts)]
    ends = np.r_[firsts, len(features)]
    blocks = [(features[ends[a]:ends[b]], firsts[a:b] - firsts[a], labels[a:b]) for a, b in zip(cuts, cuts[1:])]

    def slopes() -> dict[str, np.ndarray]:
        parts = [(model.slopes((x - model.mean) / model.spread, f, y), len(y) / len(labels)) for x, f, y in blocks]
        return {k: sum(part[k] * share for part, share in parts) for k in weights}

    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, slope in slopes().items():
            slope = slope + decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> Attention | float | None:
    """Learn from at most ``TRAINING_DOCUMENTS`` labelled rows; with one class only, the share of label 1, and None without labels."""
    known = known_labels(labels, "quality")
    if held_out is not None:
        known = known.where(~held_out)
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch["text"]):
                features, firsts = passages(texts)
                bags = np.split(features, firsts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in bags], pa.binary()), batch["quality"][row:row + len(texts)]],
                    ["passages", "quality"])

    # The sample has a fixed number of short rows, so every task can hold it.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int"))
    bags = rows.mapInArrow(encode, "passages binary, quality int").toPandas().sort_values(["passages", "quality"])
    if bags["quality"].nunique() < 2:
        return float(bags["quality"].mean()) if len(bags) else None
    features = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in bags["passages"]]
    sizes = np.array([len(x) for x in features])
    return train(np.concatenate(features), np.cumsum(sizes) - sizes, bags["quality"].to_numpy())


def with_quality(docs: DataFrame, model: Attention | float, column: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text (null: empty) in ``column``."""
    names, place = [*docs.columns, column], docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch.column(place)):
                found = model.scores(*passages(texts)) if isinstance(model, Attention) else np.full(len(texts), model)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns, pa.array(found, pa.float64())], names)

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality) not held out.

    Returns doc_id, held_out, score (0 to 1, higher for better text) and predicted (1
    from 0.5 on). Empty texts are scored too; repeated rows are scored each; other
    columns are ignored. An empty table gives no rows. Without labels every score is 0.
    """
    model = fit_quality(docs, labels, held_out) or 0.0
    scored = with_quality(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; every third part by checksum of the doc_id is held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
