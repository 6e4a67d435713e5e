"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

The models predict the letters of words from the six letters before them. A letter
that a class has not seen after its context is predicted by a shorter model that both
classes share; it comes from the words of all documents, labelled or not, and backs
off to in how many different contexts a letter occurs. So a rare or new form of an insult
is still likelier under the toxic model, while ordinary rare words are not. A text is
judged by how much likelier the toxic model makes it, per word over its whole length
and in its two most toxic words; a logistic curve turns that into a probability. It is
fitted on a sample of texts with models that haven't seen them; the models that score
the documents then learn from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyflow.llm.scratch import stored
from tallyflow.llm.words import code_points, runs, split_words

#: Letters of a gram in the models of the classes and in the shared one, and bits of a letter: a-z, the end of a word, digits, and four groups of all others.
ORDER, SHARED_ORDER, BITS = 7, 5, 5
DISCOUNT = 0.75
FEATURES = ["mean", "first", "second"]
#: Counts of a gram: in the texts of each class, and in those of them that the curve is fitted on.
CLASSES = ("ordinary", "toxic", "curve_ordinary", "curve_toxic")
#: Grams that a task adds up before it hands them on.
HELD_GRAMS = 4_000_000
#: Bits that mark documents with a label.
LABEL_BITS = 1 << 26
#: Words with more letters count as if they had so many; else long codes and addresses would add up to anything.
LONGEST_WORD = 12
#: Documents of each class that the curve is fitted on, a quarter of the class at most.
CURVE_DOCUMENTS = 1_000


def _letters(codes: np.ndarray) -> np.ndarray:
    """Code points as numbers of ``BITS`` bits; a newline, which ends a word, is 0."""
    letters = np.where((codes >= 97) & (codes < 123), codes - 96, 28 + codes % 4)
    letters[(codes >= 48) & (codes < 58)] = 27
    return np.where(codes == 10, 0, letters).astype(np.int64)


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Grams of all letters of ``words``, word ends included, and where each word's begin."""
    codes, firsts = code_points(pc.utf8_lower(words))
    letters = _letters(codes)
    within = np.arange(len(letters)) - np.repeat(firsts, np.diff(np.r_[firsts, len(letters)]))
    grams = letters.copy()
    for back in range(1, ORDER):
        grams[back:] += np.where(within[back:] >= back, letters[:-back], 0) << BITS * back
    return grams, firsts


def _added(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``grams``, ascending, and the sums of their rows of ``counts``."""
    found, place = np.unique(grams, return_inverse=True)
    return found, np.column_stack([np.bincount(place, c, len(found)).astype(np.int64) for c in counts.T])


def count_grams(texts: DataFrame, names: Sequence[str], order: int) -> DataFrame:
    """How often grams of ``order`` letters stand in ``texts`` (text, place), one column for each of ``names``.

    ``place`` says which column a text counts for. A task adds up its counts before it hands them on.
    """

    def table(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, counts.T)], ["gram", *names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, some in runs(batch["text"]):
                words, firsts, distinct = split_words(some)
                place = np.repeat(batch["place"][row:row + len(some)].to_numpy(), np.diff(np.r_[firsts, len(words)]))
                often = np.bincount(place * len(distinct) + words, minlength=len(names) * len(distinct))
                grams, begin = word_grams(distinct)
                counts = np.repeat(often.reshape(len(names), -1).T, np.diff(np.r_[begin, len(grams)]), axis=0)
                held.append(_added(grams & (1 << BITS * order) - 1, counts))
                size += len(held[-1][0])
                if size > HELD_GRAMS:
                    held = [_added(*(np.concatenate(x) for x in zip(*held)))]
                    size = len(held[0][0])
                    if size > HELD_GRAMS / 2:
                        yield table(*held.pop())
                        size = 0
        if held:
            yield table(*_added(*(np.concatenate(x) for x in zip(*held))))

    counted = texts.mapInArrow(count, "gram long, " + ", ".join(f"{n} long" for n in names))
    return counted.groupBy("gram").agg(*(F.sum(n).alias(n) for n in names))


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) joined with ``known``, one row per doc_id with a label.

    A bitmap of fixed size tells most texts without a label before any text is shuffled. The
    plan is the same at every size, so what is shuffled grows with the labelled texts only.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(LABEL_BITS)).alias("slot")
    marked = known.select(slot).groupBy(F.expr("slot div 32768").alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect()
    bits = np.zeros(LABEL_BITS // 8, np.uint8)
    for page, found in marked:
        bits[page * 4096:(page + 1) * 4096] = np.frombuffer(found, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def maybe_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["slot"].to_numpy()
            yield batch.filter(pa.array(shared.value[at >> 3] >> (at & 7) & 1 > 0)).select(["doc_id", "text"])

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text", slot)
    return rows.mapInArrow(maybe_labelled, "doc_id long, text string").join(known.hint("merge"), "doc_id")


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    """Values of ``wanted`` among ascending ``keys``, and ``other`` where they are missing."""
    if not len(keys):
        return np.zeros(len(wanted)) + other
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


@dataclass
class Model:
    """How much likelier a letter is in toxic texts, as a logarithm, for grams and for contexts of unseen grams."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    def word_ratios(self, words: pa.Array) -> np.ndarray:
        """Log-likelihood ratio of each of ``words``."""
        grams, firsts = word_grams(words)
        ratios = _find(self.grams, self.ratios, grams, _find(self.contexts, self.context_ratios, grams >> BITS, 0.0))
        letters = np.diff(np.r_[firsts, len(grams)])
        return np.add.reduceat(ratios, firsts) * np.minimum(1, LONGEST_WORD / letters)


def shared_chances(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of the last letter of each of the ascending short ``grams``."""
    levels, below = [(grams, counts)], []
    for order in range(SHARED_ORDER - 1, 0, -1):
        suffixes, place, kinds = np.unique(levels[-1][0] & (1 << BITS * order) - 1, return_inverse=True, return_counts=True)
        levels.append((suffixes, kinds))
        below.append(place)
    chance = np.full(1, 1 / (1 << BITS))
    for (grams, counts), place in zip(levels[::-1], [0, *below[::-1]]):
        _, context = np.unique(grams >> BITS, return_inverse=True)
        total, different = np.bincount(context, counts)[context], np.bincount(context)[context]
        chance = (counts - DISCOUNT + DISCOUNT * different * chance[place]) / total
    return chance


def fit(short: np.ndarray, totals: np.ndarray, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Model:
    """The ratio of both models from the counts of short and long grams; both ascend."""
    shared = _find(short, shared_chances(short, totals), grams & (1 << BITS * SHARED_ORDER) - 1, 0.0) if len(grams) else 0
    contexts, context = np.unique(grams >> BITS, return_inverse=True)
    ratios, rest = np.zeros(len(grams)), np.zeros(len(contexts))
    for counts, sign in ((toxic, 1), (ordinary, -1)):
        total = np.bincount(context, counts, len(contexts))
        left = np.where(total > 0, DISCOUNT * np.bincount(context, counts > 0, len(contexts)) / np.maximum(total, 1), 1)
        ratios += sign * np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context] + left[context] * shared)
        rest += sign * np.log(left)
    return Model(grams, ratios.astype(np.float32), contexts, rest.astype(np.float32))


def likelihood_ratios(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``mean``: the ratio per word of the text, and those of its most toxic words, ``first`` and ``second``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch["text"]):
                words, firsts, distinct = split_words(texts)
                ratios = shared.value.word_ratios(distinct)[words]
                sizes = np.diff(np.r_[firsts, len(words)])
                top = np.maximum.reduceat(ratios, firsts)
                best = np.flatnonzero(ratios == np.repeat(top, sizes))
                text = np.searchsorted(firsts, best, side="right") - 1
                ratios_left = ratios.copy()
                ratios_left[best[np.unique(text, return_index=True)[1]]] = -np.inf
                second = np.where(sizes > 1, np.maximum.reduceat(ratios_left, firsts), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:row + len(texts)], pa.array(np.add.reduceat(ratios, firsts) / sizes),
                     pa.array(top), pa.array(second)], ["doc_id", "mean", "first", "second"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compare, "doc_id long, mean double, first double, second double")


def logistic_curve(features: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, penalty: float = 1.0,
                   steps: int = 50) -> np.ndarray:
    """Weights of ``features`` and a constant in a penalised logistic regression, by Newton's method.

    Each row counts as often as the number of documents that it ``stands_for``.
    """
    mean = np.average(features, axis=0, weights=stands_for)
    spread = np.sqrt(np.average((features - mean) ** 2, axis=0, weights=stands_for)) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * features.shape[1] + [1e-3])
    loss = lambda w: stands_for @ np.logaddexp(0, (1 - 2 * labels) * (x @ w)) + w @ ridge @ w / 2
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (stands_for * (labels - p)) - ridge @ weights
        step = np.linalg.solve((x * (stands_for * p * (1 - p))[:, None]).T @ x + ridge, slope)
        # Where one class is rare, a whole step can lead too far.
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
    scaled = weights[:-1] / spread
    return np.r_[scaled, weights[-1] - scaled @ mean]


def known_labels(labels: DataFrame, column: str) -> DataFrame:
    """One row per doc_id that has a label; of contradicting ones the larger."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).groupBy("doc_id").agg(
        F.max(column).alias(column))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the ``labels`` (doc_id, toxic) not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). A null text
    counts as empty; repeated rows are scored each; other columns are ignored. Without
    labels of both classes every score is the share of toxic labels, or 0.
    """
    known = known_labels(labels, "toxic").where(~held_out).withColumn("toxic", F.col("toxic").cast("int"))
    known = known.where("toxic in (0, 1)").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    known = stored(known.withColumn("draw", F.xxhash64("doc_id")), "toxic-labels")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    for_curve = F.lit(False)
    for k, n in sizes.items():
        drawn = known.where(F.col("toxic") == k).select("draw").orderBy("draw").limit(min(CURVE_DOCUMENTS, -(-n // 4)))
        for_curve |= (F.col("toxic") == k) & (F.col("draw") <= drawn.agg(F.max("draw")).first()[0])
    known = known.select("doc_id", "toxic", for_curve.alias("for_curve"))
    place = F.col("toxic") + F.when(F.col("for_curve"), 2).otherwise(0)
    # There are at most 2 ** 25 short grams, however large the corpus.
    all_grams = count_grams(docs.select("text", F.lit(0).alias("place")), ["total"], SHARED_ORDER)
    class_grams = count_grams(labelled_texts(docs, known).select("text", place.alias("place")), CLASSES, ORDER)

    def counts(rows: DataFrame, *names: str) -> list[np.ndarray]:
        """Columns of ``rows`` in ascending order of their first one."""
        table = rows.select(*names).toArrow()
        order = pc.sort_indices(table[names[0]])
        return [table[n].take(order).to_numpy() for n in names]

    short = counts(all_grams, "gram", "total")
    long, ordinary, toxic, curve_ordinary, curve_toxic = counts(class_grams, "gram", *CLASSES)
    if len(sizes) > 1:
        sample = docs.select("doc_id", "text").join(F.broadcast(known.where("for_curve").select("doc_id")), "doc_id")
        seen = likelihood_ratios(sample, fit(*short, long, toxic, ordinary))
        seen = seen.join(F.broadcast(known.where("for_curve")), "doc_id").toPandas().sort_values(["doc_id", *FEATURES])
        label = seen["toxic"].to_numpy()
        stands_for = np.array([sizes[k] for k in (0, 1)])[label] / np.bincount(label, minlength=2)[label]
        *slopes, constant = map(float, logistic_curve(seen[FEATURES].to_numpy(), label, stands_for))
        score = 1 / (1 + F.exp(-sum((a * F.col(f) for a, f in zip(slopes, FEATURES)), F.lit(constant))))
    else:
        score = F.lit(float(max(sizes, default=0)))
    ratios = likelihood_ratios(docs, fit(*short, long, toxic + curve_toxic, ordinary + curve_ordinary))
    return ratios.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth part by checksum of the doc_id is held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
