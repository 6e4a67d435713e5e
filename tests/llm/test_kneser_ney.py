"""The ratio of the class models against Kneser-Ney probabilities worked out one letter at a time."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyflow.llm import toxicity
from tallyflow.llm.toxicity import BITS, CLASSES, DISCOUNT, LONGEST_WORD, ORDER, SHARED_ORDER, count_grams, fit, labelled_texts

# Made-up words.
TEXTS = [("the river bends near the old mill", 0), ("a mill by the river turns", 0), ("you gromblat and gromblin fool", 1),
         ("fools and gromblats run", 1), ("the gromb", 1), ("river river", 0)]
UNLABELLED = ["another river text", "turning mills", "gro the"]


def spelt(word):
    """Letters of a word with its end, after the empty letters that stand before it."""
    return [0] * (ORDER - 1) + [ord(c) - 96 for c in word] + [0]


def by_definition(words):
    shared, classes = Counter(), (Counter(), Counter())
    for text, label in [*TEXTS, *((t, None) for t in UNLABELLED)]:
        for word in text.split():
            letters = spelt(word)
            for i in range(ORDER - 1, len(letters)):
                shared[tuple(letters[i - SHARED_ORDER + 1:i + 1])] += 1
                if label is not None:
                    classes[label][tuple(letters[i - ORDER + 1:i + 1])] += 1
    levels = {SHARED_ORDER: shared}
    for order in range(SHARED_ORDER - 1, 0, -1):
        levels[order] = Counter(g[1:] for g in levels[order + 1])

    def backed_off(counts, gram, lower):
        same = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        total = sum(same.values())
        return lower if not total else max(counts.get(gram, 0) - DISCOUNT, 0) / total + DISCOUNT * len(same) / total * lower

    def chance(gram):
        return backed_off(levels[len(gram)], gram, chance(gram[1:]) if len(gram) > 1 else 1 / (1 << BITS))

    def ratio(word):
        letters, sums = spelt(word), 0
        for i in range(ORDER - 1, len(letters)):
            gram = tuple(letters[i - ORDER + 1:i + 1])
            lower = chance(gram[1 + ORDER - SHARED_ORDER - 1:])
            ordinary, toxic = (backed_off(c, gram, lower) for c in classes)
            sums += math.log(toxic) - math.log(ordinary)
        return sums * min(1, LONGEST_WORD / (len(word) + 1))

    return [ratio(w) for w in words]


def test_ratios_equal_the_definition(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([t for t, _ in TEXTS] + UNLABELLED)], "doc_id long, text string")
    known = spark.createDataFrame([(i, k) for i, (_, k) in enumerate(TEXTS)], "doc_id long, place int")
    short = count_grams(docs.select("text", F.lit(0).alias("place")), ["total"], SHARED_ORDER).toPandas().sort_values("gram")
    long = count_grams(labelled_texts(docs, known), CLASSES, ORDER).toPandas().sort_values("gram")
    model = fit(short["gram"].to_numpy(), short["total"].to_numpy(), *(long[c].to_numpy() for c in ("gram", "toxic", "ordinary")))
    seen = sorted({w for t, _ in TEXTS for w in t.split()})
    assert np.allclose(model.word_ratios(pa.array(seen, pa.large_string())), by_definition(seen), atol=1e-4)


def test_tasks_add_up_counts_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(t, 0) for t, _ in TEXTS] * 30, "text string, place int").coalesce(1)
    whole = count_grams(docs, ["total"], ORDER).collect()
    monkeypatch.setattr(toxicity, "HELD_GRAMS", 20)
    assert sorted(count_grams(docs, ["total"], ORDER).collect()) == sorted(whole)


def test_only_rows_with_a_label_are_joined(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    known = docs.where("doc_id % 7 = 0").select("doc_id", F.lit(1).alias("toxic"))
    assert sorted(r["doc_id"] for r in labelled_texts(docs, known).collect()) == list(range(0, 2000, 7))
