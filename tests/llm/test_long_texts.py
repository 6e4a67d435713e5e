"""Quality is learned from every passage of long texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm.quality import PASSAGE_WORDS, quality_scores


def test_junk_between_evenly_spaced_passages_is_learned(spark):
    """Made-up texts of 256 passages; junk stands only where 128 evenly spaced ones leave gaps."""
    rng, spaced = random.Random(1), set(np.linspace(0, 255, 128).astype(int).tolist())
    plain, junk = ["river", "stone", "market", "window", "paper", "garden"], ["$$#", "@@1", "%%9", "||"]
    rows = []
    for i in range(40):
        parts = [rng.choices(junk if i % 2 and p not in spaced else plain, k=PASSAGE_WORDS) for p in range(256)]
        rows.append((i, " ".join(w for part in parts for w in part), 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_scores(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.lit(False))
    assert {r["doc_id"]: r["predicted"] for r in got.collect()} == {i: 1 - i % 2 for i in range(40)}
