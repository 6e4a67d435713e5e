"""All stages of the corpus pipeline on a small corpus with one case for each of them."""

import random
import zlib

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(make_docs, tokenizer, tmp_path):
    """Made-up texts: junk, copies and a made-up password among plain documents of one source."""
    rng = random.Random(5)
    plain = ["river", "stone", "market", "window", "paper", "garden", "winter", "letter", "bridge", "summer"]
    texts = {i: " ".join(rng.choices(plain, k=120)) for i in range(40)}
    junk = {i: " ".join(rng.choices(["$$#", "@@1", "%%9", "||", "##"], k=120)) for i in range(100, 120)}
    secret = {50: " ".join(rng.choices(plain, k=60)) + " password=madeUpForTest99 " + " ".join(rng.choices(plain, k=60))}
    copies = {200 + i: texts[i] for i in range(5)}
    docs = make_docs([(i, t, "a") for i, t in (texts | junk | secret | copies).items()])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.selectExpr("doc_id", "cast(doc_id not between 100 and 119 as int) as quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(docs.sparkSession, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in pieces) == [*range(40), 50]
    checksum = lambda text: zlib.crc32(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes())
    assert {r["doc_id"] for r in pieces if r["ids_crc32"] == checksum((texts | secret)[r["doc_id"]])} == set(range(40))
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024
