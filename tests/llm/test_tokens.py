"""Encoding, id files, packing and section counts against the tokenizer library itself."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tallyflow.llm.boundaries import Boundaries, document_ids, read_boundaries, write_token_ids
from tallyflow.llm.packing import pack_documents, plan
from tallyflow.llm.sections import attribute, section_token_counts
from tallyflow.llm.tokens import encoder, tokenizer_file
from tallyflow.session import work_dir

# Made-up texts around white space and special tokens.
TEXTS = ["", None, " ", "  ", "a  b", "a   b", "a \n b", "\n \n x", " a", "a ", "a  ", "x\n  y", "hi<|endoftext|> b",
         "a\n <|endoftext|>", "é è　 ü", "it's don't  'll", "\t a\t b \t c", "\x1c a \x1c", "a \x85 b", "😀 😀😀 x"]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_parts_encode_like_whole_texts(tokenizer):
    for spans in (False, True):
        runs = list(encoder(tokenizer_file(), spans).encode(pa.array(TEXTS)))
        lengths, values = np.concatenate([r[1] for r in runs]), np.concatenate([r[2] for r in runs], axis=1)
        want = tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
        assert lengths.tolist() == [len(e.ids) for e in want]
        assert values[0].tolist() == [i for e in want for i in e.ids]
        if spans:
            assert list(zip(values[1].tolist(), values[2].tolist())) == [tuple(o) for e in want for o in e.offsets]


def test_boundaries_round_trip():
    rng = np.random.default_rng(1)
    for sizes in ([1], [5, 1, 1], rng.integers(1, 4000, 3000), np.ones(1000, int), np.array([10**7, 1, 1, 10**7])):
        ends = np.cumsum(sizes)
        code = Boundaries.of(ends)
        assert code.all().tolist() == ends.tolist()
        assert [code.select(i) for i in range(0, len(ends), 7)] == ends[::7].tolist()
    big = Boundaries.of(np.cumsum(rng.integers(1, 4000, 100_000)))
    assert len(big.low) + len(big.high) + 8 * len(big.samples) < 100_000 * 14 / 8


def test_id_files_hold_every_document(spark, odd_docs, no_docs, tokenizer):
    path = work_dir(spark, "test-ids")
    write_token_ids(odd_docs, path, shard_tokens=500)
    got = sorted(map(tuple, read_boundaries(spark, path).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda i: (i is not None, i or 0))
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1]]
    want = sorted((str(r["doc_id"]), len(i := ids_of(tokenizer, r["text"])), checksum(i)) for r in odd_docs.collect())
    assert sorted((str(r[0]), r[2], r[3]) for r in got) == want
    shard = spark.read.parquet(path).where("array_contains(doc_ids, 6)").first().asDict()
    text = odd_docs.where("doc_id = 6").first()["text"]
    assert document_ids(shard, shard["doc_ids"].index(6)).tolist() == ids_of(tokenizer, text)
    write_token_ids(no_docs, path + "-none")
    assert read_boundaries(spark, path + "-none").count() == 0


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    for n in (0, 1, 50, 20_000):
        sizes = np.minimum(1024, (rng.exponential(300, n) + 1).astype(int))
        lengths = {int(k): int(v) for k, v in zip(*np.unique(sizes, return_counts=True))}
        left = defaultdict(int, lengths)
        patterns = plan(lengths)
        for inside, times in patterns:
            assert sum(inside) <= 1024 and times > 0
            for x in inside:
                left[x] -= times
        assert not any(left.values())
        # No packing needs fewer sequences than the tokens fill.
        assert sum(t for _, t in patterns) <= -(-sizes.sum() // 1024) * 1.01 + 1


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs, tokenizer):
    rows = pack_documents(odd_docs).collect()
    held, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for spans in held.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    ids = ids_of(tokenizer, odd_docs.where("doc_id = 4").first()["text"])
    parts = sorted(pieces[4], key=lambda r: r["piece"])
    assert [r["length"] for r in parts[1:]] == [1024] * (len(parts) - 1) and sum(r["length"] for r in parts) == len(ids)
    assert all(r["ids_crc32"] == checksum(ids[r["start"]:r["start"] + r["length"]]) for r in parts)
    assert len(pieces[5]) == 3 and pack_documents(no_docs).count() == 0


def test_section_counts_add_up(odd_docs, no_docs, tokenizer):
    got = defaultdict(int)
    for r in section_token_counts(odd_docs).collect():
        got[r["doc_id"]] += r["n_tokens"]
    want = defaultdict(int)
    for r in odd_docs.collect():
        want[r["doc_id"]] += len(ids_of(tokenizer, r["text"])) - 1
    assert got == want and section_token_counts(no_docs).count() == 0


def test_crossing_tokens_go_where_most_of_them_lies():
    bounds = np.array([0, 4, 8, 20])
    first, end = np.array([0, 3, 2, 3, 7, 20]), np.array([4, 6, 6, 12, 8, 20])
    assert attribute(first, end, bounds).tolist() == [0, 1, 0, 1, 1, 2]
