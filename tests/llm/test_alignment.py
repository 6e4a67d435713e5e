import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import alignment
from tallyflow.llm.alignment import aligned_tokens

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def by_definition(texts, files):
    """Tokens of whole texts, groups and links as defined, every pair of tokens compared."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(c): c for c in letters}
    as_byte |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters)}

    def spans(parts):
        ends = [0]
        for p in parts:
            ends.append(ends[-1] + len(p))
        return list(zip(ends, ends[1:]))

    rows, linked = [], Counter()
    for text in texts:
        text = text or ""
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts_x = [bytes(as_byte[c] for c in a.id_to_token(i)) for i in x]
        parts_y = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or not b"".join(parts_x) == b"".join(parts_y) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        sx, sy = spans(parts_x), spans(parts_y)
        links = [(i, j) for i, (s, e) in zip(x, sx) for j, (t, f) in zip(y, sy) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in sx} & {e for _, e in sy}):
            groups.append(",".join(str(i) for i, (s, e) in zip(x, sx) if start < e <= end) + "|"
                          + ",".join(str(i) for i, (s, e) in zip(y, sy) if start < e <= end))
            start = end
        linked.update(links)
        rows.append((x, y, groups, links))
    most = {}
    for (_, j), n in linked.items():
        most[j] = max(n, most.get(j, 0))
    return [(len(x), len(y), len(g), len(links), sum(linked[p] == most[p[1]] for p in links), sum(linked[p] for p in links), ";".join(g))
            for x, y, g, links in rows]


TEXTS = [None, "", " ", "plain words, here and there", "two  spaces and an end ", " a start", "lines\nwith a\n break \n and\ttabs\r\n",
         "<|endoftext|> and <s> </s> are text", "naïve café 😀 ▁ mark", "naïve café 😀 中文字 words", "unbelievably antidisestablishmentarianism",
         "don't it's 1234567 3.14 x=y;z", "plain words, here and there", "x" * 3000, "é" * 50 + " 　 wide", "a\x00b \x1f c"]


def test_alignment_equals_the_definition(make_docs, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    got = aligned_tokens(make_docs([(i, t, None) for i, t in enumerate(TEXTS)]), *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == by_definition(TEXTS, files)


def test_stored_documents_align_as_defined(spark, odd_dir, files):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where(F.length("text") < 1500)
    rows = docs.select("doc_id", "text").collect()
    got = {}
    for r in aligned_tokens(docs, *files).collect():
        got.setdefault(r["doc_id"], []).append(tuple(r)[1:])
    wanted = {}
    for r, w in zip(rows, by_definition([r["text"] for r in rows], files)):
        wanted.setdefault(r["doc_id"], []).append(w)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_odd_rows_and_empty_tables(odd_docs, no_docs, files):
    assert aligned_tokens(odd_docs, *files).count() == odd_docs.count()
    assert aligned_tokens(no_docs, *files).collect() == []
