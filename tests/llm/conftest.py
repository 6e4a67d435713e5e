import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, _fp string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Rows of (doc_id, text, source) as a table of documents with further columns that operators use as names too."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), "a", "b", "c") for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up odd rows: nulls everywhere, empty and very long texts, repeated rows and ids."""
    long = " ".join(f"word{i % 977} other{i % 31}" for i in range(30_000))
    return make_docs([(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, long, "b"), (5, "same text here now", "b"),
                      (5, "same text here now", "b"), (5, "another text with this id", None), (None, "no id at all", "c"),
                      (None, None, None), (6, "é ü 😀 \x1c  x   y \n \n z <|endoftext|> q", "c")])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
