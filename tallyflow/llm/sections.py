"""Token counts per section of a document, from one encoding of the whole text.

Counting each section on its own would encode text twice and give other tokens at
the cuts. Here a document is encoded once, and each token's character span is
matched against the sections' intervals. The rule for a token that crosses a
boundary: it belongs to the section that holds most of its characters, and to the
earlier one where two hold equally many. So the counts of a document's sections
always add up to its own count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.tokens import encoder, tokenizer_file

SECTIONS = "doc_id long, section int, first_char long, end_char long, n_tokens long"


def attribute(first: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Section of each token span ``[first, end)``; section ``i`` is ``[bounds[i], bounds[i + 1])``."""
    last = len(bounds) - 2
    low = np.clip(np.searchsorted(bounds, first, side="right") - 1, 0, last)
    high = np.clip(np.searchsorted(bounds, np.maximum(end - 1, first), side="right") - 1, 0, last)
    for i in np.flatnonzero(low != high):
        inside = np.arange(low[i], high[i] + 1)
        held = np.minimum(bounds[inside + 1], end[i]) - np.maximum(bounds[inside], first[i])
        low[i] = inside[held.argmax()]
    return low


def section_token_counts(docs: DataFrame, tokenizer: str | None = None, separator: str = "\n") -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text); a section ends with the separator.

    Returns doc_id, section (from 0), the section's characters as ``[first_char,
    end_char)`` and n_tokens. An empty or null text is one section without tokens.
    Repeated rows are counted each; other columns are ignored.
    """
    file = tokenizer_file(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lengths, (_, first, end) in encoder(file, spans=True).encode(batch["text"]):
                ends = np.cumsum(lengths)
                bounds, found = [], []
                for i, (a, b) in enumerate(zip(ends - lengths, ends)):
                    parts = (batch["text"][row + i].as_py() or "").split(separator)
                    sizes = [len(x) + len(separator) for x in parts]
                    sizes[-1] -= len(separator)
                    if len(sizes) > 1 and not sizes[-1]:
                        sizes.pop()
                    bounds.append(np.concatenate([[0], np.cumsum(sizes)]))
                    at = attribute(first[a:b], end[a:b], bounds[-1])
                    found.append(np.bincount(at, minlength=len(sizes)))
                n = [len(x) for x in found]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(row, row + len(n)), n))),
                    "section": np.concatenate([np.arange(x, dtype=np.int32) for x in n]),
                    "first_char": np.concatenate([x[:-1] for x in bounds]),
                    "end_char": np.concatenate([x[1:] for x in bounds]), "n_tokens": np.concatenate(found)})

    return docs.select("doc_id", "text").mapInArrow(count, SECTIONS)


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every line-delimited section of all documents."""
    return section_token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
