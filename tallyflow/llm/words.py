"""Words of many texts at once, as numbers into a table of distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time.
RUN_BYTES = 1 << 22


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, texts)`` for runs of about ``size`` bytes, nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + size)))
        yield low, texts[low:high]
        low = high


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(words, firsts, distinct)``: each word's number in ``distinct``, and where each text's words begin.

    Words end at ASCII white space. A text without words counts as one empty word,
    so that every text has a word.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), np.cumsum(counts) - counts, coded.dictionary


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of ``words``, a newline after each word, and where each word begins."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words)
    text = pc.binary_join(whole, pa.scalar("\n", words.type))[0].as_py() + "\n"
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), np.cumsum(lengths) - lengths
