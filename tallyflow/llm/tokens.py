"""Fast exact encoding of whole texts with a byte-level BPE tokenizer file.

A byte-level BPE never joins a space to the word before it, so a text may be cut
in front of its spaces and the parts encoded on their own. Each distinct part of
a run of texts is then encoded once by the ``tokenizers`` library, and the ids of
the texts are gathered from those of their parts. Texts where a cut could split a
run of white space, or that hold something like a special token, are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyflow.llm.words import runs

#: Bytes of distinct parts and their tokens that a worker remembers; beyond this it starts afresh.
REMEMBERED_BYTES = 1 << 25
#: Bytes of text encoded at a time.
TEXT_BYTES = 1 << 24
_SPACE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space with white space before it and white space or the end after it; or the start of a special token.
_ENCODE_WHOLE = rf"[{_SPACE}] ([{_SPACE}]|$)|<\|"

_encoders: dict[tuple[str, bool], "TextEncoder"] = {}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(path: str, spans: bool = False) -> "TextEncoder":
    """The worker's encoder for a tokenizer file, made on first use."""
    if (path, spans) not in _encoders:
        _encoders[path, spans] = TextEncoder(path, spans)
    return _encoders[path, spans]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    """Ids, and with ``spans`` also character positions, of the tokens of whole texts."""

    def __init__(self, path: str, spans: bool = False):
        self.tokenizer, self.spans = Tokenizer.from_file(path), spans
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.lengths, self.firsts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.values = np.zeros((3 if self.spans else 1, 0), np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text, and a row of ids (then of first and end characters)."""
        if self.spans:
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        else:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids for e in found]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        rows = [np.fromiter((i for x in ids for i in x), np.int32, lengths.sum())]
        if self.spans:
            pairs = np.array([p for e in found for p in e.offsets], np.int32).reshape(-1, 2)
            rows += [pairs[:, 0], pairs[:, 1]]
        return lengths, np.stack(rows)

    def _look_up(self, parts: pa.Array) -> np.ndarray:
        """Where the distinct parts stand among those remembered, after encoding the new ones."""
        if self.parts.nbytes + self.values.nbytes > REMEMBERED_BYTES:
            self._forget()
        at = pc.index_in(parts, value_set=self.parts).fill_null(-1).to_numpy().copy()
        missing = at < 0
        if missing.any():
            new = parts.filter(pa.array(missing))
            at[missing] = len(self.parts) + np.arange(len(new))
            found = [self._encode(new[i:i + 10_000].to_pylist()) for i in range(0, len(new), 10_000)]
            lengths, values = (np.concatenate([x[k] for x in found], axis=-1) for k in (0, 1))
            self.firsts = np.concatenate([self.firsts, self.values.shape[1] + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.values = np.concatenate([self.values, values], axis=1)
            self.parts = pa.concat_arrays([self.parts, new])
        return at

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, lengths, values)`` for one run of texts after another (null: empty).

        ``lengths`` counts each text's tokens; ``values`` holds their ids in one row.
        With ``spans`` two more rows hold each token's first character and the
        character after its last, counted from the text's start. Runs are short, so
        that a batch of long texts needs little memory.
        """
        for row, some in runs(texts, TEXT_BYTES):
            yield row, *self._run(some)

    def _run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and values of a run of texts."""
        whole = pc.match_substring_regex(texts, _ENCODE_WHOLE).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        n_parts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(n_parts) - n_parts
        flat = cut.flatten()
        coded = flat.dictionary_encode()
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(space, coded.dictionary, none)
        opening = flat.take(pa.array(first)).dictionary_encode()
        found = self._look_up(pa.concat_arrays([spaced, opening.dictionary]))
        at = found[coded.indices.to_numpy(zero_copy_only=False)]
        at[first] = found[len(spaced) + opening.indices.to_numpy(zero_copy_only=False)]
        chars = None
        if self.spans:
            chars = pc.utf8_length(flat).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            chars[first] -= 1
        lengths, values = self._gather(at, first, n_parts, chars)
        return self._with_whole(texts, whole, lengths, values) if whole.any() else (lengths, values)

    def _gather(self, at: np.ndarray, first: np.ndarray, n_parts: np.ndarray, chars: np.ndarray | None):
        """Lengths and values of texts from the places of their parts."""
        sizes = self.lengths[at]
        values = self.values[:, ragged(self.firsts[at], sizes)]
        if self.spans:
            begins = np.cumsum(chars) - chars
            begins -= np.repeat(begins[first], n_parts)
            values[1:] += np.repeat(begins, sizes).astype(np.int32)
        return np.add.reduceat(sizes, first), values

    def _with_whole(self, texts: pa.Array, whole: np.ndarray, lengths: np.ndarray, values: np.ndarray):
        """The same with the texts in ``whole``, encoded in one piece, put in their places."""
        own, more = self._encode(texts.filter(pa.array(whole)).to_pylist())
        starts = np.cumsum(lengths) - lengths
        starts[whole] = values.shape[1] + np.cumsum(own) - own
        lengths[whole] = own
        return lengths, np.concatenate([values, more], axis=1)[:, ragged(starts, lengths)]
