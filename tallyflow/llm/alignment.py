"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers encode the same bytes. Where a token of each ends at the same byte, the
text is cut into groups; within a group, tokens whose bytes overlap are linked. How often
two ids are linked in the whole corpus tells how well they correspond.

A byte-level BPE and a piece BPE both start a new token at a space between other
characters. So texts are cut there, and each distinct piece is encoded and aligned once by
a worker that remembers it. Texts with other white space around a space are one piece.
"""

from __future__ import annotations

import os
from itertools import chain, count

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyflow.llm.scratch import stored
from tallyflow.llm.tokens import ragged

#: Bytes of text that are aligned together, and distinct pieces remembered by a worker.
BLOCK_BYTES, REMEMBERED_PIECES = 1 << 22, 700_000
#: A space at an end of the text or beside other white space.
_UNCUT = r"^ | $|\s | \s"
#: An id pair as one number.
_SHIFT = 20
_TEXT = pa.large_string()

_aligners: dict[tuple[str, str], "Aligner"] = {}


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides up to the end of each group, from the bytes where their tokens end."""
    at_a, at_b = dict(zip(ends_a.tolist(), count(1))), dict(zip(ends_b.tolist(), count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return (np.fromiter(map(at_a.__getitem__, common), np.int64, len(common)),
            np.fromiter(map(at_b.__getitem__, common), np.int64, len(common)))


def links_of(ends_a: np.ndarray, ends_b: np.ndarray, groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens whose bytes overlap, by their places on both sides.

    No two tokens end together inside a group, so of ``a`` and ``b`` tokens each one ends a
    link, but the last two, which end the same: the ends of the group put in order are its links.
    """
    inner = np.ones(len(ends_b), bool)
    inner[groups[1] - 1] = False
    ends = np.sort(np.concatenate([ends_a, ends_b[inner]]))
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece model."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


def _joined(texts: pa.Array, sizes: np.ndarray, between: str) -> pa.Array:
    """``texts`` joined in runs of ``sizes``."""
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), texts)
    return pc.binary_join(lists, pa.scalar(between, _TEXT))


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one row, and how many each list has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


class Aligner:
    """Aligns pieces of text and remembers them by number."""

    def __init__(self, byte_file: str, piece_file: str):
        self.byte_level = Tokenizer.from_file(byte_file)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        # An entry of the byte-level vocabulary writes each byte as one character.
        vocabulary = self.byte_level.get_vocab(with_added_tokens=True)
        self.lengths_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths_a[list(vocabulary.values())] = list(map(len, vocabulary))
        parts = piece_bytes(self.pieces)
        self.lengths_b = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts_b, self.bytes_b = np.cumsum(self.lengths_b) - self.lengths_b, np.frombuffer(b"".join(parts), np.uint8)
        self.numbers = pa.array(map(str, range(max(len(self.lengths_a), len(parts)))), _TEXT)
        self._forget()

    def _forget(self) -> None:
        self.texts = self.groups = pa.array([], _TEXT)
        #: Tokens of both sides, groups and links of each piece.
        self.counts = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)

    def _exact(self, texts: pa.Array, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which pieces their tokens of the second side spell byte by byte."""
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        made = np.bincount(np.repeat(np.arange(len(sizes)), sizes), self.lengths_b[b], len(sizes))
        exact = (made == lengths) & (lengths > 1)
        tokens = b[np.repeat(exact, sizes)]
        spelt = self.bytes_b[ragged(self.starts_b[tokens], self.lengths_b[tokens])]
        wanted = np.frombuffer("".join(texts.filter(pa.array(exact)).to_pylist()).encode(), np.uint8)
        wrong = np.repeat(np.flatnonzero(exact), lengths[exact])[spelt != wanted]
        exact[wrong] = False
        return exact

    def _align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Counts, links and groups of new pieces; those without a byte-exact encoding have none."""
        spaced = pc.binary_join_element_wise(pa.scalar("", _TEXT), texts, pa.scalar(" ", _TEXT))
        a, sizes_a = _flat([e.ids for e in self.byte_level.encode_batch_fast(spaced.to_pylist(), add_special_tokens=False)])
        b, sizes_b = _flat(self.pieces.encode(texts.to_pylist(), num_threads=1))
        exact = self._exact(spaced, b, sizes_b)
        a, b = a[np.repeat(exact, sizes_a)], b[np.repeat(exact, sizes_b)]
        sizes_a, sizes_b = sizes_a * exact, sizes_b * exact
        # All pieces stand in one row of bytes; both sides end with each piece.
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        groups = groups_of(ends_a, ends_b)
        of_a, of_b = links_of(ends_a, ends_b, groups)
        n_groups = np.diff(np.searchsorted(groups[0], np.cumsum(sizes_a), side="right"), prepend=0)
        counts = np.column_stack([sizes_a, sizes_b, n_groups, sizes_a + sizes_b - n_groups])
        sides = [_joined(self.numbers.take(pa.array(ids)), np.diff(ends, prepend=0), ",") for ids, ends in zip((a, b), groups)]
        lines = _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", _TEXT)), n_groups, ";")
        return counts, a[of_a] << _SHIFT | b[of_b], lines

    def places(self, texts: pa.Array) -> np.ndarray:
        """Numbers of distinct pieces, after aligning those not known yet."""
        if len(self.texts) > REMEMBERED_PIECES:
            self._forget()
        at = pc.index_in(texts, value_set=self.texts)
        if at.null_count:
            new = texts.filter(pc.is_null(at))
            found = [self._align(new[i:i + 20_000]) for i in range(0, len(new), 20_000)]
            self.counts = np.concatenate([self.counts, *(f[0] for f in found)])
            self.links = np.concatenate([self.links, *(f[1] for f in found)])
            self.groups = pa.concat_arrays([self.groups, *(f[2] for f in found)])
            self.texts = pa.concat_arrays([self.texts, new])
            at = pc.index_in(texts, value_set=self.texts)
        return at.to_numpy(zero_copy_only=False)


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner for two tokenizer files, made on first use."""
    if (byte_file, piece_file) not in _aligners:
        _aligners[byte_file, piece_file] = Aligner(byte_file, piece_file)
    return _aligners[byte_file, piece_file]


class _Block:
    """The aligned pieces of the texts of one block."""

    def __init__(self, texts: pa.ChunkedArray, own: Aligner):
        texts = pc.fill_null(pa.concat_arrays(texts.cast(_TEXT).chunks), "")
        uncut = pc.match_substring_regex(texts, _UNCUT)
        cut = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        self.sizes = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        coded = cut.flatten().dictionary_encode()
        whole = texts.filter(uncut).dictionary_encode()
        at = own.places(pa.concat_arrays([coded.dictionary, whole.dictionary]))
        used, piece = np.unique(at, return_inverse=True)
        #: The piece of each word, by its place among the block's pieces.
        self.words = piece[coded.indices.to_numpy(zero_copy_only=False)]
        self.words[self.firsts[uncut.to_numpy(zero_copy_only=False)]] = piece[
            len(coded.dictionary) + whole.indices.to_numpy(zero_copy_only=False)]
        counts = own.counts[used]
        # A text has tokens only if all its pieces are encoded byte by byte.
        self.exact = np.minimum.reduceat(counts[self.words, 0] > 0, self.firsts)
        self.counts = self.sums(counts)
        self.n_links = counts[:, 3]
        self.links = own.links[ragged((np.cumsum(own.counts[:, 3]) - own.counts[:, 3])[used], self.n_links)]
        self.groups = own.groups.take(pa.array(used))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of the pieces' rows of ``values`` over each text; 0 for texts without tokens."""
        return np.add.reduceat(values[self.words], self.firsts) * self.exact[:, None]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs, the pair of each link of each piece, and how often each pair is linked."""
        often = np.bincount(self.words[np.repeat(self.exact, self.sizes)], minlength=len(self.n_links))
        pairs, which = np.unique(self.links, return_inverse=True)
        return pairs, which, np.bincount(which, np.repeat(often, self.n_links), len(pairs)).astype(np.int64)

    def group_lists(self) -> pa.Array:
        """The groups of each text."""
        words = self.words[np.repeat(self.exact, self.sizes)]
        return _joined(self.groups.take(pa.array(words)), self.sizes * self.exact, ";").cast(pa.string())


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token alignment of every whole text of ``docs`` (doc_id, text) under two tokenizer files.

    ``byte_file`` is a byte-level BPE (A) of the tokenizers library and ``piece_file`` a
    sentencepiece BPE (B), which puts a space in front; A gets one there too. Strings of
    special tokens are plain text. Returns doc_id, n_a, n_b, n_groups, n_links, ``n_best``
    (links whose id pair is linked at least as often in the corpus as any other of its B
    id), ``count_sum`` (how often the pairs of the links are linked in the corpus, summed
    over the links) and ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``). Texts that are null or
    empty, or that a tokenizer doesn't reproduce byte by byte, have zeros and no groups.
    Repeated rows are aligned and counted each; further columns are ignored.

    Texts are dealt to blocks of about ``BLOCK_BYTES``. A block sends its distinct id pairs
    once to be counted, and gets their counts in the corpus back.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))

    def count_pairs(table: pa.Table) -> pa.Table:
        pairs, _, counts = _Block(table["text"], aligner(byte_file, piece_file)).pairs()
        used = counts > 0
        return pa.table({"block": np.full(int(used.sum()), table["block"][0].as_py()), "pair": pairs[used], "n": counts[used]})

    found = stored(blocks.groupBy("block").applyInArrow(count_pairs, "block long, pair long, n long"), "token-links")
    other = F.col("pair").bitwiseAND((1 << _SHIFT) - 1)
    total = found.groupBy("pair").agg(F.sum("n").alias("total"))
    total = total.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(other)))
    counted = found.select("block", "pair").join(total, "pair")

    def align(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        block = _Block(texts["text"], aligner(byte_file, piece_file))
        ids, which, counts = block.pairs()
        total, best = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        at = np.searchsorted(ids, pairs["pair"].to_numpy())
        total[at], best[at] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        piece = np.repeat(np.arange(len(block.n_links)), block.n_links)
        of_pieces = np.zeros((len(block.n_links), 2), np.int64)
        np.add.at(of_pieces, piece, np.column_stack([best, total])[which])
        sums = np.column_stack([block.counts, block.sums(of_pieces)])
        names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        return pa.table({"doc_id": texts["doc_id"], **{n: sums[:, i] for i, n in enumerate(names)},
                         "groups": block.group_lists()})

    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def document_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of all documents under the two tokenizers in ``folder`` (default: TOKENIZER_DIR), groups as checksums."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = aligned_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
