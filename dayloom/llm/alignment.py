"""Align the tokens of two tokenizers and learn which of their ids go together.

Byte offsets where a token of both ends cut a text into groups; every token of a
group is linked with every token of the other tokenizer in it. Many stretches of
text are merged in lockstep: one state vector holds the current token of either
side for each of them, every step advances the side that is behind, and finished
stretches leave the vector. A stretch holds whole words, since both tokenizers
always end a token before the space that follows a visible character, so a long
document is merged at many places at once.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm import chunks, flat
from dayloom.llm.corpus import documents
from dayloom.llm.token_ids import KNOWN_BYTES, RUN_WORDS, WORD_BYTES, Encoder, as_bytes, default_tokenizer

SPACE = "▁"
STRETCH_WORDS = 16
WIDE_GROUP = 4096  # links; groups with more are counted by distinct ids
_SPACED = re.compile(r"^ |\s ")
_CUT = re.compile(r"(?<=\S) ")
_HEX_BYTE = re.compile("<0x([0-9A-F]{2})>")


def default_pieces() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids of space-led words under a SentencePiece model whose pieces never hold an inner space."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that run across words can't be aligned word by word")
        self.bytes = [bytes([int(_HEX_BYTE.fullmatch(piece)[1], 16)]) if self._model.is_byte(i)
                      else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self._leads = np.array([piece[:1] == b" " for piece in self.bytes])

    def words(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian unsigned 32-bit ids of each word; ordinary ones are encoded in long runs."""
        odd = [w for w in words if not w or " " in w or SPACE in w]
        found = {w: np.array(ids, "<u4").tobytes()
                 for w, ids in zip(odd, self._model.encode(odd, num_threads=1))}
        if "" in found:  # a space that ends a text; the model adds none to an empty one
            found[""] = np.array([self._model.piece_to_id(SPACE)], "<u4").tobytes()
        plain = list(set(words).difference(odd))
        for begin in range(0, len(plain), RUN_WORDS):
            run = plain[begin:begin + RUN_WORDS]
            ids = np.array(self._model.encode(" ".join(run)), "<u4")
            starts = 4 * np.flatnonzero(self._leads[ids])
            if len(starts) != len(run):  # the model changed a character into a space
                found.update((w, np.array(self._model.encode(w), "<u4").tobytes()) for w in run)
                continue
            data = ids.tobytes()
            found.update(zip(run, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
        return found


def _spelled(ids: bytes, pieces: list[bytes]) -> bytes:
    return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()])


class Tokens(NamedTuple):
    """Tokens of one tokenizer over a slice of texts."""

    ids: np.ndarray
    end: np.ndarray    # byte after each token, counted over the slice
    first: np.ndarray  # text r has the tokens first[r]:first[r + 1]
    word: np.ndarray   # token where each word starts, and the number of tokens


class TokenPair:
    """Both tokenizers over slices of texts, with a memory of the words seen before."""

    def __init__(self, byte_level: str, pieces: str):
        self._a, self._b = Encoder(byte_level, special_as_text=True), PieceEncoder(pieces)
        vocabulary = self._a._tokenizer.get_vocab(True)
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in self._a._tokenizer.get_vocab(False).items():
            if piece not in self._a._special:
                bytes_a[i] = as_bytes(piece)
        self._bytes = bytes_a, self._b.bytes
        self._sizes = [np.array([len(x) for x in side]) for side in self._bytes]
        self.sizes = [len(side) for side in self._bytes]  # of the vocabularies
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        self._size = 0

    def _learn(self, words: list[str]) -> None:
        a, b = self._a.words(words), self._b.words(words)
        for word in words:
            text = (" " + word).encode()
            whole = _spelled(a[word], self._bytes[0]) == text == _spelled(b[word], self._bytes[1])
            self._known[word] = (a[word], b[word]) if whole else None
            self._size += 2 * WORD_BYTES + len(word) + len(a[word]) + len(b[word])

    def __call__(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """Tokens of each text with a space before it.

        A text without characters, or with a word that one of the tokenizers
        does not give back byte by byte, has none.
        """
        if self._size > KNOWN_BYTES:
            self._known, self._size = {}, 0
        cut = [[] if not t else _CUT.split(t) if _SPACED.search(t) else t.split(" ") for t in texts]
        self._learn(list(set().union(*cut).difference(self._known)))
        known = self._known
        found = [[known[word] for word in words] for words in cut]
        found = [[] if None in words else words for words in found]
        words = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        sides = []
        for side, sizes in enumerate(self._sizes):
            parts = [pair[side] for row in found for pair in row]
            ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
            word = np.zeros(len(parts) + 1, np.int64)
            np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4, out=word[1:])
            sides.append(Tokens(ids, np.cumsum(sizes[ids]), word[words], word))
        return sides[0], sides[1]


class Merged(NamedTuple):
    """Groups and links of a slice of texts."""

    group_a: np.ndarray  # token of A after each group
    group_b: np.ndarray
    text: np.ndarray     # of each link
    a: np.ndarray        # ids of each link
    b: np.ndarray
    times: np.ndarray    # links that this one stands for


def _products(a: Tokens, b: Tokens, from_a: np.ndarray, to_a: np.ndarray,
              from_b: np.ndarray, to_b: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Links of some groups: token of A for its text, both ids, and how often."""
    wide_a, wide_b = to_a - from_a, to_b - from_b
    single = (wide_a == 1) & (wide_b == 1)
    yield from_a[single], a.ids[from_a[single]], b.ids[from_b[single]], np.ones(single.sum(), np.int64)
    some = np.flatnonzero(~single & (wide_a * wide_b <= WIDE_GROUP))
    if len(some):
        size = (wide_a * wide_b)[some]
        group = np.repeat(some, size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        left, right = from_a[group] + place // wide_b[group], from_b[group] + place % wide_b[group]
        yield left, a.ids[left], b.ids[right], np.ones(len(group), np.int64)
    for g in np.flatnonzero(wide_a * wide_b > WIDE_GROUP):
        (ids_a, n_a), (ids_b, n_b) = (np.unique(x, return_counts=True) for x in (
            a.ids[from_a[g]:to_a[g]], b.ids[from_b[g]:to_b[g]]))
        yield (np.full(len(ids_a) * len(ids_b), from_a[g]), np.repeat(ids_a, len(ids_b)),
               np.tile(ids_b, len(ids_a)), np.outer(n_a, n_b).ravel())


def merged(a: Tokens, b: Tokens) -> Merged:
    """Cut all texts of a slice into groups and link the tokens in each."""
    row = np.searchsorted(a.first, a.word[:-1], "right")  # texts of the words, which all have tokens
    starts = np.flatnonzero((np.arange(len(row)) % STRETCH_WORDS == 0) | (np.diff(row, prepend=-1) != 0))
    i, j, stop = a.word[starts], b.word[starts], a.word[np.append(starts[1:], len(row))]
    from_i, from_j = i, j
    cut_a, cut_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    links = []
    while len(i):
        end_i, end_j = a.end[i], b.end[j]
        cut = end_i == end_j
        cut_a[i[cut]] = cut_b[j[cut]] = True
        i, j = i + (end_i <= end_j), j + (end_j <= end_i)
        links.extend(_products(a, b, from_i[cut], i[cut], from_j[cut], j[cut]))
        from_i, from_j = np.where(cut, i, from_i), np.where(cut, j, from_j)
        left = i < stop
        if not left.all():
            i, j, stop, from_i, from_j = (x[left] for x in (i, j, stop, from_i, from_j))
    token, *rest = ([np.concatenate(x) for x in zip(*links)] if links
                    else [np.zeros(0, np.int64) for _ in range(4)])
    return Merged(np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1,
                  np.searchsorted(a.first, token, "right") - 1, *rest)


@functools.cache
def _numbers(size: int) -> list[str]:
    """Decimal ids, each with one of the marks that may follow it."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def group_texts(a: Tokens, b: Tokens, found: Merged) -> list[str]:
    """Groups of each text in order, as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
    size = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    size = 1 << size.bit_length()
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    before_b = np.concatenate([[0], found.group_b])
    before_a = np.concatenate([found.group_a, [len(a.ids)]])
    group_of_a = np.searchsorted(found.group_a, np.arange(len(a.ids)), "right")
    group_of_b = np.searchsorted(found.group_b, np.arange(len(b.ids)), "right")
    mark_a, mark_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    mark_a[found.group_a - 1], mark_b[found.group_b - 1] = 1, 2
    codes[np.arange(len(a.ids)) + before_b[group_of_a]] = a.ids + size * mark_a
    codes[np.arange(len(b.ids)) + before_a[group_of_b]] = b.ids + size * mark_b
    names, first = _numbers(size), a.first + b.first
    codes = codes.tolist()
    return ["".join([names[c] for c in codes[x:y]])[:-1] for x, y in zip(first[:-1], first[1:])]


@functools.cache
def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """The worker's pair of tokenizers; later tasks find its words already known."""
    return TokenPair(byte_level, pieces)


def token_groups(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """``doc_id`` and its ``groups`` as text, such as ``12,7|9;3|4,5``, in one pass without a shuffle.

    Texts that are null, empty, or not given back by both tokenizers have the
    empty text; repeated rows are aligned each for itself; other columns are ignored.
    """
    paths = byte_level or default_tokenizer(), pieces or default_pieces()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*paths)
        for batch in batches:
            for part in flat.text_slices(batch):
                a, b = pair(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "groups": pa.array(group_texts(a, b, merged(a, b)), pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, groups string")


def _linked(part: pa.RecordBatch, paths: tuple[str, str]) -> chunks.Keyed:
    """Distinct linked id pairs of each text as keys, with its counts and groups."""
    pair = token_pair(*paths)
    a, b = pair(part.column("text").to_pylist())
    found, rows, space = merged(a, b), part.num_rows, pair.sizes[0] * pair.sizes[1]
    keys = found.text * space + found.a * pair.sizes[1] + found.b
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.diff(ranked, prepend=-1))
    times = np.add.reduceat(found.times[order], starts) if len(starts) else np.zeros(0, np.int64)
    ranked = ranked[starts]
    first = np.searchsorted(ranked, np.arange(rows + 1) * space)
    texts = group_texts(a, b, found)
    sums = np.concatenate([[0], np.cumsum(times)])
    return chunks.Keyed({
        "doc_id": part.column("doc_id"),
        "n_a": pa.array(np.diff(a.first)), "n_b": pa.array(np.diff(b.first)),
        "n_groups": pa.array(np.diff(np.searchsorted(found.group_a, a.first, "right"))),
        "n_links": pa.array(sums[first[1:]] - sums[first[:-1]]),
        "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]),
        "times": pa.array([times[x:y].tobytes() for x, y in zip(first[:-1], first[1:])], pa.binary()),
    }, (ranked % space).astype(np.uint64), np.ones(len(ranked), np.int64), first)


COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


def _judge(own: pa.Table, pairs: pa.Table) -> pa.Table:
    places, first = chunks.unpacked_places(own.column("places"))
    times = np.frombuffer(b"".join(own.column("times").to_pylist()), np.int64)
    counts, best = pairs.column("n").to_numpy(), pairs.column("best").to_numpy()
    return own.drop_columns(["chunk", "places", "times"]).append_column(
        "n_best", pa.array(flat.per_row(times * best[places], first))).append_column(
        "count_sum", pa.array(flat.per_row(times * counts[places], first)))


def aligned(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Groups and links of each text, and how usual its links are over all of ``docs``.

    An id pair counts the texts that link it. ``n_best`` is the number of links
    whose pair has the highest count of its A id, ``count_sum`` the sum of the
    counts over links. Texts that are null, empty, or not given back by both
    tokenizers have no tokens and zeros; repeated rows count each for itself; an
    empty table gives no rows; other columns of ``docs`` are ignored.
    """
    paths = byte_level or default_tokenizer(), pieces or default_pieces()
    encoded = chunks.encoded(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        lambda part: _linked(part, paths), f"{COUNTS}, groups_sha256 string, times binary", "token-links")
    size = vocabulary_size(paths[1])
    own = Window.partitionBy(F.expr(f"key div {size}"))
    pairs = chunks.key_totals(encoded).withColumn(
        "best", (F.col("n") == F.max("n").over(own)).cast("long"))
    return chunks.looked_up(encoded, pairs, _judge,
                            f"{COUNTS}, groups_sha256 string, n_best long, count_sum long")


def vocabulary_size(path: str) -> int:
    """Number of pieces of a SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document under the two vocabularies in TOKENIZER_DIR."""
    return aligned(documents(spark, tables_dir))
