"""Count the tokens of whole texts under a unigram vocabulary without producing them.

The best split of a word has the greatest sum of piece scores. An Aho-Corasick
automaton lists the vocabulary entries that end at each character; dynamic
programming carries the best score and its number of pieces. Each distinct word,
with all spaces before it, is split once per worker.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import flat
from dayloom.llm.corpus import documents

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")  # pieces may hold a run of spaces, but none after another character
UNKNOWN = "<unk>"
UNKNOWN_PENALTY = 10.0    # an unknown character scores this much below the worst piece
KNOWN_WORDS = 1_000_000   # words kept per worker; beyond it the memory starts afresh


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model in its order, scored by Zipf's law on their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = math.log(sum(1 / rank for rank in range(2, len(pieces) + 2)))
    return [(UNKNOWN, 0.0)] + [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 2)]


class UnigramCounter:
    """Number of tokens in the best split of each word.

    Of equal scores the split whose last piece starts earliest wins, as in the
    usual forward search. Neighbouring unknown characters count as one token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score, piece == UNKNOWN))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._words: dict[str, int] = {}

    def split_size(self, word: str) -> int:
        size = len(word)
        score, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        ending: list[list] = [[] for _ in range(size)]
        for end, piece in self._pieces.iter(word):
            ending[end].append(piece)
        for end in range(1, size + 1):
            best, single = None, False
            for length, value, is_unknown in ending[end - 1]:
                total = score[end - length] + value
                single |= length == 1
                if best is None or total > best:
                    best, start, is_last_unknown = total, end - length, is_unknown
            if not single:
                total = score[end - 1] + self._unknown
                if best is None or total > best:
                    best, start, is_last_unknown = total, end - 1, True
            score[end], unknown[end] = best, is_last_unknown
            count[end] = count[start] + (not (is_last_unknown and unknown[start]))
        return count[size]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self._words) > KNOWN_WORDS:
            self._words = {}
        parts, known = WORD.findall(text if text[0] == " " else " " + text), self._words
        for word in set(parts).difference(known):
            known[word] = self.split_size(word.replace(" ", SPACE))
        return sum([known[word] for word in parts])


@functools.cache
def counter(path: str) -> UnigramCounter:
    """The worker's counter for a model file; later tasks find its words already known."""
    return UnigramCounter(ranked_vocabulary(path))


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of each row of ``docs``, without a shuffle.

    Null and empty texts have no tokens; repeated rows are counted each for
    itself; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model)
        for batch in batches:
            for part in flat.text_slices(batch):
                texts = part.column("text").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_chars": pa.array([len(t or "") for t in texts], pa.int64()),
                    "n_tokens": pa.array([count(t) for t in texts], pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    return token_counts(documents(spark, tables_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
