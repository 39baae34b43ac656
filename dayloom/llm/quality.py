"""Quality rules that judge how much of a document repeats itself.

A suffix array over each document's words brings equal stretches together. The
longest common prefix of neighbouring suffixes gives the maximal repeated
stretches; their union is the covered part of the document. Documents that are
mostly repeats, or that hold one repeat of a large share of their length, are
rejected, as are very short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import flat
from dayloom.llm.corpus import documents

MIN_WORDS = 50
MAX_REPEATED_TRIGRAM_SHARE = 0.5
MIN_REPEAT = 10          # words; shorter repeats are ordinary phrases
MAX_COVERED_SHARE = 0.3  # of the words, inside repeats of MIN_REPEAT words or more
MAX_LONGEST_SHARE = 0.2  # of the words, in one repeat

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_covered long, longest_repeat long")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LINE = np.arange(256) != 0x0A


def suffix_array(codes: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word positions ordered by text, then by the words that follow up to the text's end.

    Prefix doubling: positions that agree on h words are ordered by the rank of
    the position h words on. Only positions that still agree are sorted again.
    """
    size = len(codes)
    order = np.lexsort((codes, row))
    fresh = np.ones(size, bool)
    fresh[1:] = (codes[order[1:]] != codes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    active, step = order[tied], 1
    while len(active):
        ahead = active + step
        inside = ahead < first[row[active] + 1]
        following = np.where(inside, rank[np.minimum(ahead, size - 1)] + 1, 0)
        by = np.argsort(rank[active] * (size + 2) + following, kind="stable")
        active, following = active[by], following[by]
        group = rank[active]
        new_group = np.ones(len(active), bool)
        new_group[1:] = group[1:] != group[:-1]
        place = np.arange(len(active))
        offset = place - np.maximum.accumulate(np.where(new_group, place, 0))
        order[group + offset] = active
        fresh = new_group.copy()
        fresh[1:] |= following[1:] != following[:-1]
        head = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[active] = group + offset[head]
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        active, step = active[tied], step * 2
    return order


def repeat_lengths(found: flat.Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest repeats of at least ``least`` words.

    One entry for each suffix and neighbour in the suffix array whose common
    prefix is that long; the length is the common prefix, found by bisection.
    """
    room = found.room()
    order = suffix_array(found.code, found.row, found.first)
    roll = flat.Rolling(found.code)
    left, right = order[:-1], order[1:]
    most = np.minimum(room[left], room[right])
    near = (found.row[left] == found.row[right]) & (most >= least)
    left, right, most = left[near], right[near], most[near]
    same = roll.code(left, left + least) == roll.code(right, right + least)
    left, right, most = left[same], right[same], most[same]
    low = np.full(len(left), least)
    while (low < most).any():
        middle = (low + most + 1) // 2
        same = roll.code(left, left + middle) == roll.code(right, right + middle)
        low, most = np.where(same, middle, low), np.where(same, most, middle - 1)
    return np.concatenate([left, right]), np.concatenate([low, low])


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of a column."""
    found = flat.words(column)
    data, bounds, size = found.data, found.bounds, len(found.code)
    in_word = flat.SPACED[data]
    # Equal windows of three words within one text share a key.
    starts = np.flatnonzero(found.room() >= 3)
    keys = flat.Rolling(found.code).code(starts, starts + 3) + flat.mix(found.row[starts] + 1)
    trigrams = flat.covered(size, starts[flat.repeated(keys)], 3)
    # Lines that hold a word; a line equal to an earlier one holds one as well.
    lines = flat.words(column, _LINE)
    word_bytes = np.concatenate([[0], np.cumsum(in_word)])
    worded = word_bytes[lines.end] > word_bytes[lines.start]
    line_row = lines.row[worded]
    line_keys = lines.code[worded] + flat.mix(line_row + 1)
    _, earliest = np.unique(line_keys, return_index=True)
    rows = len(bounds) - 1
    repeats, lengths = repeat_lengths(found, MIN_REPEAT)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, found.row[repeats], lengths)
    return {
        "n_words": found.counts,
        "word_chars": flat.per_row(in_word & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": flat.per_row(_SYMBOL[data], bounds),
        "n_dup_lines": (np.bincount(line_row, minlength=rows)
                        - np.bincount(line_row[earliest], minlength=rows)),
        "n_repeat_words": flat.per_row(trigrams, found.first),
        "n_covered": flat.per_row(flat.covered(size, repeats, lengths), found.first),
        "longest_repeat": longest,
    }


def verdicts(m: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``base_failed`` (too short, or made of repeated three-word windows) and ``kept``."""
    size = m["n_words"]
    failed = (size < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_TRIGRAM_SHARE * size)
    varied = ((m["n_covered"] <= MAX_COVERED_SHARE * size)
              & (m["longest_repeat"] <= MAX_LONGEST_SHARE * size))
    return {"base_failed": failed, "kept": ~failed & varied}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in flat.text_slices(batch):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id")}
                | {name: pa.array(values) for name, values in (found | verdicts(found)).items()})


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in flat.text_slices(batch):
            yield part.filter(pa.array(verdicts(measure(part.column("text")))["kept"]))


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of ``docs``, in one pass without a shuffle.

    Null and empty texts have no words, measure zero and fail; repeated rows
    are measured each for itself; other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_judge, f"doc_id long, {MEASURES}, base_failed boolean, kept boolean")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return docs.mapInArrow(_keep, docs.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(documents(spark, tables_dir))
