"""Remove long passages that occur more than once in a corpus.

Any repeated window of ``WINDOW`` words holds a whole aligned block of ``BLOCK``
words of either copy. So the blocks of all documents, which do not overlap, form
the index; every rolling window of a block's length probes it. Where a probe
meets a block of another place, the match is extended: the full windows around
it are compared across the corpus, and their union gives the maximal repeats.

Full windows are compared by 64-bit codes; two different ones among ``n``
candidates share a code with a chance of about n² / 2⁶⁵.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import exchange, flat
from dayloom.llm.corpus import documents, written

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
PROBE_BYTES, WINDOW_BYTES = 4, 8  # kept of a probe's and a full window's code
PARTITIONS_PER_PART = 2
HITS = "doc_key long, places binary"


def _thinned(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Flags that leave two of each code within a slice, so that common codes stay few."""
    order = np.argsort(code, kind="stable")
    ranked = code[order]
    keep = np.ones(len(code), bool)
    keep[order[2:]] = ranked[2:] != ranked[:-2]
    return keep


def _hits(owner: np.ndarray, place: np.ndarray) -> pa.Table:
    """One row per document with its places."""
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order].astype("<u4")
    keys, begin = np.unique(owner, return_index=True)
    places = [place[a:b].tobytes() for a, b in zip(begin, [*begin[1:], len(owner)])]
    return pa.table({"doc_key": pa.array(keys, pa.int64()), "places": pa.array(places, pa.binary())})


def meeting_places(docs: DataFrame, starts: Callable, size: int, width: int,
                   aligned: int | None = None) -> DataFrame:
    """Places of the windows of ``size`` words whose code occurs more than once.

    ``starts(words, batch)`` gives the windows to compare. With ``aligned``, one
    of the equal windows must start at a multiple of it. Windows that repeat
    within one slice are known to repeat, so two of them stand for the rest.
    """
    parts = exchange.part_count(docs.sparkSession, PARTITIONS_PER_PART)
    known_part = parts  # rows of places that need no comparison

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                words = flat.words(part.column("text"))
                keys = part.column("doc_key").to_numpy()
                start = starts(words, part)
                if not len(start):
                    continue
                row, place = words.row[start], start - words.first[words.row[start]]
                code = flat.Rolling(words.code).code(start, start + size)
                keep = _thinned(row, code)
                yield exchange.packed(keys, row[keep], place[keep], code[keep], parts, width)
                if not keep.all():
                    rest = exchange.packed(keys, row[~keep], place[~keep],
                                           np.zeros((~keep).sum(), np.uint64), 1, 1)
                    spread = pa.array([known_part + int(keys[0] % parts)] * rest.num_rows, pa.int32())
                    yield pa.RecordBatch.from_arrays([spread, *rest.columns[1:]], schema=rest.schema)

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() >= known_part:
            found = exchange.unpacked(table, 1)
            return _hits(found.owner, found.place)
        found = exchange.unpacked(table, width)
        order = np.argsort(found.code, kind="stable")
        code, place = found.code[order], found.place[order]
        fresh = np.append(True, code[1:] != code[:-1])
        group = np.cumsum(fresh) - 1
        good = np.bincount(group) > 1
        if aligned:
            good &= np.bincount(group, place % aligned == 0) > 0
        chosen = good[group]
        return _hits(found.owner[order][chosen], place[chosen])

    return (docs.mapInArrow(scatter, exchange.PACKED).groupBy("part").applyInArrow(meet, HITS)
            .groupBy("doc_key").agg(F.collect_list("places").alias("places")))


def _flags(words: flat.Words, batch: pa.RecordBatch, reach: Callable) -> np.ndarray:
    """Flags of the words that ``reach(place)`` = (start, length) covers for each stored place."""
    start, length = [], []
    for row, places in enumerate(batch.column("places").to_pylist()):
        if places:
            begin, size = reach(np.frombuffer(b"".join(places), "<u4").astype(np.int64))
            low = np.maximum(begin, 0)
            high = np.minimum(begin + size, words.first[row + 1] - words.first[row])
            start.append(words.first[row] + low)
            length.append(high - low)
    if not start:
        return np.zeros(len(words.code), bool)
    return flat.covered(len(words.code), np.concatenate(start), np.concatenate(length))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``places`` where repeated windows start, for every row."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("doc_id", "text").alias("doc_key"))
    texts = keyed.select("doc_key", "text")
    rolling = lambda words, _: np.flatnonzero(words.room() >= BLOCK)
    anchors = written(meeting_places(texts, rolling, BLOCK, PROBE_BYTES, aligned=BLOCK), "repeat-anchors")

    def around(words: flat.Words, batch: pa.RecordBatch) -> np.ndarray:
        near = _flags(words, batch, lambda place: (place - (WINDOW - BLOCK), WINDOW - BLOCK + 1))
        return np.flatnonzero(near & (words.room() >= WINDOW))

    windows = written(meeting_places(texts.join(anchors, "doc_key"), around, WINDOW, WINDOW_BYTES),
                      "repeat-windows")
    return keyed.join(windows, "doc_key", "left").select("doc_id", "text", "places")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each row's text without the repeated windows' words.

    Kept words are joined by one space. All copies of a passage go, the first
    included. Null and empty texts keep nothing; repeated rows are copies of
    each other; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat.text_slices(batch):
                words = flat.words(part.column("text"))
                gone = _flags(words, part, lambda place: (place, WINDOW))
                removed, kept = flat.per_row(gone, words.first), []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = (text or "").encode().split()
                    if removed[row]:
                        stay = ~gone[words.first[row]:words.first[row + 1]]
                        own = [word for word, keep in zip(own, stay.tolist()) if keep]
                    kept.append(b" ".join(own).decode())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_words": words.counts, "n_removed": removed,
                    "kept": pa.array(kept, pa.string())})

    return with_repeats(docs).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of removed words and checksum of the rest for every document."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
