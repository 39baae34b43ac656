"""Corpus-wide values for what documents hold, looked up once per chunk of documents.

Joining every token of a corpus with a table of words would shuffle all tokens
on keys that are as uneven as language is. Here documents are encoded first:
neighbouring documents form chunks of about ``CHUNK_BYTES`` of text, a chunk's
first row carries the distinct keys of all its documents, and each document
holds only the places of its own keys among them. The keys of chunks are joined
with the table, so a key takes part at most once per chunk, and each chunk then
meets its answers in one task. A longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm import flat
from dayloom.llm.corpus import written

CHUNK_BYTES = 16 << 20


class Keyed(NamedTuple):
    """Keys of a slice of documents; document r has ``keys[first[r]:first[r + 1]]``."""

    columns: dict[str, pa.Array]  # one value per document
    keys: np.ndarray              # 64-bit
    weights: np.ndarray           # what each key adds to its total over the corpus
    first: np.ndarray


def packed_places(places: np.ndarray, first: np.ndarray) -> pa.Array:
    """32-bit places of each document, low bytes before high ones, which compresses well."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4)
    return pa.array([planes[a:b].T.tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())


def unpacked_places(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all documents in a row and the borders between documents."""
    rows = [np.frombuffer(x, np.uint8).reshape(4, -1) for x in column.to_pylist()]
    first = np.concatenate([[0], np.cumsum([x.shape[1] for x in rows], dtype=np.int64)])
    planes = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.uint8)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64), first


def _chunk(parts: list[Keyed], chunk: int) -> pa.RecordBatch:
    keys, places = np.unique(np.concatenate([p.keys for p in parts]), return_inverse=True)
    totals = np.bincount(places, np.concatenate([p.weights for p in parts]), len(keys)).astype(np.int64)
    sizes = np.concatenate([np.diff(p.first) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    ends = pa.array([0, *[len(keys)] * len(sizes)], pa.int32())  # only the first row has any
    columns = {name: pa.concat_arrays([p.columns[name] for p in parts]) for name in parts[0].columns}
    return pa.RecordBatch.from_pydict(columns | {
        "chunk": pa.array(np.full(len(sizes), chunk)),
        "places": packed_places(places, first),
        "keys": pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64))),
        "totals": pa.ListArray.from_arrays(ends, pa.array(totals))})


def encoded(docs: DataFrame, keyed: Callable[[pa.RecordBatch], Keyed], fields: str,
            purpose: str) -> DataFrame:
    """Write the documents of ``docs`` as places among the keys of their chunk.

    ``keyed`` gets slices of ``docs``, which has a column ``text``, and returns
    their keys and the columns that ``fields`` declares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in flat.text_slices(batch):
                if part.num_rows:
                    parts.append(keyed(part))
                    size += part.nbytes
                if size >= CHUNK_BYTES:
                    yield _chunk(parts, chunk)
                    chunk, parts, size = chunk + 1, [], 0
        if parts:
            yield _chunk(parts, chunk)

    return written(docs.mapInArrow(run, f"{fields}, chunk long, places binary, "
                                        "keys array<long>, totals array<long>"), purpose)


def key_totals(docs: DataFrame) -> DataFrame:
    """Sum of the weights of each ``key`` over all encoded documents, as ``n``."""
    pairs = docs.select(F.explode(F.arrays_zip("keys", "totals")).alias("pair"))
    return pairs.groupBy(F.col("pair.keys").alias("key")).agg(F.sum("pair.totals").alias("n"))


def looked_up(docs: DataFrame, values: DataFrame,
              answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Give each chunk of encoded documents the rows of ``values`` for its keys.

    ``values`` has at most one row for a key. ``answer`` gets a chunk's documents
    and one row for each of its keys, in the order that places refer to; what
    ``values`` lacks is null.
    """
    found = docs.select(F.col("chunk").alias("asked_by"), F.explode("keys").alias("key")).join(values, "key", "left")

    def run(own: pa.Table, rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("key").to_numpy().view(np.uint64))
        return answer(own, rows.take(order))

    return (docs.drop("keys", "totals").groupBy("chunk")
            .cogroup(found.groupBy("asked_by")).applyInArrow(run, schema))
