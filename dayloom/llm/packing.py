"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best fit needs only how many pieces of each length there are. The plan is made
over that histogram, which has at most ``SEQUENCE`` rows whatever the size of
the corpus. It says where the pieces of each length go, as runs of ranks; each
piece then takes the slot that belongs to its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm import flat
from dayloom.llm.corpus import documents, written
from dayloom.llm.token_ids import default_tokenizer, encoder

SEQUENCE = 2048
DOCUMENT_END = (0).to_bytes(4, "little")

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "ids binary, task int, task_rank long")


def cut(ids: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``size`` ids with their starts; only the first may be shorter."""
    count = len(ids) // 4
    begin, end = 0, count % size or size
    while begin < count:
        yield begin, ids[4 * begin:4 * end]
        begin, end = end, end + size


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Every document's pieces, numbered within their task and length.

    A document ends with id 0, so one without text is a single id. ``ids`` holds
    little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, int)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()),
                            ("task", pa.int32()), ("task_rank", pa.int64())])
        for batch in batches:
            for part in flat.text_slices(batch):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(),
                                    encode(part.column("text").to_pylist())):
                    for number, (start, piece) in enumerate(cut(ids + DOCUMENT_END, size)):
                        length = len(piece) // 4
                        rows.append((doc, number, start, length, zlib.crc32(piece),
                                     piece, task, int(seen[length])))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def best_fit_plan(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Returns runs (length, first rank, count, first sequence, offset): the piece
    of that length with rank ``first rank + i`` goes to sequence ``first
    sequence + i`` at ``offset``. Sequences with equal free space are handled
    together, so the work depends on the number of lengths, not of pieces.
    """
    runs, sequences = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # free space: [(first sequence, count)]
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = min((s for s in free if s >= length), default=None)
            if space is None:
                layers = size // length
                full = max(left // layers, 1)
                free[size] = [(sequences, full)]
                sequences += full
                space = size
            first, count = free[space].pop()
            taken = min(left, count)
            runs.append((length, rank, taken, first, size - space))
            if taken < count:
                free[space].append((first + taken, count - taken))
            if not free[space]:
                del free[space]
            if space > length:
                free.setdefault(space - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return runs


def placed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give each piece of a written table its ``sequence_id`` and ``offset``."""
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    histogram = {r.length: r.total for r in
                 counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = np.array(best_fit_plan(histogram, size), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    fields = [f for f in pieces.columns if f not in ("task", "task_rank")]
    ranked = pieces.join(earlier, ["length", "task"]).select(
        *fields, (F.col("earlier") + F.col("task_rank")).alias("rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {length: np.searchsorted(plan[:, 0], length) for length in histogram}
        last = {length: np.searchsorted(plan[:, 0], length, "right") for length in histogram}
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
            for length in np.unique(lengths):
                here = np.flatnonzero(lengths == length)
                own = plan[first[length]:last[length]]
                found = own[np.searchsorted(own[:, 1], ranks[here], "right") - 1]
                sequence[here] = found[:, 3] + ranks[here] - found[:, 1]
                offset[here] = found[:, 4]
            yield pa.RecordBatch.from_pydict({f: batch.column(f) for f in fields}
                                             | {"sequence_id": sequence, "offset": offset})

    types = dict(ranked.dtypes)
    return ranked.mapInArrow(run, ", ".join(f"`{f}` {types[f]}" for f in fields)
                             + ", sequence_id long, offset long")


def packed(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Null and empty texts take one id each; repeated rows are packed each for
    itself; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    pieces = tokenized_pieces(docs, tokenizer or default_tokenizer(), size)
    return placed(written(pieces, "token-pieces"), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of the corpus, and the checksum of the ids that stand there."""
    return packed(documents(spark, tables_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
