"""Bring equal 64-bit codes from all over a corpus together at a few bytes each.

A row per code would cost tens of bytes in a shuffle. Here a map task packs the
codes of a slice of documents into one row per destination, as byte columns:
the codes' upper bytes, and the steps between their places in the document. All
codes that agree on ``code % parts`` meet in one group, whose size is set by the
number of parts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

FEWEST_PARTS = 12
PACKED = "part int, owners binary, counts binary, codes binary, places binary"


class Entries(NamedTuple):
    owner: np.ndarray  # 64-bit key of the document or set that holds each code
    place: np.ndarray  # position of each code in its owner
    code: np.ndarray


def part_count(spark: SparkSession, share: int) -> int:
    """One part for every ``share`` shuffle partitions of the session, ``FEWEST_PARTS`` or more.

    The fewer the parts, the more codes of a document share one mention of its
    key, and the more memory a part takes: about 50 bytes for each of its codes.
    """
    return max(FEWEST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")) // share)


def _columns(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, one byte column after the other."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(data: bytes, width: int) -> np.ndarray:
    size = len(data) // width
    out = np.zeros((size, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, size).T
    return out.view("<u8").ravel()


def packed(keys: np.ndarray, row: np.ndarray, place: np.ndarray, code: np.ndarray,
           parts: int, width: int) -> pa.RecordBatch:
    """Pack entries, given in order of row and place, by destination.

    ``width`` is the number of bytes kept of each code; together with the part
    number they decide which codes count as equal.
    """
    part = (code % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts < 65536 else part, kind="stable")
    part, row, place = part[order], row[order], place[order]
    code = code[order] >> np.uint64(64 - 8 * width)
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    step = place.copy()
    step[1:] -= np.where(fresh[1:], 0, place[:-1])
    heads = np.flatnonzero(fresh)
    counts = np.diff(np.append(heads, len(row)))
    used, begin = np.unique(part, return_index=True)
    out: list[tuple] = []
    for number, a, b in zip(used.tolist(), begin, [*begin[1:], len(part)]):
        i, j = np.searchsorted(heads, [a, b])
        out.append((number, keys[row[heads[i:j]]].astype("<i8").tobytes(), _columns(counts[i:j], 4),
                    _columns(code[a:b], width), _columns(step[a:b], 4)))
    types = [pa.int32(), *[pa.binary()] * 4]
    names = ["part", "owners", "counts", "codes", "places"]
    columns = list(zip(*out)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def unpacked(table: pa.Table, width: int) -> Entries:
    """All entries of one part."""
    size = (pc.sum(pc.binary_length(table.column("codes"))).as_py() or 0) // width
    found = Entries(np.empty(size, np.int64), np.empty(size, np.int64), np.empty(size, np.uint64))
    begin = 0
    for batch in table.to_batches():
        for owner, count, code, place in zip(*(batch.column(c) for c in ("owners", "counts", "codes", "places"))):
            counts = _values(count.as_py(), 4).astype(np.int64)
            reached = np.cumsum(_values(place.as_py(), 4).astype(np.int64))
            heads = np.cumsum(counts) - counts
            before = np.append(0, reached)[heads]  # steps of the owners before
            end = begin + len(reached)
            found.place[begin:end] = reached - np.repeat(before, counts)
            found.owner[begin:end] = np.repeat(np.frombuffer(owner.as_py(), "<i8"), counts)
            found.code[begin:end] = _values(code.as_py(), width)
            begin = end
    return found
