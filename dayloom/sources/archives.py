"""Expand zip archives held in a binary column into one row per member file.

Each archive is one row, opened with ``zipfile`` inside an Arrow batch on the
executors (``mapInArrow``); members stream out as rows, so no archive passes
through the driver. Of two members with one name, the later entry of the
central directory wins. Null, empty and unreadable archives yield no members
and are reported by :func:`archive_status`.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


# What reading a damaged, truncated, encrypted or unsupported archive or member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError)


def _open(blob: bytes | None) -> tuple[str, zipfile.ZipFile | None]:
    if blob is None:
        return "null", None
    if len(blob) == 0:
        return "empty", None
    try:
        return "ok", zipfile.ZipFile(io.BytesIO(blob))
    except UNREADABLE as exc:
        return f"unreadable: {exc}", None


def _members(zf: zipfile.ZipFile) -> Iterator[tuple[str, bytes]]:
    latest: dict[str, zipfile.ZipInfo] = {}
    for info in zf.infolist():
        if not info.filename.endswith("/"):
            latest.pop(info.filename, None)
            latest[info.filename] = info
    for name, info in latest.items():
        yield name, zf.read(info)


def archive_expand(df: DataFrame, content_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per member of each readable archive: ``keep`` columns, member, size, content.

    A member that cannot be decompressed makes its whole archive unreadable,
    so an archive contributes either all of its members or none.
    """
    keep = list(keep)
    in_fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType([in_fields[c] for c in keep] + [
        T.StructField("member", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in [*keep, content_col]}
            for i, blob in enumerate(cols[content_col]):
                state, zf = _open(blob)
                if zf is None:
                    continue
                try:
                    members = list(_members(zf))
                except UNREADABLE:
                    continue
                if not members:
                    continue
                out: dict[str, list] = {c: [cols[c][i]] * len(members) for c in keep}
                out["member"] = [name for name, _ in members]
                out["size"] = [len(data) for _, data in members]
                out["content"] = [data for _, data in members]
                # One batch per archive keeps memory bounded by the largest archive.
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.select(*keep, content_col).mapInArrow(expand, out_schema)


def archive_status(df: DataFrame, content_col: str, keep: Sequence[str]) -> DataFrame:
    """Per archive: ``ok``, ``null``, ``empty`` or ``unreadable: <why>`` and its member count."""
    keep = list(keep)
    in_fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType([in_fields[c] for c in keep] + [
        T.StructField("status", T.StringType()), T.StructField("members", T.LongType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in [*keep, content_col]}
            out: dict[str, list] = {f.name: [] for f in out_schema.fields}
            for i, blob in enumerate(cols[content_col]):
                state, zf = _open(blob)
                count = None
                if zf is not None:
                    try:
                        count = sum(1 for _ in _members(zf))
                    except UNREADABLE as exc:
                        state = f"unreadable: {exc}"
                for c in keep:
                    out[c].append(cols[c][i])
                out["status"].append(state)
                out["members"].append(count)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.select(*keep, content_col).mapInArrow(check, out_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.BinaryType):
        return pa.binary()
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported column type {dtype}")
