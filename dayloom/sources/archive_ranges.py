"""Members of zip archives in real folders, read by byte range.

A zip archive lists its members at its end. That list alone is read first; the
members are then dealt out by ranges of about ``RANGE_BYTES``, so many tasks
share a large archive and none holds more than one member. The rows equal those
of :func:`dayloom.sources.archives.archive_expand`.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.session import shared_work_dir
from dayloom.sources.archives import UNREADABLE
from dayloom.sources.folders import folder_objects, opened

RANGE_BYTES = 64 << 20
TASKS_A_CORE = 4
LOCAL_HEADER = "<4s22xHH"  # signature, length of the name and of the extra field
PLACES = "path string, member string, at bigint, packed bigint, size bigint, crc bigint, method int, flags int"
ENCRYPTED, UTF8_NAME = 0x1, 0x800  # flags of a member


def archive_members(spark: SparkSession, root: str, archives: DataFrame) -> DataFrame:
    """Where each member of the ``archives`` (``path`` below ``root``) lies; unreadable archives have none.

    Of two members with one name the later wins, and folders are left out.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(root)
        schema = pa.schema([("path", pa.string()), ("member", pa.string()), *[(n, pa.int64()) for n in ("at", "packed", "size", "crc")],
                            ("method", pa.int32()), ("flags", pa.int32())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                try:
                    with system.open_input_file(f"{base}/{path}") as source, zipfile.ZipFile(source) as archive:
                        last = {m.filename: m for m in archive.infolist() if not m.filename.endswith("/")}
                except UNREADABLE:
                    continue
                yield pa.RecordBatch.from_pylist([
                    {"path": path, "member": name, "at": m.header_offset, "packed": m.compress_size, "size": m.file_size,
                     "crc": m.CRC, "method": m.compress_type, "flags": m.flag_bits} for name, m in last.items()], schema)

    tasks = TASKS_A_CORE * spark.sparkContext.defaultParallelism
    return archives.select("path").repartition(tasks).mapInArrow(listed, PLACES)


def unpacked(source: pa.NativeFile, place: dict) -> bytes:
    """Content of one member, read from its own bytes alone."""
    source.seek(place["at"])
    signature, name, extra = struct.unpack(LOCAL_HEADER, source.read(struct.calcsize(LOCAL_HEADER)))
    name = source.read(name).decode("utf-8" if place["flags"] & UTF8_NAME else "cp437")
    if (signature != b"PK\x03\x04" or name != place["member"] or place["flags"] & ENCRYPTED
            or place["method"] not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)):
        raise zipfile.BadZipFile("not the listed member, or packed in another way")
    source.read(extra)
    data = source.read(place["packed"])
    if place["method"] == zipfile.ZIP_DEFLATED:
        data = zlib.decompress(data, -zlib.MAX_WBITS)
    if len(data) != place["size"] or zlib.crc32(data) != place["crc"]:
        raise zipfile.BadZipFile("wrong checksum")
    return data


def expand_archives(spark: SparkSession, root: str, pattern: str = "%.zip") -> DataFrame:
    """``path, member, size, content`` of every member of the readable archives under ``root``.

    An archive with a damaged, encrypted or otherwise packed member gives no rows.
    """
    places = archive_members(spark, root, folder_objects(spark, root).where(F.col("path").like(pattern)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(root)
        for batch in batches:
            for place in batch.to_pylist():
                try:
                    with system.open_input_file(f"{base}/{place['path']}") as source:
                        content = unpacked(source, place)
                except (*UNREADABLE, struct.error):
                    content = None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place["path"]]), pa.array([place["member"]]), pa.array([place["size"]], pa.int64()),
                     pa.array([content], pa.binary())], ["path", "member", "size", "content"])

    tasks = TASKS_A_CORE * spark.sparkContext.defaultParallelism
    dealt = places.repartition(tasks, "path", F.floor(F.col("at") / RANGE_BYTES))
    out = shared_work_dir(spark, "archive_members")
    schema = "path string, member string, size bigint, content binary"
    dealt.mapInArrow(read, schema).write.parquet(out)
    members = spark.read.schema(schema).parquet(out)
    return members.join(members.where("content is null").select("path").distinct(), "path", "left_anti")
