"""Write web pages as compressed WARC archives and read any part of an archive.

Each record is a gzip member of its own, so reading can start anywhere: a task
takes a range of bytes, looks for the first gzip header in it that opens a WARC
record, and reads all records that start inside its range, also when the last
one ends beyond it. Together the tasks read every record exactly once.

Paths may be in any store that ``pyarrow.fs`` opens from a URI.
"""

from __future__ import annotations

import hashlib
import io
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.corpus import pages, written
from dayloom.session import shared_work_dir

MIN_REVISIT_BYTES = 100     # smaller payloads are stored again rather than referred to
RANGE_TASKS = 4  # tasks for each core that read ranges
RANGE_BYTES = 32 << 20      # of an archive, read by one task
READ_BYTES = 128 << 10
BATCH_BYTES = 1 << 20         # of records handed on at once
MAGIC = b"\x1f\x8b\x08"
GZIP = 31                   # zlib window setting for a gzip member
PAGE_URN = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, "
           "payload_bytes long, refers_to string, payload binary")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a path or URI."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def compressed_record(page: dict, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit holds the headers without the payload."""
    body, revisit = page["payload"], page["refers_to"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode()
    block = http if revisit else http + body
    name = lambda number: f"<{PAGE_URN}{'' if number is None else number}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(page["url"] or "", safe=";/?:@&=+$,#%~!*'()[]"),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": name(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def parsed_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from an uncompressed record."""
    stream = io.BytesIO(data)

    def headers() -> dict[str, str]:
        stream.readline()
        found = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            found[key.lower()] = value.strip()
        return found

    warc = headers()
    begin = stream.tell()
    http = headers() if warc.get("content-type", "").startswith("application/http") else {}
    payload = data[stream.tell():begin + int(warc["content-length"])]
    revisit = warc.get("warc-type") == "revisit"
    size = int(http.get("content-length", 0)) if revisit else len(payload)
    bare = lambda key: warc[key].strip("<>") if key in warc else None
    # What was stored is hashed anew, so damage shows; a revisit has only the digest it was given.
    digest = (warc.get("warc-payload-digest", "").rpartition(":")[2] or None) if revisit else hashlib.sha256(payload).hexdigest()
    return (bare("warc-record-id"), warc.get("warc-type"), warc.get("warc-target-uri"), digest, size,
            bare("warc-refers-to"), None if revisit else payload)


def members(source: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """Uncompressed WARC records whose gzip member starts in [begin, end)."""
    source.seek(begin)
    held, place = b"", begin  # bytes read but not used, and where they start
    while place < end:
        at = held.find(MAGIC)
        if at < 0:
            keep = held[-2:]  # a header may be split between two reads
            more = source.read(READ_BYTES)
            if not more:
                return
            place, held = place + len(held) - len(keep), keep + more
            continue
        place, held = place + at, held[at:]
        if place >= end:
            return
        unpack, parts, used = zlib.decompressobj(GZIP), [], held
        try:
            parts.append(unpack.decompress(used))
            while not unpack.eof and _may_be_record(parts):
                more = source.read(READ_BYTES)
                if not more:
                    break
                used += more
                parts.append(unpack.decompress(more))
        except zlib.error:
            parts = []
        if unpack.eof and b"".join(parts).startswith(b"WARC/"):
            yield b"".join(parts)
            place, held = place + len(used) - len(unpack.unused_data), unpack.unused_data
        else:
            place, held = place + 1, used[1:]


def _may_be_record(parts: list[bytes]) -> bool:
    """Whether the bytes unpacked so far are, or can still become, the start of a record."""
    start = b"".join(parts[:5])[:5]
    return start == b"WARC/"[:len(start)]


def write_archives(frame: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``page_id, url, html`` as archives in ``folder``; return their paths and sizes.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with
    the smallest id is stored and the others refer to it. A null page is empty.
    Each task writes one file under a temporary name and then gives it its own.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = frame.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        html.cast("binary").alias("payload"), F.sha2(html.cast("binary"), 256).alias("payload_digest"))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    first = (rows.where(large).groupBy("payload_digest")
             .agg(F.min("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1"))
    repeated = written(first.select("payload_digest", "stored"), "repeated-payloads")
    joined = rows.join(repeated, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))).drop("stored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = opened(folder)
        store.create_dir(inner, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        partial, size = f"{inner}/.{name}.{uuid.uuid4().hex}", 0
        with store.open_output_stream(partial, compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    record = compressed_record(batch.slice(row, 1).to_pylist()[0], date)
                    out.write(record)
                    size += len(record)
        store.move(partial, f"{inner}/{name}")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": pa.array([size], pa.int64())})

    return written(joined.mapInArrow(run, "path string, length long"), "archive-list")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and sizes of the archives in a folder; their content is not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("path", "length"))


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """Records of the archives listed in ``files`` (``path, length``), read in byte ranges."""
    ranges = files.select("path", "length", F.explode(F.expr(
        f"sequence(0L, greatest(length - 1, 0L), {range_bytes}L)")).alias("begin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                            ("target_uri", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
        table = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for part in batch.to_pylist():
                store, inner = opened(part["path"])
                rows, held = [], 0
                with store.open_input_file(inner) as source:
                    for data in members(source, part["begin"], part["begin"] + range_bytes):
                        record = parsed_record(data)
                        rows.append(record if with_payload else (*record[:-1], None))
                        held += len(data) if with_payload else 500
                        if held > BATCH_BYTES:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    # A range is a tiny row with much work behind it, so ranges are dealt to a fixed number of tasks.
    return ranges.repartition(RANGE_TASKS * files.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, RECORDS)


def page_records(records: DataFrame) -> DataFrame:
    """Records of written pages with their page ids."""
    number = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE_URN) + 1}) AS long)")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", number("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what they say of each page."""
    folder = shared_work_dir(spark, "warc")
    files = write_archives(pages(spark, tables_dir), folder)
    return page_records(read_archives(files, with_payload=False))
