"""Archives: exact round trip at any range size, and standard tools can read them."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from dayloom.llm import warc


@pytest.fixture(scope="module")
def page_rows() -> list[tuple]:
    draw = random.Random(6)
    noise = lambda n: "".join(chr(draw.randrange(1, 0x2FF)) for _ in range(n))
    copy = "<p>copy</p>" * 20
    return [(5, "http://a/\r\nX: y", copy), (3, None, copy), (9, "http://b/é", copy), (None, "u", copy),
            (10, "u", None), (11, "u", ""), (12, "u", "x" * 99), (13, "u", "x" * 99), (14, "u", "é" * 50),
            (15, "u", "é" * 50), (16, "big", noise(3_000_000)), (3, None, copy),
            *[(100 + i, "u", noise(draw.randrange(3000))) for i in range(60)]]


@pytest.fixture(scope="module")
def files(spark, page_rows, tmp_path_factory):
    frame = spark.createDataFrame(page_rows, "page_id long, url string, html string")
    folder = str(tmp_path_factory.mktemp("warc"))
    return folder, warc.write_archives(frame.withColumn("payload", warc.F.lit(1)).repartition(3), folder)


@pytest.mark.parametrize("size", [700, 100_000, warc.RANGE_BYTES])
def test_every_record_is_read_once(spark, files, page_rows, size):
    records = warc.read_archives(files[1], size)
    got = warc.page_records(records).collect()
    expected = []
    for page_id, _, html in page_rows:
        body = (html or "").encode()
        same = [p for p, _, h in page_rows if h == html and p is not None]
        refers = min(same) if len(body) >= 100 and page_id != min(same) else None
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(),
                         "response" if refers is None else "revisit", refers))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    payloads = {bytes(r.payload) for r in records.collect() if r.payload is not None}
    assert payloads == {(html or "").encode() for _, _, html in page_rows}


def test_archives_are_ordinary_gzip_files(spark, files):
    listed = warc.archives(spark, files[0]).collect()
    texts = [gzip.open(r.path.removeprefix("file:")).read() for r in listed]
    assert sum(t.count(b"WARC/1.1\r\nWARC-Type: ") for t in texts) == 72
    assert {r.length for r in listed} == {r.length for r in files[1].collect()}


def test_a_damaged_payload_has_another_digest():
    page = {"page_id": 1, "url": "u", "payload": b"payload", "payload_digest": hashlib.sha256(b"payload").hexdigest(), "refers_to": None}
    record = gzip.decompress(warc.compressed_record(page, "2026-01-01T00:00:00Z"))
    digest = lambda data: dict(zip(("id", "type", "uri", "digest"), warc.parsed_record(data)))["digest"]
    assert digest(record) == page["payload_digest"] != digest(record.replace(b"payload\r\n", b"pAyload\r\n"))


def test_ranges_are_read_by_many_tasks(spark, files):
    assert warc.read_archives(files[1], 100_000).rdd.getNumPartitions() > 4


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(frame, str(tmp_path / "none"))).count() == 0
