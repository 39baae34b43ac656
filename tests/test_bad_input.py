"""Made-up damaged, late and impossible input: jobs report it and keep everything else."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from dayloom.operators.concurrency import clean_spans
from dayloom.plans import orders
from dayloom.sources.archives import archive_expand, archive_status
from dayloom.sources.tables import SCHEMAS
from dayloom.streaming import orders as SO


def test_damaged_archive_is_reported(spark):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.py", "print('made up')\n" * 50)
    good, bad = data.getvalue(), bytearray(data.getvalue())
    bad[34:44] = b"\xff" * 10
    frame = spark.createDataFrame([(1, good), (2, bytes(bad))], "bundle_id long, content binary")
    status = {r.bundle_id: r.status for r in archive_status(frame, "content", ["bundle_id"]).collect()}
    assert status[1] == "ok" and status[2].startswith("unreadable")
    assert [r.bundle_id for r in archive_expand(frame, "content", ["bundle_id"]).collect()] == [1]


def test_open_span_after_the_end_is_ignored(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    spans = spark.createDataFrame([(at(1), None), (at(9), None), (at(3), at(2))], "s timestamp, e timestamp")
    assert [r.s.hour for r in clean_spans(spans, "s", "e", "2026-03-01 05:00:00").collect()] == [1]


def test_empty_backfill_range_has_no_days(spark, sf):
    day = dt.date(2026, 3, 10)
    docs = orders.order_docs(spark, sf)
    assert orders.interval_totals(spark, docs, day, day).count() == 0
    assert orders.interval_totals(spark, docs, day, day + dt.timedelta(days=1)).count() == 1


def test_user_functions_chain(spark):
    assert orders.order_profile('{"1": 50.0, "2": 50.0, "3": -5.0}') == {
        "largest_order": "1", "refund_share": 0.05}
    assert [orders.refund_level(x) for x in (None, 0.0, 0.05, 0.5)] == [None, "none", "usual", "high"]


def delivery(doc_id: int, day: int, hour: int, payload: str = '{"1": 1.0}') -> tuple:
    return (doc_id, "s", dt.date(2026, 3, day), dt.datetime(2026, 3, day, hour), None, None, payload)


def land(spark, folder: str, rows: list[tuple], order: int) -> None:
    """One more file of a table stored as a folder; the source reads files in order of their times."""
    spark.createDataFrame(rows, SCHEMAS["order_docs"]).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if os.path.getmtime(path) > 1_000_000_000:
            os.utime(path, (order, order))


def test_late_and_repeated_deliveries_over_restarts(spark, tmp_path):
    table = str(tmp_path / "order_docs.parquet")
    batches = [[delivery(1, 20, 1), delivery(2, 20, 2), delivery(2, 20, 2)],
               [delivery(3, 2, 1), delivery(1, 20, 1), delivery(4, 2, 2, "bad")],
               [delivery(3, 2, 1), delivery(5, 1, 1)]]
    for number, rows in enumerate(batches):
        land(spark, table, rows, 1000 + number)
        got = SO.stream_order_doc_ingest(spark, str(tmp_path), str(tmp_path / "ingest"))
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 3, 5]
    assert got.columns == ["doc_id", "source", "logical_date", "received_ts", "payload", "entries"]
    assert spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).count() == 1


def test_redelivery_after_its_day_closed_counts_once(spark, tmp_path):
    table = str(tmp_path / "order_docs.parquet")
    batches = [[delivery(1, 1, 1), delivery(2, 9, 1)], [delivery(1, 9, 2), delivery(3, 9, 3)],
               [delivery(4, 20, 1)]]
    for number, rows in enumerate(batches):
        land(spark, table, rows, 1000 + number)
        got = SO.stream_daily_order_totals(spark, str(tmp_path), str(tmp_path / "daily"))
    assert {(r.logical_date.day, r.documents) for r in got.collect()} == {(1, 1), (9, 2)}
