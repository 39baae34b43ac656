"""Restated order totals against a replay of the daily job, and deliveries that used to be lost or to stop jobs."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from dayloom.plans import orders
from dayloom.sources.archives import archive_expand, archive_status
from dayloom.sources.tables import SCHEMAS
from dayloom.streaming import orders as streams
from test_orderdoc import python_decode
from test_run_rules import store

__all__ = ["store"]
DAY = dt.timedelta(days=1)


def value_of(payload) -> float:
    valid, _, total = python_decode(payload)
    return total if valid and abs(total) < float("inf") else 0.0


def counting(rows, until=None) -> dict:
    """Day and value of each document by its latest delivery until a time."""
    latest = {}
    for r in rows:
        if until is None or r["received_ts"] <= until:
            rank = (r["received_ts"], r["payload"] is not None, r["payload"] or "")
            latest[r["doc_id"]] = max(latest.get(r["doc_id"], ()), (rank, r["logical_date"], value_of(r["payload"])))
    return {doc: own[1:] for doc, own in latest.items()}


def test_equals_a_replay_of_the_daily_job(spark, store):
    draw = random.Random(8)
    payloads = ['{"1": 5}', '{"1": 7.5, "2": -1}', '{"1": NaN}', '{"1": 1e400}', "broken", None, "{}", '{"1": true}']
    rows = [{"doc_id": draw.randint(1, 40), "source": "s", "logical_date": dt.date(2026, 3, draw.randint(1, 6)),
             "received_ts": dt.datetime(2026, 3, draw.randint(1, 8), draw.choice([0, 0, 13]), 0, 0, draw.choice([0, 0, 1])),
             "payload": draw.choice(payloads)} for _ in range(160)]
    # Two deliveries of a document at one instant name one day, so that only their payloads can decide.
    seen = {}
    for r in rows:
        r["logical_date"] = seen.setdefault((r["doc_id"], r["received_ts"]), r["logical_date"])
    got = {r.logical_date: tuple(r)[1:] for r in orders.order_total_restatements(spark, store("order_docs", rows + rows[:9])).collect()}
    now = counting(rows)
    for day in {r["logical_date"] for r in rows}:
        end = dt.datetime.combine(day + DAY, dt.time())
        arrived = {r["doc_id"] for r in rows if r["received_ts"] <= end}
        late = [v for doc, (d, v) in now.items() if d == day and doc not in arrived]
        assert got.pop(day) == pytest.approx((sum(v for d, v in counting(rows, end).values() if d == day),
                                              sum(v for d, v in now.values() if d == day), len(late), sum(late)))
    assert got == {}


def order_doc(payload, micros=0, doc_id=1):
    return {"doc_id": doc_id, "source": "s", "logical_date": dt.date(2026, 3, 1), "payload": payload,
            "received_ts": dt.datetime(2026, 3, 1, 5, 0, 0, micros), "created_local": dt.datetime(2026, 3, 1, 5, 0, 0, micros)}


def test_deliveries_a_microsecond_apart_are_both_stored(spark, tmp_path):
    """Each file is a batch of its own; the second also repeats a row of the first."""
    schema = SCHEMAS["order_docs"]
    landing = tmp_path / "order_docs"
    for rows in ([order_doc("{}")], [order_doc("{}"), order_doc("{}", 1)]):
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.mode(
            "append").parquet(str(landing))
        streams.ingest_order_docs(spark.readStream.schema(schema).parquet(str(landing)), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    stored = spark.read.schema(streams.RAW_SCHEMA).parquet(str(tmp_path / "out" / "raw"))
    assert sorted(r.received_ts.microsecond for r in stored.collect()) == [0, 1]


def test_deeply_nested_payloads_go_to_quarantine(spark, store, tmp_path):
    rows = [order_doc('{"1":' + "[" * 100_000 + "]" * 100_000 + "}"), order_doc("[" * 100_000, doc_id=2), order_doc('{"1": 2}', doc_id=3)]
    got = {r.doc_id: r.reason for r in orders.order_doc_quarantine(spark, store("order_docs", rows), str(tmp_path / "q")).collect()}
    assert got == {1: "bad_value", 2: "not_object"}


def test_archives_with_any_changed_byte_are_reported(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a/b.py", "x = 1\n" * 20)
        archive.writestr("c.txt", "text")
    whole = packed.getvalue()
    changed = [whole[:i] + bytes([whole[i] ^ 0xFF]) + whole[i + 1:] for i in range(len(whole))]
    rows = spark.createDataFrame(list(enumerate([whole, *changed])), "id long, content binary").repartition(4)
    states = {r.id: r.status for r in archive_status(rows, "content", ["id"]).collect()}
    assert len(states) == len(changed) + 1 and states[0] == "ok" and sum(s != "ok" for s in states.values()) > len(whole) // 3
    members = archive_expand(rows, "content", ["id"]).groupBy("id").agg(F.count("*").alias("n")).collect()
    assert {r.id for r in members} == {i for i, s in states.items() if s == "ok"}
