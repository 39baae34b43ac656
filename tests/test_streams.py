"""Order streams against their batch definitions, computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math

from dayloom.streaming import orders as SO
from test_orderdoc import python_decode


def _rows(duck):
    return duck.execute("SELECT doc_id, source, logical_date, received_ts, payload FROM order_docs").fetchall()


def test_daily_stream_equals_first_delivery_totals(spark, sf, duck, tmp_path):
    rows = _rows(duck)
    first = {}
    for doc_id, _, day, received, payload in rows:
        key = (received, payload is None, payload or "")
        if doc_id not in first or key < first[doc_id][0]:
            first[doc_id] = (key, day, payload)
    top = max(r[3] for r in rows).replace(tzinfo=None)
    expected = {}
    for _, day, payload in first.values():
        valid, _, total = python_decode(payload)
        close = dt.datetime.combine(day + dt.timedelta(days=2), dt.time())
        if valid and close <= top - dt.timedelta(days=1):
            t, n = expected.get(day, (0.0, 0))
            expected[day] = (t + total, n + 1)
    got = {r.logical_date: (r.total_order_value, r.documents)
           for r in SO.stream_daily_order_totals(spark, sf, str(tmp_path / "daily")).collect()}
    assert set(got) == set(expected)
    for day, (t, n) in expected.items():
        assert got[day][1] == n
        assert (math.isnan(t) and math.isnan(got[day][0])) or math.isclose(got[day][0], t, rel_tol=1e-9)


def test_ingest_keeps_each_valid_row_once(spark, sf, duck, tmp_path):
    rows = set(duck.execute("SELECT DISTINCT * FROM order_docs").fetchall())
    valid = [r for r in rows if python_decode(r[-1])[0]]
    got = SO.stream_order_doc_ingest(spark, sf, str(tmp_path / "ingest"))
    assert got.count() == len(valid)
    assert got.dropDuplicates().count() == len(valid)
