"""Run-history jobs against their reference SQL and a brute-force sweep."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of, sql_rows
from dayloom.operators.concurrency import clean_spans, daily_peak_concurrency, peak_concurrency
from dayloom.plans import runs as R


def test_latest_task_attempts(spark, sf, duck):
    assert rows_of(R.latest_task_attempts(spark, sf)) == sql_rows(duck, R.LATEST_TASK_ATTEMPTS_SQL)


def test_retry_rate(spark, sf, duck):
    got = rows_of(R.retry_rate_by_operator(spark, sf))
    assert got == sql_rows(duck, R.RETRY_RATE_BY_OPERATOR_SQL)


def test_top_failing(spark, sf, duck):
    assert rows_of(R.top_failing_tasks(spark, sf)) == sql_rows(duck, R.TOP_FAILING_TASKS_SQL)


def test_missing_daily_runs(spark, sf, duck):
    got = rows_of(R.missing_daily_runs(spark, sf))
    ref = sql_rows(duck, """
        WITH keys AS (SELECT DISTINCT pipeline_id, task_id FROM task_runs),
             days AS (SELECT CAST(d AS DATE) AS logical_date
                      FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
             cov AS (SELECT DISTINCT pipeline_id, task_id, CAST(logical_date AS DATE) AS logical_date
                     FROM task_runs WHERE state = 'success')
        SELECT k.pipeline_id, k.task_id, d.logical_date FROM keys k, days d
        WHERE NOT EXISTS (SELECT 1 FROM cov c WHERE c.pipeline_id = k.pipeline_id
                          AND c.task_id = k.task_id AND c.logical_date = d.logical_date)""")
    assert got == ref


def brute_peaks(spans, per_day=False):
    """Reference sweep over every instant where the count can change."""
    points = sorted({t for s, e in spans for t in (s, e)})
    if per_day:
        lo, hi = min(s for s, _ in spans).date(), max(e for _, e in spans).date()
        d = lo
        while d <= hi:
            points.append(dt.datetime.combine(d, dt.time()))
            d += dt.timedelta(days=1)
        points = sorted(set(points))
    out = {}
    for t in points:
        n = sum(1 for s, e in spans if s <= t < e)
        key = t.date() if per_day else None
        if n > out.get(key, (0, None))[0]:
            out[key] = (n, t)
    return out


def test_peaks_on_made_up_spans(spark):
    base = dt.datetime(2026, 3, 1, 22, 0)
    h = lambda x: base + dt.timedelta(hours=x)
    # Made-up spans: touching ends, a zero-length span, one crossing midnight twice,
    # an open span (no end) and one ending before it starts.
    rows = [("p", h(0), h(1)), ("p", h(1), h(2)), ("p", h(0.5), h(1.5)), ("p", h(3), h(3)),
            ("p", h(1.2), h(30)), ("p", h(27), None), ("p", h(5), h(4)), ("q", h(2), h(2.5))]
    df = spark.createDataFrame(rows, "g string, start_ts timestamp, end_ts timestamp")
    as_of = h(40)
    spans = clean_spans(df, "start_ts", "end_ts", as_of)
    got = {r.g: (r.peak, r.peak_at) for r in peak_concurrency(spans, ["g"], "start_ts", "end_ts").collect()}
    for g in ("p", "q"):
        ref = [(s, e or as_of) for gg, s, e in rows if gg == g and (e is None or e >= s)]
        assert got[g] == brute_peaks(ref)[None]
    ref = [(s, e or as_of) for _, s, e in rows if e is None or e >= s]
    days = {r.day: (r.peak, r.peak_at) for r in
            daily_peak_concurrency(spans, [], "start_ts", "end_ts", bucket_seconds=1800).collect()}
    assert days == brute_peaks(ref, per_day=True)


def test_history_store_is_idempotent(spark, sf):
    stored = R.run_history_partitioned_write(spark, sf)
    distinct = spark.read.parquet(f"{sf}/task_runs.parquet").select("attempt_id").distinct().count()
    assert stored.count() == distinct == stored.select("attempt_id").distinct().count()
