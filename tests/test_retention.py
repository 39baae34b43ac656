"""Archiving of runs and stored run statistics, on made-up runs and on the test tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dayloom.plans import retention
from test_run_rules import at, attempt, store

CUTOFF = dt.datetime(2026, 3, 16)
__all__ = ["store"]


def beat(job, minute):
    return {"job_id": job, "job_type": "LocalTaskJob", "hostname": "h", "ts": at(1, 0, minute), "recorded_ts": at(1, 0, minute)}


def log(day, tries=1, task="t"):
    return {"path": f"p/{task}/2026-03-{day:02}T00:00:00+00:00/{tries}.log", "mtime": at(day), "content": "text"}


@pytest.fixture
def history(store):
    rows = [attempt(1, "old", at(1), "failed", job=1), attempt(2, "old", at(1), tries=2, job=2),
            attempt(3, "shares a job", at(2), job=3), attempt(4, "new", at(20), job=3),
            attempt(5, "open", at(3), "up_for_retry", job=5), attempt(6, "quiet", at(4), "skipped"),
            attempt(7, "at the cutoff", at(16), job=7)]
    store("task_runs", rows + rows[:2])
    store("heartbeats", [beat(1, 0), beat(1, 0), beat(1, 1), beat(2, 2), beat(3, 3), beat(5, 5), beat(9, 9), beat(None, 9)])
    return store("task_logs", [log(1), log(1, 2), log(2), log(3), log(5), {"path": "p/t/notes.txt", "mtime": at(1), "content": None}])


def contents(spark, place):
    versions = retention.committed_versions(spark, place)
    return {table: tuple(sorted(map(repr, retention.stored_rows(spark, place, table, v, archived).collect()))
                         for v, archived in ((versions, True), (versions[-1:], False)))
            for table in retention.ARCHIVED_TABLES}


def test_closed_runs_move_with_what_belongs_to_them(spark, history, tmp_path):
    place = str(tmp_path / "store")
    got = {tuple(r)[1:] for r in retention.run_history_archive(spark, history, CUTOFF, place).collect()}
    assert got == {("old", 2, 3, 2), ("shares a job", 1, 0, 1), ("quiet", 1, 0, 0)}
    first = contents(spark, place)
    assert {table: tuple(map(len, rows)) for table, rows in first.items()} == {
        "task_runs": (4, 3), "heartbeats": (3, 4), "task_logs": (3, 3)}
    assert {tuple(r)[1:] for r in retention.run_history_archive(spark, history, CUTOFF, place).collect()} == got
    assert contents(spark, place) == first and len(retention.committed_versions(spark, place)) == 1
    # A later cutoff also frees the heartbeats of a job that an archived and a live attempt shared.
    later = {tuple(r)[1:] for r in retention.run_history_archive(spark, history, dt.datetime(2026, 3, 25), place).collect()}
    assert later == {("old", 2, 3, 2), ("shares a job", 1, 1, 1), ("quiet", 1, 0, 0), ("new", 1, 1, 0), ("at the cutoff", 1, 0, 0)}
    assert {table: sum(map(len, rows)) for table, rows in contents(spark, place).items()} == {
        "task_runs": 7, "heartbeats": 7, "task_logs": 6}


@pytest.mark.parametrize("stop", ["heartbeats", "commits"])
def test_a_stop_between_writes_changes_nothing(spark, history, tmp_path, monkeypatch, stop):
    place = str(tmp_path / "store")
    retention.archive_runs(spark, history, place, dt.datetime(2026, 3, 2))
    before = contents(spark, place)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(retention, "commit_version" if stop == "commits" else "_marked", stopped)
        with pytest.raises(KeyboardInterrupt):
            retention.archive_runs(spark, history, place, CUTOFF)
    assert contents(spark, place) == before
    retention.archive_runs(spark, history, place, CUTOFF)
    assert {table: tuple(map(len, rows)) for table, rows in contents(spark, place).items()} == {
        "task_runs": (4, 3), "heartbeats": (3, 4), "task_logs": (3, 3)}


def test_ranges_are_answered_from_daily_summaries(spark, sf, duck, tmp_path):
    path = str(tmp_path / "days")
    retention.store_run_summaries(spark, sf, path)
    retention.store_run_summaries(spark, sf, path, dt.date(2026, 3, 10), dt.date(2026, 3, 12))  # a reload changes nothing
    exact = duck.execute("""
        SELECT pipeline_id, count(*), count(*) FILTER (state = 'success'), count(*) FILTER (state = 'failed'),
               list(epoch_us(end_ts) / 1e6 - epoch_us(start_ts) / 1e6) FILTER (state = 'success' AND end_ts >= start_ts)
        FROM (SELECT DISTINCT * FROM task_runs) WHERE logical_date >= '2026-03-08' AND logical_date < '2026-03-22'
        GROUP BY pipeline_id""").fetchall()
    got = {r.pipeline_id: r for r in retention.range_statistics(spark, path, dt.date(2026, 3, 8), dt.date(2026, 3, 22)).collect()}
    assert len(got) == len(exact) > 0
    for pipeline, total, succeeded, failed, durations in exact:
        row, durations = got[pipeline], sorted(round(d, 5) for d in durations or [])
        assert (row.attempts, row.succeeded, row.failed, row.n) == (total, succeeded, failed, len(durations))
        for share, value in ((0.5, row.p50_s), (0.95, row.p95_s)):
            if not durations:
                assert value is None
                continue
            low, high = (sum(d < value - 1e-4 for d in durations) + 1, sum(d <= value + 1e-4 for d in durations))
            wanted, slack = math.ceil(share * len(durations)), max(1, 0.02 * len(durations))
            assert low <= high and low - slack <= wanted <= high + slack


def test_sketches_of_many_days_keep_their_error(spark):
    rows = spark.range(300_000).select(
        F.lit("p").alias("pipeline_id"), F.timestamp_seconds(F.col("id") % 60 * 86400).alias("logical_date"),
        F.lit("success").alias("state"), F.timestamp_seconds(F.lit(0)).alias("start_ts"),
        F.timestamp_seconds(F.col("id") * 7919 % 300_000).alias("end_ts"))
    merged = retention.daily_run_summaries(rows).agg(F.kll_merge_agg_double("durations", retention.SKETCH_SIZE).alias("s"))
    for share in (0.05, 0.5, 0.95):
        value = merged.select(F.kll_sketch_get_quantile_double("s", F.lit(share))).first()[0]
        assert abs(value / 300_000 - share) < 0.01
