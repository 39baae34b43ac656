"""Run-history jobs on small made-up tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dayloom.plans import heartbeats, runs
from dayloom.sources.tables import SCHEMAS

AS_OF = dt.datetime(2026, 3, 31, 6)


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


def attempt(number: int, run: str, logical: dt.datetime, state: str = "success", *, task: str = "t", tries: int = 1,
            start: dt.datetime | None = None, end: dt.datetime | None = None, job: int | None = None) -> dict:
    return {"attempt_id": number, "pipeline_id": "p", "task_id": task, "run_id": run, "logical_date": logical,
            "try_number": tries, "state": state, "start_ts": start, "end_ts": end, "job_id": job}


@pytest.fixture
def store(spark, tmp_path):
    """Writes rows, given as dictionaries, as a table; columns that are left out are null."""
    def write(name: str, rows: list[dict]) -> str:
        schema = SCHEMAS[name]
        data = [tuple(row.get(column) for column in schema.fieldNames()) for row in rows]
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_deadline_is_missed_only_by_a_later_or_no_success(spark, store):
    late = attempt(2, "late", at(2), end=at(2, 1, 0, 1))
    store("task_runs", [
        attempt(1, "on time", at(1), end=at(1, 1)), late, late,
        attempt(3, "failed", at(3), "failed", end=at(3, 0, 5)),
        attempt(4, "not due", at(31, 5, 30), "running"),
        attempt(5, "due now", at(31, 5), "running"),
        attempt(6, "no deadline", at(3), "failed", task="free")])
    task = {"pipeline_id": "p", "task_id": "t", "sla_seconds": 3600}
    folder = store("pipeline_tasks", [task, task, {"pipeline_id": "p", "task_id": "free"}])
    got = sorted((r.run_id, r.deadline, r.first_success_end) for r in runs.sla_misses(spark, folder, AS_OF).collect())
    assert got == [("due now", at(31, 6), None), ("failed", at(3, 1), None), ("late", at(2, 1), at(2, 1, 0, 1))]


def test_running_attempt_is_lost_after_more_than_the_timeout(spark, store):
    store("task_runs", [attempt(n, f"r{n}", at(31), "running", job=n) for n in (1, 2, 3)]
          + [attempt(4, "r4", at(31), "success", job=4)])
    beat = lambda job, ts: {"job_id": job, "job_type": "LocalTaskJob", "hostname": "h", "ts": ts, "recorded_ts": ts}
    folder = store("heartbeats", [beat(1, at(31, 5, 55)), beat(2, at(31, 5, 54, 59)), beat(2, at(31, 6, 0, 1))])
    got = {r.attempt_id: (r.last_beat, r.silent_s) for r in heartbeats.zombie_attempts(spark, folder, AS_OF).collect()}
    assert got == {2: (at(31, 5, 54, 59), 301.0), 3: (None, None)}


def test_success_rate_uses_latest_tries_and_a_week_of_days(spark, store):
    folder = store("task_runs", [
        attempt(1, "a", at(1), "up_for_retry"), attempt(2, "a", at(1), tries=2),
        attempt(3, "a", at(1), "failed", task="u"),
        attempt(4, "b", at(7)), attempt(5, "c", at(8)), attempt(6, "c", at(8), "skipped", task="u")])
    got = sorted((r.day.day, r.done, r.rate, r.avg_7d) for r in runs.success_rate_trend(spark, folder).collect())
    assert got == [(1, 2, 0.5, 0.5), (7, 1, 1.0, 0.75), (8, 1, 1.0, 1.0)]


def test_newest_attempts_and_runs_are_ranked(spark, store):
    again = attempt(3, "b", at(2), tries=2)
    folder = store("task_runs", [attempt(1, "a", at(1)), attempt(2, "b", at(2), "up_for_retry"), again, again,
                                 attempt(4, "b", at(2), "failed", task="u")])
    kept = runs.keep_last_attempts(spark, folder, 2).where("task_id = 't'")
    assert sorted((r["rank"], r.attempt_id) for r in kept.collect()) == [(1, 3), (2, 2)]
    recent = runs.recent_dag_runs(spark, folder, 1).collect()
    assert [(r.run_id, r["rank"], r.tasks, r.succeeded, r.failed) for r in recent] == [("b", 1, 2, 1, 1)]


def test_task_statistics_leave_impossible_durations_out(spark, store):
    folder = store("task_runs", [
        attempt(1, "a", at(1), start=at(1, 1), end=at(1, 1, 1)),
        attempt(2, "b", at(2), "failed", start=at(2, 1), end=at(2, 0, 59)),
        attempt(3, "c", at(3), "up_for_retry", start=at(3, 1), end=at(3, 1, 2)),
        attempt(4, "c", at(3), "running", tries=2, start=at(3, 2))])
    (row,) = runs.task_run_stats(spark, folder).collect()
    assert (row.attempts, row.succeeded, row.failed, row.retried) == (4, 1, 1, 1)
    assert (row.total_duration_s, row.max_duration_s, row.max_landing_s) == (180.0, 120.0, 3660.0)
