"""Facts of attempts, incidents and exceptions on made-up logs and heartbeats."""

from __future__ import annotations

from dayloom.plans import facts, logs
from dayloom.sources.versions import committed_versions
from test_run_rules import at, attempt, store

__all__ = ["store"]


def record(hour, minute, second=0, level="ERROR", text="failed\nTraceback\nValueError: bad"):
    return f"[2026-03-01 {hour:02}:{minute:02}:{second:02},000] {{f.py:1}} {level} - {text}\n"


def log(task, content, tries=1, pipeline="p"):
    return {"path": f"{pipeline}/{task}/2026-03-01T00:00:00+00:00/{tries}.log", "mtime": at(1), "content": content}


def test_incidents_join_exceptions_of_all_pipelines(spark, store):
    first = attempt(1, "r", at(1), task="a") | {"hostname": "h1"}
    store("task_runs", [first, first, attempt(2, "manual", at(1), task="a") | {"hostname": "h2"}, attempt(3, "r", at(1), task="b")])
    folder = store("task_logs", [
        log("a", record(1, 0) + record(1, 5) + record(1, 10, 1)), log("b", record(1, 4) + "more\nKeyError: x\n"),
        log("c", record(1, 5), pipeline="q"), log("d", record(1, 6, text="one line") + record(1, 6, level="WARNING")),
        log("e", record(9, 0, text="x\nKeyError"))])
    got = sorted(tuple(r) for r in logs.failure_incidents(spark, folder).collect())
    assert got == [
        ("KeyError", at(1, 1, 4), at(1, 1, 4), 1, 1, 1, 0), ("KeyError", at(1, 9), at(1, 9), 1, 1, 1, 0),
        ("ValueError", at(1, 1), at(1, 1, 5), 3, 2, 2, 2), ("ValueError", at(1, 1, 10, 1), at(1, 1, 10, 1), 1, 1, 1, 2)]
    found = {(r.path.split("/")[1], r.seq): (r.attempt_id, r.exception_type, r.exception_message)
             for r in logs.task_log_exceptions(spark, folder).collect()}
    assert found == {("a", 1): (2, "ValueError", "bad"), ("a", 2): (2, "ValueError", "bad"), ("a", 3): (2, "ValueError", "bad"),
                     ("b", 1): (3, "KeyError", "x"), ("c", 1): (None, "ValueError", "bad"), ("e", 1): (None, "KeyError", None)}


def test_each_attempt_once_with_its_facts(spark, store, tmp_path):
    full = attempt(1, "r", at(1), start=at(1, 0, 1), end=at(1, 0, 3), job=7) | {"queued_ts": at(1)}
    store("task_runs", [full, full, attempt(2, "r", at(1), tries=2, start=at(2), end=at(1), job=8), attempt(3, "x", at(5), "queued")])
    task = {"pipeline_id": "p", "task_id": "t", "owner": "team"}
    store("pipeline_tasks", [task, task])
    beat = lambda job, minute: {"job_id": job, "job_type": "j", "hostname": "h", "ts": at(1, 0, minute), "recorded_ts": at(1)}
    store("heartbeats", [beat(7, 1), beat(7, 1), beat(7, 2), beat(7, 7), beat(8, 1), beat(None, 1)])
    folder = store("task_logs", [log("t", "start\n" + record(1, 0) + record(1, 1, level="INFO")), log("t", "", 2)])
    place = str(tmp_path / "facts")
    for run in (1, 2):  # a rerun replaces the table
        got = sorted(tuple(r)[0:1] + tuple(r)[7:] for r in facts.attempt_history_facts(spark, folder, place).collect())
        assert got == [(1, "team", 60.0, 120.0, 3, 300.0, 3, 1), (2, "team", None, None, 1, None, 0, 0), (3, "team", None, None, 0, None, None, None)]
        assert len(committed_versions(spark, place)) == run
