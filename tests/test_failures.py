"""Causes of blocked tasks and rerun plans on small made-up runs."""

from __future__ import annotations

from dayloom.plans import failures
from test_run_rules import at, attempt, store


def tasks(*edges, pipeline="p"):
    """Declared tasks from strings such as ``a b > c``: c has the upstream tasks a and b."""
    for edge in edges:
        upstream, task = edge.split(">")
        yield {"pipeline_id": pipeline, "task_id": task.strip(), "upstream": upstream.split(), "priority_weight": 1,
               "operator": "o", "pool": "default", "retries": 0}


def run_of(first: int, run: str, **states):
    return [attempt(first + i, run, at(1), state, task=task) for i, (task, state) in enumerate(states.items())]


def test_causes_are_found_through_blocked_tasks_only(spark, store):
    declared = list(tasks(" > a", " > b", "a > c", "b c > d", "d > e", "c > ok", "ok > f", "x y > y", "y > x", "gone > lone"))
    store("pipeline_tasks", declared + declared[:2])
    up = "upstream_failed"
    rows = run_of(10, "r1", a="failed", b="failed", c=up, d=up, e=up, ok="success", f=up, x=up, y=up, lone=up, undeclared=up)
    rows += run_of(30, "r2", a="failed", b="success", c=up)
    rows += [attempt(40, "r2", at(1), "failed", task="a", tries=2), rows[0]]
    rows += [attempt(50, "r3", at(1), "failed", task="a"), attempt(51, "r3", at(1), "success", task="a", tries=2),
             attempt(52, "r3", at(1), up, task="c")]
    got = {tuple(r)[1:] for r in failures.upstream_failure_causes(spark, store("task_runs", rows)).collect()}
    none = (None, None, None)
    assert got == {
        ("r1", "c", "a", 10, 1), ("r1", "d", "b", 11, 1), ("r1", "d", "a", 10, 2), ("r1", "e", "b", 11, 2), ("r1", "e", "a", 10, 3),
        ("r1", "f", *none), ("r1", "x", *none), ("r1", "y", *none), ("r1", "lone", *none), ("r1", "undeclared", *none),
        ("r2", "c", "a", 40, 1), ("r3", "c", *none)}


def test_a_cause_in_a_circle_has_its_least_distance(spark, store):
    store("pipeline_tasks", list(tasks(" > a", "a z > x", "x > y", "y > z")))
    rows = run_of(1, "r", a="failed", x="upstream_failed", y="upstream_failed", z="upstream_failed")
    got = {(r.task_id, r.cause_task_id, r.distance) for r in failures.upstream_failure_causes(spark, store("task_runs", rows)).collect()}
    assert got == {("x", "a", 1), ("y", "a", 2), ("z", "a", 3)}


def test_rerun_plan_has_waves(spark, store):
    store("pipeline_tasks", list(tasks(" > a", "a > b", "a > c", "b c > d", " > free", "unknown > e"))
          + list(tasks("v > u", "u > v", pipeline="q")))
    rows = run_of(1, "bad", a="success", b="failed", c="success", d="success", free="success", e="upstream_failed")
    rows += run_of(20, "good", a="success", b="success", c="success", d="success")
    rows += [r | {"pipeline_id": "q"} for r in run_of(30, "loop", u="failed", v="success", other="failed")]
    got = {tuple(r)[1:] for r in failures.failed_run_rerun_plan(spark, store("task_runs", rows)).collect()}
    assert got == {("bad", "b", "failed", 1, 2), ("bad", "d", "success", 2, 1), ("bad", "e", "upstream_failed", 1, 1),
                   ("loop", "u", "failed", None, None), ("loop", "v", "success", None, None), ("loop", "other", "failed", None, None)}
