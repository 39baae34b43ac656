"""Declared pipelines on small made-up graphs, with the expected rows worked out by hand."""

from __future__ import annotations

from dayloom.operators import graph
from dayloom.plans import definitions
from test_failures import tasks
from test_run_rules import at, attempt, store

__all__ = ["store"]


def declared_pipelines(store):
    good = [t | {"priority_weight": w} for t, w in zip(tasks(" > a", "a > b", "a > c", "b c > d", "gone > e"), (1, 2, 4, 8, 16))]
    loop = list(tasks("z > x", "x > y", "y > z", "z > after", " > before", pipeline="loop"))
    clash = loop[4] | {"priority_weight": 5}
    return store("pipeline_tasks", good + good[:2] + loop + [clash])


def test_problems_of_definitions(spark, store):
    got = {tuple(r) for r in definitions.dag_definition_check(spark, declared_pipelines(store)).collect()}
    assert got == {("p", "e", "unknown_upstream", "gone"), ("loop", "before", "conflict", None),
                   *[("loop", t, "cycle", None) for t in "xyz"]}


def test_depths_and_weights_of_sound_pipelines(spark, store):
    folder = declared_pipelines(store)
    depths = {r.task_id: (r.depth, r.width_at_depth) for r in definitions.task_depth_levels(spark, folder).collect()}
    assert depths == {"a": (0, 2), "e": (0, 2), "b": (1, 2), "c": (1, 2), "d": (2, 1)}
    weights = {r.task_id: (r.descendants, r.effective_weight) for r in definitions.downstream_priority_weight(spark, folder).collect()}
    assert weights == {"a": (3, 15), "b": (1, 10), "c": (1, 12), "d": (0, 8), "e": (0, 16)}


def test_longest_chain_of_durations(spark, store):
    declared_pipelines(store)
    run = lambda n, name, **minutes: [attempt(n + i, name, at(1), task=t, start=at(1), end=at(1, 0, m)) for i, (t, m) in enumerate(minutes.items())]
    rows = run(1, "whole", a=1, b=10, c=2, d=3, e=5) + run(10, "single", e=7)
    rows += run(20, "undeclared", a=1, other=1) + run(30, "failed", a=1) + [attempt(40, "failed", at(1), "failed", task="b")]
    rows += [attempt(50, "backwards", at(1), task="a", start=at(2), end=at(1)), rows[0]]
    got = {r.run_id: (r.critical_path_s, r.tasks) for r in definitions.critical_path_durations(spark, store("task_runs", rows)).collect()}
    assert got == {"whole": (14 * 60.0, 5), "single": (7 * 60.0, 1), "backwards": (0.0, 1)}


def test_long_chains_are_settled_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(graph, "_cut", None)  # nothing is stored between depths
    n = 60
    levels = spark.createDataFrame([("p", f"t{i}", i) for i in range(n)], "pipeline_id string, node string, depth int")
    edges = spark.createDataFrame([("p", f"t{i}", f"t{j}") for i in range(n) for j in (i + 1, i + 2) if j < n],
                                  "pipeline_id string, src string, dst string")
    weights = spark.createDataFrame([("p", run, f"t{i}", float(run)) for run in (1, 2) for i in range(n) if (run, i) != (2, 5)],
                                    "pipeline_id string, run_id int, node string, w double")
    best = graph.longest_weighted_paths(weights, edges, levels, ["pipeline_id"], ["run_id"])
    got = {(r.run_id, r.node): r.best for r in best.collect()}
    assert len(got) == 2 * n - 1 and got[1, "t59"] == 60.0 and got[2, "t4"] == 10.0 and got[2, "t59"] == 118.0
