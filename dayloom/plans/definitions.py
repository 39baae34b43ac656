"""Pipeline-definition jobs: validation, depths, downstream weights, critical paths, orphans.

Declared tasks are the distinct ``(pipeline_id, task_id)`` of ``pipeline_tasks``;
an edge runs from each name in ``upstream`` to the task, and names not declared
in the same pipeline are ignored. Pipelines whose edges form a cycle are
reported by :func:`dag_definition_check` and give no rows elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.timez import seconds_between
from dayloom.operators.graph import (_cut, longest_weighted_paths, reachable_pairs,
                                     topological_levels)
from dayloom.operators.latest import latest_per_key
from dayloom.sources.tables import read_table

G = ["pipeline_id"]


def declared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tasks, edges, raw rows): tasks ``pipeline_id, node, weight``; edges ``pipeline_id, src, dst``."""
    rows = read_table(spark, tables_dir, "pipeline_tasks")
    tasks = (rows.groupBy("pipeline_id", F.col("task_id").alias("node"))
             .agg(F.max("priority_weight").cast("bigint").alias("weight")))
    named = (rows.select("pipeline_id", F.col("task_id").alias("dst"),
                         F.explode("upstream").alias("src")).distinct())
    edges = named.join(tasks.select("pipeline_id", F.col("node").alias("src")),
                       ["pipeline_id", "src"], "left_semi")
    return tasks, edges, rows


def acyclic_levels(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """Depth of every task of the pipelines whose graph has no cycle."""
    levels = topological_levels(tasks.select("pipeline_id", "node"), edges, G)
    cyclic = (tasks.join(levels, ["pipeline_id", "node"], "left_anti")
              .select("pipeline_id").distinct())
    return levels.join(cyclic, "pipeline_id", "left_anti")


def task_depth_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's depth (longest upstream chain) and how many tasks share that depth."""
    tasks, edges, _ = declared(spark, tables_dir)
    levels = acyclic_levels(tasks, edges)
    width = levels.groupBy("pipeline_id", "depth").agg(F.count("*").alias("width_at_depth"))
    return (levels.join(width, ["pipeline_id", "depth"])
            .select("pipeline_id", F.col("node").alias("task_id"),
                    F.col("depth").cast("int").alias("depth"), "width_at_depth"))


def downstream_priority_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective priority: own weight plus that of every distinct downstream task."""
    tasks, edges, _ = declared(spark, tables_dir)
    ok = acyclic_levels(tasks, edges).select("pipeline_id").distinct()
    dag_edges = edges.join(ok, "pipeline_id", "left_semi")
    pairs = reachable_pairs(dag_edges, G)
    below = (pairs.join(tasks.withColumnRenamed("node", "dst"), ["pipeline_id", "dst"])
             .groupBy("pipeline_id", F.col("src").alias("node"))
             .agg(F.count("*").alias("descendants"), F.sum("weight").alias("down")))
    return (tasks.join(ok, "pipeline_id", "left_semi")
            .join(below, ["pipeline_id", "node"], "left")
            .select("pipeline_id", F.col("node").alias("task_id"),
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                    (F.col("weight") + F.coalesce("down", F.lit(0))).cast("bigint")
                    .alias("effective_weight")))


def dag_definition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the declared pipelines: unknown upstream names, cycles, conflicting rows."""
    tasks, edges, rows = declared(spark, tables_dir)
    unknown = (rows.select("pipeline_id", "task_id", F.explode("upstream").alias("detail"))
               .join(tasks.select("pipeline_id", F.col("node").alias("detail")),
                     ["pipeline_id", "detail"], "left_anti")
               .distinct().select("pipeline_id", "task_id", F.lit("unknown_upstream")
                                  .alias("problem"), "detail"))
    levels = topological_levels(tasks.select("pipeline_id", "node"), edges, G)
    cyclic = tasks.join(levels, ["pipeline_id", "node"], "left_anti").select("pipeline_id").distinct()
    cyc_edges = edges.join(cyclic, "pipeline_id", "left_semi")
    on_cycle = (reachable_pairs(cyc_edges, G).filter(F.col("src") == F.col("dst"))
                .select("pipeline_id", F.col("src").alias("task_id"), F.lit("cycle").alias("problem"),
                        F.lit(None).cast("string").alias("detail")))
    conflict = (rows.distinct().groupBy("pipeline_id", "task_id").count()
                .filter(F.col("count") > 1)
                .select("pipeline_id", "task_id", F.lit("conflict").alias("problem"),
                        F.lit(None).cast("string").alias("detail")))
    return unknown.unionByName(on_cycle).unionByName(conflict)


def critical_path_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fully successful run, the longest chain of dependent task durations."""
    tasks, edges, _ = declared(spark, tables_dir)
    levels = _cut(acyclic_levels(tasks, edges), 0)
    runs = (read_table(spark, tables_dir, "task_runs")
            .select("attempt_id", "pipeline_id", "task_id", "run_id", "try_number", "state",
                    "start_ts", "end_ts").distinct())
    latest = latest_per_key(runs, ["pipeline_id", "task_id", "run_id"],
                            [F.col("try_number").desc(), F.col("attempt_id").desc()])
    flags = (latest.join(levels.select("pipeline_id", F.col("node").alias("task_id"),
                                       F.lit(True).alias("_declared")),
                         ["pipeline_id", "task_id"], "left")
             .groupBy("pipeline_id", "run_id")
             .agg(F.count("*").alias("tasks"),
                  F.min(F.col("state").isin("success", "skipped").cast("int")).alias("_good"),
                  F.min(F.coalesce(F.col("_declared").cast("int"), F.lit(0))).alias("_decl"))
             .filter((F.col("_good") == 1) & (F.col("_decl") == 1))
             .select("pipeline_id", "run_id", "tasks"))
    dur = F.greatest(F.coalesce(seconds_between(F.col("end_ts"), F.col("start_ts")), F.lit(0.0)),
                     F.lit(0.0))
    weights = (latest.join(flags.select("pipeline_id", "run_id"), ["pipeline_id", "run_id"],
                           "left_semi")
               .select("pipeline_id", "run_id", F.col("task_id").alias("node"), dur.alias("w")))
    best = longest_weighted_paths(weights, edges, levels, G, ["run_id"])
    return (best.groupBy("pipeline_id", "run_id").agg(F.max("best").alias("critical_path_s"))
            .join(flags, ["pipeline_id", "run_id"])
            .select("pipeline_id", "run_id", "critical_path_s", "tasks"))


def orphan_task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts recorded for (pipeline, task) pairs that no pipeline declares."""
    runs = (read_table(spark, tables_dir, "task_runs")
            .select("attempt_id", "pipeline_id", "task_id", "logical_date").distinct())
    decl = read_table(spark, tables_dir, "pipeline_tasks").select("pipeline_id", "task_id").distinct()
    return (runs.join(decl, ["pipeline_id", "task_id"], "left_anti")
            .groupBy("pipeline_id", "task_id")
            .agg(F.count("*").alias("attempts"),
                 F.min("logical_date").alias("first_logical_date"),
                 F.max("logical_date").alias("last_logical_date")))
