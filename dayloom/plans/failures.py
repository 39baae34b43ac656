"""Failed runs: which failures blocked which tasks, and what must run again in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.graph import nearest_sources, reachable_from, topological_levels
from dayloom.operators.latest import latest_per_key
from dayloom.plans.definitions import downstream_priority_weight
from dayloom.plans.runs import INSTANCE, attempt_rows
from dayloom.sources.tables import read_table

RUN = ["pipeline_id", "run_id"]
BLOCKED = "upstream_failed"


def instance_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and attempt_id of each task instance's latest attempt."""
    rows = attempt_rows(spark, tables_dir, *INSTANCE, "try_number", "state")
    return latest_per_key(rows, INSTANCE, [F.col("try_number").desc(), F.col("attempt_id").desc()]).drop("try_number")


def declared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pipeline_id, src, dst`` for each name in a task's ``upstream``, once."""
    return read_table(spark, tables_dir, "pipeline_tasks").select(
        "pipeline_id", F.explode("upstream").alias("src"), F.col("task_id").alias("dst")).distinct()


def upstream_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed tasks behind every task instance that an upstream failure blocked.

    A cause reaches a blocked instance through blocked ones of the same run.
    Only edges into blocked instances are followed, so the search grows with
    the failures and not with the history. ``distance`` is the least number of
    edges from the cause; an instance without a known cause has nulls.
    """
    states = instance_states(spark, tables_dir)
    blocked = states.where(F.col("state") == BLOCKED).select(*RUN, "task_id")
    failed = states.where(F.col("state") == "failed")
    into_blocked = (blocked.withColumnRenamed("task_id", "dst")
                    .join(declared_edges(spark, tables_dir), ["pipeline_id", "dst"])
                    .select(*RUN, "src", "dst"))
    found = nearest_sources(failed.select(*RUN, F.col("task_id").alias("node")), into_blocked, RUN)
    causes = found.join(failed.select(*RUN, F.col("task_id").alias("source"), "attempt_id"), [*RUN, "source"])
    return (blocked.join(causes.withColumnRenamed("node", "task_id"), [*RUN, "task_id"], "left")
            .select(*RUN, "task_id", F.col("source").alias("cause_task_id"),
                    F.col("attempt_id").alias("cause_attempt_id"), "distance"))


def failed_run_rerun_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task instance to run again after its run failed, in waves that respect dependencies.

    These are the failed and blocked instances and all that depend on them,
    whatever their state. A wave can start when the one before it is done; a run
    whose instances depend on each other in a circle has no waves.
    """
    states = instance_states(spark, tables_dir)
    broken = states.where(F.col("state").isin("failed", BLOCKED)).select(*RUN, F.col("task_id").alias("node"))
    hurt = states.join(broken.select(*RUN).distinct(), RUN, "left_semi").select(*RUN, "task_id", "state")
    edges = (hurt.select(*RUN, F.col("task_id").alias("dst")).join(declared_edges(spark, tables_dir), ["pipeline_id", "dst"])
             .join(hurt.select(*RUN, F.col("task_id").alias("src")), [*RUN, "src"], "left_semi")
             .select(*RUN, "src", "dst"))
    planned = reachable_from(broken, edges, RUN)
    inner = edges.join(planned.withColumnRenamed("node", "src"), [*RUN, "src"], "left_semi")
    levels = topological_levels(planned, inner, RUN)
    circular = planned.join(levels, [*RUN, "node"], "left_anti").select(*RUN).distinct().withColumn("circular", F.lit(True))
    priority = downstream_priority_weight(spark, tables_dir).select(
        "pipeline_id", "task_id", F.col("effective_weight").alias("priority"))
    return (planned.join(levels, [*RUN, "node"], "left").join(circular, RUN, "left")
            .withColumnRenamed("node", "task_id")
            .join(hurt, [*RUN, "task_id"]).join(priority, ["pipeline_id", "task_id"], "left")
            .select(*RUN, "task_id", "state",
                    F.when(F.col("circular").isNull(), F.col("depth") + 1).cast("int").alias("wave"),
                    F.col("priority").cast("bigint").alias("priority")))
