"""One row per task attempt with what heartbeats, logs and definitions say of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.logs import HEADER_PATTERN, attempt_key, log_records
from dayloom.functions.timez import seconds_between
from dayloom.operators.sequences import with_previous
from dayloom.plans.runs import attempts
from dayloom.session import shared_work_dir
from dayloom.sources.tables import read_table
from dayloom.sources.versions import replace_table

ATTEMPT_KEY = ["pipeline_id", "task_id", "logical_date", "try_number"]


def beat_facts(heartbeats: DataFrame) -> DataFrame:
    """Per job: distinct heartbeats and the longest time between two of them."""
    beats = heartbeats.where("job_id is not null").select("job_id", "ts").distinct()
    silence = seconds_between(F.col("ts"), F.col("prev_ts"))
    return with_previous(beats, ["job_id"], "ts").groupBy("job_id").agg(
        F.count("*").alias("beats"), F.max(silence).alias("longest_silence_s"))


def log_facts(task_logs: DataFrame) -> DataFrame:
    """Per attempt key: log records and those of level ERROR, counted within each file's row."""
    is_error = lambda r: F.regexp_extract(r["header"], HEADER_PATTERN, 4) == "ERROR"
    files = task_logs.select(*[c.alias(name) for name, c in attempt_key(F.col("path")).items()],
                             log_records(F.col("content")).alias("records"))
    return files.select(*ATTEMPT_KEY, F.size("records").alias("records"), F.size(F.filter("records", is_error)).alias("errors")).groupBy(
        *ATTEMPT_KEY).agg(F.sum("records").alias("log_records"), F.sum("errors").alias("log_errors"))


def attempt_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempt once, whatever the other tables lack or repeat."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "run_id", "logical_date", "try_number", "state",
                    "queued_ts", "start_ts", "end_ts", "job_id")
    owners = read_table(spark, tables_dir, "pipeline_tasks").groupBy("pipeline_id", "task_id").agg(F.max("owner").alias("owner"))
    duration = seconds_between(F.col("end_ts"), F.col("start_ts"))
    return (runs.join(owners, ["pipeline_id", "task_id"], "left")
            .join(beat_facts(read_table(spark, tables_dir, "heartbeats")), "job_id", "left")
            .join(log_facts(read_table(spark, tables_dir, "task_logs")), ATTEMPT_KEY, "left")
            .select("attempt_id", "pipeline_id", "task_id", "run_id", "logical_date", "try_number", "state", "owner",
                    seconds_between(F.col("start_ts"), F.col("queued_ts")).alias("queue_wait_s"),
                    F.when(duration >= 0, duration).alias("duration_s"),
                    F.coalesce("beats", F.lit(0)).alias("beats"), "longest_silence_s", "log_records", "log_errors"))


def attempt_history_facts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the facts of all attempts as the new content of their table, and return it."""
    return replace_table(attempt_facts(spark, tables_dir), store or shared_work_dir(spark, "attempt_history_facts"))
