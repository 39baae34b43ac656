"""Task-log jobs: records, level counts, failure exceptions and message templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.logs import attempt_key, parse_log_files
from dayloom.operators.sequences import with_session_start
from dayloom.sources.tables import read_table


def log_records_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_log_files(read_table(spark, tables_dir, "task_logs"))


def task_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log record, with pipeline, task, run time and try taken from the path."""
    return log_records_of(spark, tables_dir)


def task_log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, errors and warnings per task and UTC day of the record time."""
    lvl = F.col("level")
    return (log_records_of(spark, tables_dir).filter(F.col("ts").isNotNull())
            .groupBy("pipeline_id", "task_id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("records"), F.count_if(lvl == "ERROR").alias("errors"),
                 F.count_if(lvl == "WARNING").alias("warnings")))


def exceptions_of(records: DataFrame) -> DataFrame:
    """Multi-line ERROR records with the type and message of the exception on their last line."""
    found = (records.filter((F.col("level") == "ERROR") & F.col("message").contains("\n"))
             .withColumn("_last", F.substring_index(F.col("message"), "\n", -1))
             .withColumn("_sep", F.instr(F.col("_last"), ": ")))
    has_sep = F.col("_sep") > 0
    return found.select(
        "path", "seq", "ts", "pipeline_id", "task_id", "try_number", "run_ts",
        F.when(has_sep, F.substring_index(F.col("_last"), ": ", 1)).otherwise(F.col("_last"))
        .alias("exception_type"),
        F.when(has_sep, F.expr("substr(_last, _sep + 2)")).alias("exception_message"))


def task_log_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For multi-line ERROR records, the exception on their last line, linked to its attempt."""
    attempts = (read_table(spark, tables_dir, "task_runs")
                .groupBy("pipeline_id", "task_id", "try_number", F.col("logical_date").alias("run_ts"))
                .agg(F.max("attempt_id").alias("attempt_id")))
    return (exceptions_of(log_records_of(spark, tables_dir))
            .join(attempts, ["pipeline_id", "task_id", "try_number", "run_ts"], "left")
            .select("path", "seq", "attempt_id", "exception_type", "exception_message"))


def failure_incidents(spark: SparkSession, tables_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Exceptions of one type merged over all pipelines into incidents.

    A new incident begins when an exception comes more than ``gap_seconds``
    after the one before. One outage that breaks many tasks thus shows as one
    row with its extent. Exceptions without a time are left out.
    """
    found = exceptions_of(log_records_of(spark, tables_dir)).where("ts is not null").select(
        "exception_type", "ts", "path", "pipeline_id", "task_id")
    moment = ["exception_type", "ts"]
    started = with_session_start(found.select(*moment).distinct(), ["exception_type"], "ts", gap_seconds)
    found = found.join(started.withColumnRenamed("session_start", "started"), moment)
    incident = ["exception_type", "started"]
    key = ["pipeline_id", "task_id", "logical_date", "try_number"]
    attempts = read_table(spark, tables_dir, "task_runs").where("hostname is not null").select(*key, "hostname").distinct()
    hosts = (found.select(*incident, "path").distinct()
             .select(*incident, *[c.alias(name) for name, c in attempt_key(F.col("path")).items()])
             .join(attempts, key).groupBy(*incident).agg(F.count_distinct("hostname").alias("hosts")))
    extent = found.groupBy(*incident).agg(
        F.max("ts").alias("ended"), F.count("*").alias("failures"), F.count_distinct("pipeline_id").alias("pipelines"),
        F.count_distinct(F.struct("pipeline_id", "task_id")).alias("tasks"))
    return extent.join(hosts, incident, "left").select(
        *incident, "ended", "failures", "pipelines", "tasks", F.coalesce("hosts", F.lit(0)).alias("hosts"))


def task_log_coverage(files: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Attempts whose log is lost, and log files that belong to no attempt.

    ``files`` has the ``path`` of each file below the log folder. An attempt
    that started and wasn't skipped should have one.
    """
    key = ["pipeline_id", "task_id", "logical_date", "try_number"]
    attempts = task_runs.select("attempt_id", *key, (F.col("start_ts").isNotNull() & (F.col("state") != "skipped"))
                                .alias("expected")).distinct()
    named = files.select("path", *[c.alias(name) for name, c in attempt_key(F.col("path")).items()])
    missing = attempts.where("expected").join(named, key, "left_anti").select(
        F.lit("missing_log").alias("problem"), "attempt_id", F.lit(None).cast("string").alias("path"))
    orphans = named.join(attempts, key, "left_anti").select(
        F.lit("orphan_log").alias("problem"), F.lit(None).cast("bigint").alias("attempt_id"), "path")
    return missing.unionByName(orphans)


def log_error_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning and error messages grouped by their first line with digit runs masked."""
    first_line = F.substring_index(F.col("message"), "\n", 1)
    return (log_records_of(spark, tables_dir)
            .filter(F.col("level").isin("WARNING", "ERROR"))
            .select("level", "pipeline_id",
                    F.regexp_replace(first_line, "[0-9]+", "#").alias("template"))
            .groupBy("level", "template")
            .agg(F.count("*").alias("records"), F.count_distinct("pipeline_id").alias("pipelines")))
