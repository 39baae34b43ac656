"""Heartbeat jobs: silences, sessions, zombies, host liveness and arrival lag.

Heartbeats are the largest table and one job (the scheduler) holds a large
share of it, so ordered work goes through ``dayloom.operators.sequences``,
which never sorts a whole job in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.timez import seconds_between
from dayloom.operators.sequences import gaps, with_session_start
from dayloom.sources.tables import read_table

EXTRACT_AS_OF = dt.datetime(2026, 3, 31, 6, 0, 0)
TASK_TIMEOUT_S = 300
SCHEDULER_TIMEOUT_S = 30


def beats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "heartbeats")


def distinct_beats(hb: DataFrame) -> DataFrame:
    """One row per (job_id, ts) with the smallest job_type and hostname seen for it."""
    return hb.groupBy("job_id", "ts").agg(F.min("job_type").alias("job_type"),
                                          F.min("hostname").alias("hostname"))


def heartbeat_gaps(spark: SparkSession, tables_dir: str,
                   threshold_s: float = TASK_TIMEOUT_S) -> DataFrame:
    """Silences longer than ``threshold_s`` between consecutive beats of a job."""
    hb = beats(spark, tables_dir).select("job_id", "ts").distinct()
    return gaps(hb, ["job_id"], "ts", threshold_s)


def scheduler_heartbeat_gaps(spark: SparkSession, tables_dir: str,
                             threshold_s: float = SCHEDULER_TIMEOUT_S) -> DataFrame:
    """Periods when the scheduler's heartbeat was silent longer than ``threshold_s``."""
    hb = (beats(spark, tables_dir).filter(F.col("job_type") == "SchedulerJob")
          .select("job_id", "ts").distinct())
    return gaps(hb, ["job_id"], "ts", threshold_s)


def sessions(hb: DataFrame, gap_s: float = TASK_TIMEOUT_S) -> DataFrame:
    """Live sessions per job: first and last beat, beat count, first beat's type and host."""
    marked = with_session_start(distinct_beats(hb), ["job_id"], "ts", gap_s)
    first = F.col("ts") == F.col("session_start")
    return (marked.groupBy("job_id", "session_start")
            .agg(F.max("ts").alias("last_beat"), F.count("*").alias("beats"),
                 F.max(F.when(first, F.col("job_type"))).alias("job_type"),
                 F.max(F.when(first, F.col("hostname"))).alias("hostname")))


def heartbeat_sessions(spark: SparkSession, tables_dir: str,
                       gap_s: float = TASK_TIMEOUT_S) -> DataFrame:
    """Each job's heartbeats grouped into sessions split by silences over ``gap_s``."""
    return sessions(beats(spark, tables_dir), gap_s).select(
        "job_id", "session_start", "last_beat", "beats", "job_type", "hostname")


def zombie_attempts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXTRACT_AS_OF,
                    timeout_s: float = TASK_TIMEOUT_S) -> DataFrame:
    """Running attempts whose job has been silent longer than ``timeout_s`` at ``as_of``."""
    running = (read_table(spark, tables_dir, "task_runs")
               .filter(F.col("state") == "running")
               .select("attempt_id", "pipeline_id", "task_id", "job_id").distinct())
    last = (beats(spark, tables_dir).filter(F.col("ts") <= F.lit(as_of))
            .groupBy("job_id").agg(F.max("ts").alias("last_beat")))
    silent = seconds_between(F.lit(as_of), F.col("last_beat"))
    return (running.join(last, "job_id", "left")
            .withColumn("silent_s", silent)
            .filter(F.col("last_beat").isNull() | (F.col("silent_s") > timeout_s))
            .select("attempt_id", "pipeline_id", "task_id", "job_id", "last_beat", "silent_s"))


def heartbeat_arrival_lag(spark: SparkSession, tables_dir: str, late_s: float = 60) -> DataFrame:
    """How late beats reach the store, per job type and hour (every row counts)."""
    lag = seconds_between(F.col("recorded_ts"), F.col("ts"))
    return (beats(spark, tables_dir)
            .groupBy("job_type", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("rows"), F.max(lag).alias("max_lag_s"),
                 F.count_if(lag > late_s).alias("late_rows")))


def host_last_seen(spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXTRACT_AS_OF,
                   timeout_s: float = TASK_TIMEOUT_S) -> DataFrame:
    """Last beat and distinct jobs per host up to ``as_of``, and whether it is silent."""
    return (beats(spark, tables_dir).filter(F.col("ts") <= F.lit(as_of))
            .groupBy("hostname")
            .agg(F.max("ts").alias("last_beat"), F.count_distinct("job_id").alias("jobs"))
            .withColumn("silent", seconds_between(F.lit(as_of), F.col("last_beat")) > timeout_s))


# Reference SQL (DuckDB dialect, tables as views): silences longer than 300 s.
HEARTBEAT_GAPS_SQL = """
SELECT job_id, ts AS gap_start, nx AS gap_end, (epoch_us(nx) - epoch_us(ts)) / 1e6 AS gap_s
FROM (SELECT job_id, ts, lead(ts) OVER (PARTITION BY job_id ORDER BY ts) AS nx
      FROM (SELECT DISTINCT job_id, ts FROM heartbeats) b) p
WHERE nx IS NOT NULL AND epoch_us(nx) - epoch_us(ts) > 300000000
"""
