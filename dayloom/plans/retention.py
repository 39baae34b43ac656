"""Move old pipeline runs out of the live tables into an archive, and stored daily run statistics.

The archive store holds ``task_runs``, ``heartbeats`` and ``task_logs``. Each
archiving writes a new version of all three, every row marked as archived or
live, and then one commit record that names the version. Readers take the live
rows of the last committed version and the archived rows of all of them, so the
three tables change together: a stop before the commit leaves files that nobody
reads, and the next attempt starts from the same rows. One archiving may run at
a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.logs import attempt_key
from dayloom.functions.timez import seconds_between
from dayloom.plans.runs import INSTANCE, attempts
from dayloom.session import shared_work_dir
from dayloom.sources.sinks import interval_result_sink
from dayloom.sources.tables import SCHEMAS, read_table
from dayloom.sources.versions import commit_version, committed_versions

ARCHIVED_TABLES = ("task_runs", "heartbeats", "task_logs")
OPEN_STATES = ("running", "queued", "scheduled", "up_for_retry")
RUN = ["pipeline_id", "run_id"]
ATTEMPT_KEY = ["pipeline_id", "task_id", "logical_date", "try_number"]


# ---------------------------------------------------------------- archive

def stored_rows(spark: SparkSession, store: str, table: str, versions: list[str], archived: bool) -> DataFrame:
    """Rows of some versions that are archived, or live."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("version", T.StringType()),
                                                   T.StructField("archived", T.BooleanType())])
    if not versions:
        return spark.createDataFrame([], SCHEMAS[table])
    rows = spark.read.schema(schema).parquet(f"{store}/{table}")
    return rows.where(F.col("version").isin(versions) & (F.col("archived") == archived)).drop("version", "archived")


def closed_runs(task_runs: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Runs whose attempts all lie before the cutoff and whose tasks have all come to an end."""
    latest = F.max_by("state", F.struct("try_number", "attempt_id"))
    instances = task_runs.groupBy(*INSTANCE).agg(latest.alias("state"), F.max("logical_date").alias("last"))
    return (instances.groupBy(*RUN).agg(F.max("last").alias("last"), F.bool_or(F.col("state").isin(*OPEN_STATES)).alias("open"))
            .where(~F.col("open") & (F.col("last") < F.lit(cutoff))).select(*RUN))


def _marked(rows: DataFrame, owners: DataFrame, key: list[str]) -> DataFrame:
    """Rows with ``archived``: whether they have owners, all of which are archived."""
    whole = owners.groupBy(*key).agg(F.bool_and("archived").alias("archived"))
    return rows.join(whole, key, "left").withColumn("archived", F.coalesce("archived", F.lit(False)))


def archive_runs(spark: SparkSession, tables_dir: str, store: str, cutoff: dt.datetime) -> None:
    """Archive all runs closed before ``cutoff`` with their heartbeats and log files.

    The first archiving takes the live rows from ``tables_dir``, repeated ones
    once; later ones take them from the store. A heartbeat or log file moves
    when every attempt that it belongs to has. With nothing to archive, nothing
    is written.
    """
    versions = committed_versions(spark, store)
    live = {table: stored_rows(spark, store, table, versions[-1:], archived=False) if versions
            else read_table(spark, tables_dir, table).distinct() for table in ARCHIVED_TABLES}
    closed = closed_runs(live["task_runs"], cutoff)
    if versions and closed.isEmpty():
        return
    version = uuid.uuid4().hex
    runs = live["task_runs"].join(closed.withColumn("archived", F.lit(True)), RUN, "left").withColumn(
        "archived", F.coalesce("archived", F.lit(False)))
    before = stored_rows(spark, store, "task_runs", versions, archived=True).withColumn("archived", F.lit(True))
    owners = runs.unionByName(before)
    logs = live["task_logs"].withColumns(attempt_key(F.col("path")))
    marked = {
        "task_runs": runs,
        "heartbeats": _marked(live["heartbeats"], owners.where("job_id is not null"), ["job_id"]),
        "task_logs": _marked(logs, owners, ATTEMPT_KEY).drop(*ATTEMPT_KEY),
    }
    for table, rows in marked.items():
        path = f"{store}/{table}/version={version}"
        rows.write.partitionBy("archived").parquet(path)
        expected, written = live[table].count(), spark.read.parquet(path).count()
        if expected != written:
            raise RuntimeError(f"{table}: {written} rows written of {expected}; nothing was archived")
    commit_version(spark, store, len(versions), version)


def archived_run_extents(spark: SparkSession, store: str) -> DataFrame:
    """Each archived run with its numbers of attempts, heartbeats and log files."""
    versions = committed_versions(spark, store)
    runs, beats, logs = (stored_rows(spark, store, table, versions, archived=True) for table in ARCHIVED_TABLES)
    per_job = beats.groupBy("job_id").agg(F.count("*").alias("beats"))
    per_attempt = logs.select(*[c.alias(name) for name, c in attempt_key(F.col("path")).items()]).groupBy(
        *ATTEMPT_KEY).agg(F.count("*").alias("logs"))
    of_run = lambda keys, counts, name: (runs.select(*RUN, *[k for k in keys if k not in RUN]).distinct().join(counts, keys)
                                         .groupBy(*RUN).agg(F.sum(name).alias(name)))
    return (runs.groupBy(*RUN).agg(F.count_distinct("attempt_id").alias("attempts"))
            .join(of_run(["job_id"], per_job, "beats"), RUN, "left")
            .join(of_run(ATTEMPT_KEY, per_attempt, "logs"), RUN, "left")
            .select(*RUN, "attempts", F.coalesce("beats", F.lit(0)).alias("heartbeats"),
                    F.coalesce("logs", F.lit(0)).alias("log_files")))


def run_history_archive(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 3, 16),
                        store: str | None = None) -> DataFrame:
    """Archive the runs closed before ``cutoff`` and return what the archive holds of each run."""
    store = store or shared_work_dir(spark, "run_history_archive")
    archive_runs(spark, tables_dir, store, cutoff)
    return archived_run_extents(spark, store)


# ---------------------------------------------------------------- daily summaries

SKETCH_SIZE = 800  # keeps ranks within about 0.6 % of the exact ones, however many days are merged
SUMMARY_SCHEMA = "pipeline_id string, attempts long, succeeded long, failed long, n long, durations binary, day date"


def daily_run_summaries(task_runs: DataFrame) -> DataFrame:
    """One small row per pipeline and UTC day: attempt counts and a sketch of successful durations."""
    duration = seconds_between(F.col("end_ts"), F.col("start_ts"))
    measured = F.when((F.col("state") == "success") & (duration >= 0), duration)
    return task_runs.withColumn("measured", measured).groupBy("pipeline_id", F.to_date("logical_date").alias("day")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("state") == "success").alias("succeeded"),
        F.count_if(F.col("state") == "failed").alias("failed"), F.count("measured").alias("n"),
        F.kll_sketch_agg_double("measured", SKETCH_SIZE).alias("durations"))


def store_run_summaries(spark: SparkSession, tables_dir: str, path: str,
                        first: dt.date | None = None, end: dt.date | None = None) -> None:
    """Summarise the days of ``[first, end)``, or all, and replace exactly the stored days that have rows."""
    rows = attempts(spark, tables_dir, "pipeline_id", "logical_date", "state", "start_ts", "end_ts")
    day = F.to_date("logical_date")
    rows = rows.where(F.lit(True) if first is None else day >= F.lit(first)).where(F.lit(True) if end is None else day < F.lit(end))
    interval_result_sink(daily_run_summaries(rows).repartition("day"), path, ["day"])


def range_statistics(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Counts and duration percentiles of ``[start, end)`` per pipeline, from stored summaries alone."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path).where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    merged = days.groupBy("pipeline_id").agg(
        *[F.sum(c).alias(c) for c in ("attempts", "succeeded", "failed", "n")],
        F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations"))

    def percentile(share: float) -> Column:
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("durations", F.lit(share)))

    return merged.select("pipeline_id", "attempts", "succeeded", "failed", "n",
                         percentile(0.5).alias("p50_s"), percentile(0.95).alias("p95_s"))


def run_stats_for_range(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 3, 8),
                        end: dt.date = dt.date(2026, 3, 22), path: str | None = None) -> DataFrame:
    """Store a summary of every day, then answer one range from the summaries."""
    path = path or f"{shared_work_dir(spark, 'run_summaries')}/days"
    store_run_summaries(spark, tables_dir, path)
    return range_statistics(spark, path, start, end)
