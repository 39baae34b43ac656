"""Run-history jobs over ``task_runs``: retries, run states, gaps, deadlines, peaks.

A task instance is ``(pipeline_id, task_id, run_id)``; each of its tries is an
attempt. Exact repeated rows (same ``attempt_id``) are removed first with a
hash ``distinct`` on just the columns a job needs, which dedups map-side and
spreads evenly because ``attempt_id`` is unique. Group-wise results are then
plain partial/final aggregates; windows only ever run over one task
instance, one pipeline's runs, or per-day summary rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.timez import seconds_between
from dayloom.operators.concurrency import clean_spans, daily_peak_concurrency, peak_concurrency
from dayloom.operators.latest import keep_last_n, latest_per_key
from dayloom.session import shared_work_dir
from dayloom.sources.sinks import interval_result_sink
from dayloom.sources.tables import SCHEMAS, read_table

INSTANCE = ["pipeline_id", "task_id", "run_id"]
EXTRACT_AS_OF = dt.datetime(2026, 3, 31, 6, 0, 0)
FAILED_TRY = ("failed", "up_for_retry")


def attempt_rows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Rows of ``task_runs`` restricted to ``cols`` (all columns when empty), repeated rows included.

    Enough where copies of a row cannot change the result, such as the least,
    greatest or latest of a group; it saves the shuffle of ``attempts``.
    """
    runs = read_table(spark, tables_dir, "task_runs")
    return runs.select("attempt_id", *[c for c in cols if c != "attempt_id"]) if cols else runs


def attempts(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct attempts of ``task_runs`` restricted to ``cols`` (all columns when empty)."""
    return attempt_rows(spark, tables_dir, *cols).distinct()


def _latest_order() -> list[Column]:
    return [F.col("try_number").desc(), F.col("attempt_id").desc()]


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Each task instance's latest attempt (highest try, then greatest attempt_id),
    with ``attempts``, the instance's number of distinct attempts."""
    w_all = Window.partitionBy(*INSTANCE)
    w = w_all.orderBy(*_latest_order())
    return (runs.withColumn("attempts", F.count("*").over(w_all))
            .withColumn("_pick", F.row_number().over(w))
            .filter("_pick = 1").drop("_pick"))


def latest_task_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attempt the scheduler shows for each task instance."""
    cols = ["pipeline_id", "task_id", "run_id", "logical_date", "attempt_id", "try_number",
            "state", "start_ts", "end_ts"]
    return latest_attempts(attempts(spark, tables_dir, *cols)).select(*cols, "attempts")


def dag_run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pipeline run's overall state and span, from its instances' latest attempts."""
    runs = attempt_rows(spark, tables_dir, "pipeline_id", "task_id", "run_id", "logical_date",
                        "try_number", "state", "start_ts", "end_ts")
    w_all = Window.partitionBy(*INSTANCE)
    per_instance = (runs
                    .withColumn("_first_start", F.min("start_ts").over(w_all))
                    .withColumn("_last_end", F.max("end_ts").over(w_all))
                    .withColumn("_pick", F.row_number().over(w_all.orderBy(*_latest_order())))
                    .filter("_pick = 1"))
    st = F.col("state")
    failed = F.max(st.isin("failed", "upstream_failed").cast("int")) == 1
    running = F.max(st.isin("running", "queued", "scheduled", "up_for_retry").cast("int")) == 1
    state = F.when(failed, "failed").when(running, "running").otherwise("success")
    return (per_instance.groupBy("pipeline_id", "run_id")
            .agg(F.max("logical_date").alias("logical_date"), state.alias("state"),
                 F.count("*").alias("tasks"), F.min("_first_start").alias("start_ts"),
                 F.max("_last_end").alias("_end"))
            .withColumn("end_ts", F.when(F.col("state") != "running", F.col("_end")))
            .drop("_end"))


# ---------------------------------------------------------------- coverage

def _closed_days(start: dt.date, as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last UTC day ``d >= start`` with ``d + 1 day <= as_of``."""
    last = (as_of - dt.timedelta(days=1)).date()
    return start, last


def _covered_days(runs: DataFrame) -> DataFrame:
    return (runs.filter(F.col("state") == "success")
            .select("pipeline_id", "task_id", F.to_date("logical_date").alias("logical_date"))
            .distinct())


def missing_daily_runs(spark: SparkSession, tables_dir: str,
                       start: dt.date = dt.date(2026, 3, 1),
                       as_of: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    """Backfill plan with catch-up on: every closed day on which a task never succeeded.

    Each key's closed days are generated from a sequence (linear in the
    output, no cross join) and the covered days removed with an anti-join.
    """
    first, last = _closed_days(start, as_of)
    runs = read_table(spark, tables_dir, "task_runs").select(
        "pipeline_id", "task_id", "logical_date", "state")
    keys = runs.select("pipeline_id", "task_id").distinct()
    if last < first:
        return keys.select("pipeline_id", "task_id", F.lit(None).cast("date").alias("logical_date")).limit(0)
    wanted = keys.select("pipeline_id", "task_id", F.explode(
        F.sequence(F.lit(first), F.lit(last))).alias("logical_date"))
    return wanted.join(_covered_days(runs), ["pipeline_id", "task_id", "logical_date"], "left_anti")


def latest_missing_interval(spark: SparkSession, tables_dir: str,
                            start: dt.date = dt.date(2026, 3, 1),
                            as_of: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    """With catch-up off: per key, the latest closed day only, when it has no success."""
    first, last = _closed_days(start, as_of)
    runs = read_table(spark, tables_dir, "task_runs").select(
        "pipeline_id", "task_id", "logical_date", "state")
    keys = runs.select("pipeline_id", "task_id").distinct()
    wanted = keys.select("pipeline_id", "task_id", F.lit(last).alias("logical_date"))
    if last < first:
        wanted = wanted.limit(0)
    covered = _covered_days(runs.filter(
        (F.col("logical_date") >= F.lit(last).cast("timestamp"))
        & (F.col("logical_date") < F.lit(last + dt.timedelta(days=1)).cast("timestamp"))))
    return wanted.join(covered, ["pipeline_id", "task_id", "logical_date"], "left_anti")


def sla_misses(spark: SparkSession, tables_dir: str, as_of: dt.datetime = EXTRACT_AS_OF) -> DataFrame:
    """Task instances whose deadline passed with no success finishing by then."""
    runs = attempt_rows(spark, tables_dir, "pipeline_id", "task_id", "run_id", "logical_date",
                        "state", "end_ts")
    slas = (read_table(spark, tables_dir, "pipeline_tasks")
            .filter(F.col("sla_seconds").isNotNull())
            .select("pipeline_id", "task_id", "sla_seconds").distinct())
    per_instance = (runs.groupBy(*INSTANCE, "logical_date")
                    .agg(F.min(F.when(F.col("state") == "success", F.col("end_ts")))
                         .alias("first_success_end")))
    deadline = F.col("logical_date") + F.make_dt_interval(secs=F.col("sla_seconds"))
    return (per_instance.join(slas, ["pipeline_id", "task_id"])
            .withColumn("deadline", deadline)
            .filter((F.col("deadline") <= F.lit(as_of))
                    & (F.col("first_success_end").isNull()
                       | (F.col("first_success_end") > F.col("deadline"))))
            .select(*INSTANCE, "logical_date", "deadline", "first_success_end"))


# ---------------------------------------------------------------- statistics

def _duration() -> Column:
    ok = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
    return F.when(ok, seconds_between(F.col("end_ts"), F.col("start_ts")))


def task_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: attempts by state, total and longest duration, longest landing time."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "logical_date", "state",
                    "start_ts", "end_ts")
    st = F.col("state")
    landing = F.when((st == "success") & F.col("end_ts").isNotNull(),
                     seconds_between(F.col("end_ts"), F.col("logical_date")))
    return (runs.withColumn("_d", _duration()).groupBy("pipeline_id", "task_id")
            .agg(F.count("*").alias("attempts"), F.count_if(st == "success").alias("succeeded"),
                 F.count_if(st == "failed").alias("failed"),
                 F.count_if(st == "up_for_retry").alias("retried"),
                 F.sum("_d").alias("total_duration_s"), F.max("_d").alias("max_duration_s"),
                 F.max(landing).alias("max_landing_s")))


def retry_rate_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of task instances per operator type that needed more than one try."""
    runs = attempt_rows(spark, tables_dir, *INSTANCE, "operator", "try_number")
    per_instance = (runs.groupBy(*INSTANCE, "operator").agg(F.max("try_number").alias("top"))
                    .filter(F.col("top") >= 1))
    return (per_instance.groupBy("operator")
            .agg(F.count("*").alias("instances"), F.count_if(F.col("top") > 1).alias("retried"))
            .withColumn("retry_rate", F.col("retried") / F.col("instances")))


def top_failing_tasks(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` tasks with the most failed tries (a global top-n, no full sort)."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "state")
    per_task = (runs.groupBy("pipeline_id", "task_id")
                .agg(F.count_if(F.col("state").isin(*FAILED_TRY)).alias("failed_tries"),
                     F.count("*").alias("attempts"))
                .filter(F.col("failed_tries") > 0))
    order = [F.col("failed_tries").desc(), F.col("pipeline_id").asc(), F.col("task_id").asc()]
    return keep_last_n(per_task, [], order, n).select(
        F.col("rank").cast("int"), "pipeline_id", "task_id", "failed_tries", "attempts")


def task_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 of successful durations per task (mergeable sketches)."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "state", "start_ts", "end_ts")
    q = F.percentile_approx("_d", [0.5, 0.95], accuracy)
    return (runs.filter(F.col("state") == "success").withColumn("_d", _duration())
            .filter(F.col("_d").isNotNull())
            .groupBy("pipeline_id", "task_id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("pipeline_id", "task_id", "n", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s")))


def task_duration_outliers(spark: SparkSession, tables_dir: str, min_runs: int = 5,
                           sigmas: float = 3.0) -> DataFrame:
    """Attempts longer than mean + ``sigmas`` deviations of their task's successful runs."""
    runs = (attempts(spark, tables_dir, "pipeline_id", "task_id", "state", "start_ts", "end_ts")
            .withColumn("duration_s", _duration()).filter(F.col("duration_s").isNotNull()))
    stats = (runs.filter(F.col("state") == "success").groupBy("pipeline_id", "task_id")
             .agg(F.avg("duration_s").alias("mean_s"), F.stddev_pop("duration_s").alias("sd_s"),
                  F.count("*").alias("_n"))
             .filter(F.col("_n") >= min_runs).drop("_n"))
    return (runs.join(stats, ["pipeline_id", "task_id"])
            .filter(F.col("duration_s") > F.col("mean_s") + sigmas * F.col("sd_s"))
            .select("attempt_id", "pipeline_id", "task_id", "duration_s", "mean_s", "sd_s"))


def queue_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue wait (start - queued) per pool and hour of queueing."""
    runs = attempts(spark, tables_dir, "pool", "queued_ts", "start_ts")
    wait = seconds_between(F.col("start_ts"), F.col("queued_ts"))
    return (runs.filter(F.col("queued_ts").isNotNull() & F.col("start_ts").isNotNull())
            .groupBy("pool", F.date_trunc("hour", "queued_ts").alias("hour"))
            .agg(F.count("*").alias("attempts"), F.avg(wait).alias("avg_wait_s"),
                 F.max(wait).alias("max_wait_s")))


def success_rate_trend(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily success rate of finished task instances per pipeline, with a trailing mean."""
    runs = attempt_rows(spark, tables_dir, *INSTANCE, "logical_date", "try_number", "state")
    latest = latest_per_key(runs, INSTANCE, _latest_order())
    daily = (latest.filter(F.col("state").isin("success", "failed"))
             .groupBy("pipeline_id", F.to_date("logical_date").alias("day"))
             .agg(F.count("*").alias("done"), F.count_if(F.col("state") == "success").alias("_ok"))
             .withColumn("rate", F.col("_ok") / F.col("done")).drop("_ok"))
    w = (Window.partitionBy("pipeline_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("avg_7d", F.avg("rate").over(w))


def keep_last_attempts(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The newest ``n`` attempts per task (a per-key limit applied before the shuffle)."""
    runs = attempts(spark, tables_dir, "pipeline_id", "task_id", "logical_date",
                    "try_number", "state")
    order = [F.col("logical_date").desc(), F.col("try_number").desc(), F.col("attempt_id").desc()]
    return keep_last_n(runs, ["pipeline_id", "task_id"], order, n).select(
        "pipeline_id", "task_id", "attempt_id", "logical_date", "try_number", "state",
        F.col("rank").cast("int"))


def recent_dag_runs(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` most recent runs of each pipeline with their instances' outcomes."""
    runs = attempt_rows(spark, tables_dir, *INSTANCE, "logical_date", "try_number", "state")
    latest = latest_per_key(runs, INSTANCE, _latest_order())
    per_run = (latest.groupBy("pipeline_id", "run_id")
               .agg(F.max("logical_date").alias("logical_date"), F.count("*").alias("tasks"),
                    F.count_if(F.col("state") == "success").alias("succeeded"),
                    F.count_if(F.col("state") == "failed").alias("failed")))
    order = [F.col("logical_date").desc(), F.col("run_id").desc()]
    return keep_last_n(per_run, ["pipeline_id"], order, n).select(
        "pipeline_id", "run_id", "logical_date", F.col("rank").cast("int"),
        "tasks", "succeeded", "failed")


# ---------------------------------------------------------------- concurrency

def _spans(spark: SparkSession, tables_dir: str, as_of: dt.datetime, *cols: str) -> DataFrame:
    runs = attempts(spark, tables_dir, *cols, "start_ts", "end_ts")
    return clean_spans(runs, "start_ts", "end_ts", as_of)


def peak_task_concurrency(spark: SparkSession, tables_dir: str, limit: int = 16,
                          as_of: dt.datetime = EXTRACT_AS_OF) -> DataFrame:
    """Most attempts running at once per pipeline, flagged above the per-pipeline cap."""
    spans = _spans(spark, tables_dir, as_of, "pipeline_id")
    return (peak_concurrency(spans, ["pipeline_id"], "start_ts", "end_ts")
            .withColumn("over_limit", F.col("peak") > limit))


def overall_peak_concurrency(spark: SparkSession, tables_dir: str, limit: int = 32,
                             as_of: dt.datetime = EXTRACT_AS_OF) -> DataFrame:
    """Most attempts running at once across the deployment, per UTC day."""
    spans = _spans(spark, tables_dir, as_of)
    return (daily_peak_concurrency(spans, [], "start_ts", "end_ts")
            .withColumn("over_limit", F.col("peak") > limit)
            .select("day", "peak", "peak_at", "over_limit"))


def pool_peak_concurrency(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = EXTRACT_AS_OF) -> DataFrame:
    """Most attempts running at once per worker pool and UTC day."""
    spans = _spans(spark, tables_dir, as_of, "pool")
    return daily_peak_concurrency(spans, ["pool"], "start_ts", "end_ts").select(
        "pool", "day", "peak", "peak_at")


def peak_run_concurrency(spark: SparkSession, tables_dir: str, limit: int = 16,
                         as_of: dt.datetime = EXTRACT_AS_OF) -> DataFrame:
    """Most runs of one pipeline active at once; a run spans its attempts' spans."""
    rows = attempt_rows(spark, tables_dir, "pipeline_id", "run_id", "start_ts", "end_ts")
    spans = clean_spans(rows, "start_ts", "end_ts", as_of)
    run_spans = spans.groupBy("pipeline_id", "run_id").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    return (peak_concurrency(run_spans, ["pipeline_id"], "start_ts", "end_ts")
            .withColumn("over_limit", F.col("peak") > limit))


# ---------------------------------------------------------------- stored history

HISTORY_SCHEMA = T.StructType(SCHEMAS["task_runs"].fields + [T.StructField("day", T.DateType())])


def load_history_days(spark: SparkSession, runs: DataFrame, path: str,
                      first: dt.date, last: dt.date) -> None:
    """Store the distinct attempts of UTC days ``[first, last]`` partitioned by day.

    Partitions of days with rows are replaced (dynamic overwrite); a day of
    the range that has no rows is overwritten with an empty partition, so a
    reload always leaves exactly the current rows of the range.
    """
    day = F.to_date("logical_date")
    in_range = (day >= F.lit(first)) & (day <= F.lit(last))
    rows = runs.filter(in_range).distinct().withColumn("day", day)
    interval_result_sink(rows, path, ["day"])
    present = {r["day"] for r in rows.select("day").distinct().collect()}
    empty = spark.createDataFrame([], SCHEMAS["task_runs"])
    d = first
    while d <= last:
        if d not in present:
            empty.write.mode("overwrite").parquet(f"{path}/day={d.isoformat()}")
        d += dt.timedelta(days=1)


def run_history_partitioned_write(spark: SparkSession, tables_dir: str,
                                  first: dt.date = dt.date(2026, 2, 25),
                                  last: dt.date = dt.date(2026, 4, 5),
                                  chunk_days: int = 10, out_dir: str | None = None) -> DataFrame:
    """Load the history in day ranges into a day-partitioned table, then reload the
    first range again (a no-op by construction), and return the stored table."""
    out = out_dir or shared_work_dir(spark, "run_history")
    path = f"{out}/task_runs"
    runs = read_table(spark, tables_dir, "task_runs")
    lo, hi = runs.select(F.min(F.to_date("logical_date")), F.max(F.to_date("logical_date"))).first()
    start, stop = min(first, lo or first), max(last, hi or last)
    d = start
    while d <= stop:
        end = min(stop, d + dt.timedelta(days=chunk_days - 1))
        load_history_days(spark, runs, path, d, end)
        d = end + dt.timedelta(days=1)
    load_history_days(spark, runs, path, start, min(stop, start + dt.timedelta(days=chunk_days - 1)))
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some jobs return, over the raw tables registered
# as views under their own names; the tests run them on DuckDB and compare.

LATEST_TASK_ATTEMPTS_SQL = """
SELECT pipeline_id, task_id, run_id, logical_date, attempt_id, try_number, state,
       start_ts, end_ts, attempts
FROM (SELECT *,
             row_number() OVER (PARTITION BY pipeline_id, task_id, run_id
                                ORDER BY try_number DESC, attempt_id DESC) AS rn,
             count(*) OVER (PARTITION BY pipeline_id, task_id, run_id) AS attempts
      FROM (SELECT DISTINCT * FROM task_runs) t) x
WHERE rn = 1
"""

RETRY_RATE_BY_OPERATOR_SQL = """
SELECT operator, count(*) AS instances,
       sum(CASE WHEN top > 1 THEN 1 ELSE 0 END) AS retried,
       sum(CASE WHEN top > 1 THEN 1 ELSE 0 END) * 1.0 / count(*) AS retry_rate
FROM (SELECT pipeline_id, task_id, run_id, operator, max(try_number) AS top
      FROM (SELECT DISTINCT * FROM task_runs) t
      GROUP BY pipeline_id, task_id, run_id, operator) i
WHERE top >= 1
GROUP BY operator
"""

TOP_FAILING_TASKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failed_tries DESC, pipeline_id, task_id) AS INTEGER) AS rank,
       pipeline_id, task_id, failed_tries, attempts
FROM (SELECT pipeline_id, task_id,
             sum(CASE WHEN state IN ('failed', 'up_for_retry') THEN 1 ELSE 0 END) AS failed_tries,
             count(*) AS attempts
      FROM (SELECT DISTINCT * FROM task_runs) t
      GROUP BY pipeline_id, task_id) s
WHERE failed_tries > 0
ORDER BY failed_tries DESC, pipeline_id, task_id
LIMIT 10
"""
