"""Alerts for started task attempts that fall silent, raised while nothing more is heard of them.

The stream carries what happens to attempts: ``start`` and ``end`` with the
attempt's columns, and each ``beat`` of a job. Events wait until the watermark
has passed them. Each micro-batch then looks at all attempts that still run, so
an alert needs no later event of that job, only time passing in the stream as a
whole. All jobs are followed together by joins and windows, because millions of
them each have only a few events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.streaming.runner import drain_foreach_batch

SILENCE_SECONDS = 300
LATENESS_SECONDS = 60
EVENT_SCHEMA = "job_id bigint, ts timestamp, kind string, attempt_id bigint, pipeline_id string, task_id string"
ALERT_SCHEMA = "attempt_id bigint, pipeline_id string, task_id string, last_sign timestamp, alert_ts timestamp"
# Times of the state are microseconds. A job is a struct, so that attempts without a job_id have one in common.
WAITING_SCHEMA = "job struct<job_id:bigint>, at bigint, kind string, attempt_id bigint, pipeline_id string, task_id string"
RUNNING_SCHEMA = "job struct<job_id:bigint>, attempt_id bigint, pipeline_id string, task_id string, sign bigint, reported boolean"


def last_signs(running: DataFrame, due: DataFrame, now: int, threshold: int) -> DataFrame:
    """Signs of life of attempts that are followed by a long silence, or by nothing so far.

    ``running`` are the attempts known before the events ``due``. Returns each
    attempt's columns with the ``sign``, whether an alert for it is ``new`` or
    was ``reported`` before, and whether the attempt is still ``open`` after it.
    """
    who = ["job", "attempt_id"]
    starts = due.where("kind = 'start'").select(*who, "pipeline_id", "task_id", F.col("at").alias("sign"), F.lit(False).alias("reported"))
    ends = due.where("kind = 'end'").groupBy(*who).agg(F.collect_set("at").alias("ends"))
    attempts = (running.unionByName(starts).groupBy(*who)
                .agg(F.min(F.struct("sign", "reported", "pipeline_id", "task_id")).alias("first")).select(*who, "first.*")
                .join(ends, who, "left")
                .withColumn("ended", F.array_min(F.filter("ends", lambda at: at >= F.col("sign")))).drop("ends"))
    beats = due.where("kind = 'beat'").select("job", "at", F.lit(True).alias("beat")).join(attempts.select("job"), "job", "left_semi")
    signs = (beats.unionByName(attempts.select("job", F.col("sign").alias("at"), F.lit(False).alias("beat")))
             .groupBy("job", "at").agg(F.max("beat").alias("beat")))
    later = Window.partitionBy("job").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    silences = (signs.withColumn("following", F.min(F.when(F.col("beat"), F.col("at"))).over(later))
                .where(F.col("following").isNull() | (F.col("following") - F.col("at") > threshold) | ~F.col("beat")))
    until = F.least("following", "ended", F.lit(now))
    own = (F.col("at") == F.col("sign")) | (F.col("beat") & (F.col("at") > F.col("sign")))
    reported = F.col("reported") & (F.col("at") == F.col("sign"))
    return (attempts.join(silences, "job").where(own & (F.col("ended").isNull() | (F.col("at") <= F.col("ended"))))
            .select(*who, "pipeline_id", "task_id", F.col("at").alias("sign"), reported.alias("reported"),
                    ((until - F.col("at") > threshold) & ~reported).alias("new"),
                    (F.col("following").isNull() & F.col("ended").isNull()).alias("open")))


def alerts_into(out: str, silence_seconds: int = SILENCE_SECONDS, lateness_seconds: int = LATENESS_SECONDS):
    """A ``foreachBatch`` handler that stores one alert for each silence longer than ``silence_seconds``.

    Events may come up to ``lateness_seconds`` after later ones; alerts wait as
    long. ``out/state/v=<batch id>`` holds the running attempts, the waiting
    events and the greatest time seen. It is derived only from the version
    before and the batch, so a repeated batch writes the same state and alerts.
    """
    threshold = silence_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (f"{out}/state/v={n}" for n in (batch_id - 1, batch_id))
        # Only the first batch may start without state; a lost state must fail, not restart from zero.
        state = lambda name, schema: (spark.read.schema(schema).parquet(f"{before}/{name}") if batch_id > 0
                                      else spark.createDataFrame([], schema))
        clock = "latest bigint"
        seen = state("clock", clock).first()
        latest = [t for t in (seen and seen[0], batch.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None]
        passed = lambda t: t - lateness_seconds * 1_000_000
        fresh = batch.where("kind in ('start', 'beat', 'end')").select(
            F.struct("job_id").alias("job"), F.unix_micros("ts").alias("at"), "kind", "attempt_id", "pipeline_id", "task_id")
        if seen and seen[0] is not None:
            fresh = fresh.where(F.col("at") > passed(seen[0]))
        now = passed(max(latest, default=0))
        events = state("waiting", WAITING_SCHEMA).unionByName(fresh)
        found = last_signs(state("running", RUNNING_SCHEMA), events.where(F.col("at") <= now), now, threshold).persist()
        (found.where("new").select("attempt_id", "pipeline_id", "task_id", F.timestamp_micros("sign").alias("last_sign"),
                                   F.timestamp_micros(F.col("sign") + threshold).alias("alert_ts"))
         .write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}"))
        (found.where("open").withColumn("reported", F.col("reported") | F.col("new")).drop("new", "open")
         .write.mode("overwrite").parquet(f"{after}/running"))
        found.unpersist()
        events.where(F.col("at") > now).write.mode("overwrite").parquet(f"{after}/waiting")
        spark.createDataFrame([(max(latest, default=None),)], clock).write.mode("overwrite").parquet(f"{after}/clock")

    return handle


def alert_lost_attempts(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Take what has arrived of a stream of events and return all alerts stored so far.

    State and progress are kept under ``out_dir``, so a later call goes on where
    the last one ended, and no alert is lost or repeated.
    """
    drain_foreach_batch(events, alerts_into(out_dir), f"{out_dir}/checkpoint")
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts").drop("batch")
