"""Ordered per-key sequences: previous event, gaps and sessions, without hot-key windows.

A plain ``lag(ts) over (partition by key order by ts)`` sorts every event of a
key in one task; a key holding a third of all rows would make that task the
job. Here events are also split into fixed time buckets (default one day):
the previous event inside a bucket comes from a window over ``(key, bucket)``,
and the first event of a bucket takes the last event of the key's previous
non-empty bucket from a small per-bucket table. Sessions carry their start
across buckets the same way. Results are exact for any bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _bucket(ts: str, bucket_seconds: int) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds))


def with_previous(events: DataFrame, keys: Sequence[str], ts: str, prev: str = "prev_ts",
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the previous event time of the same key (null for a key's first event).

    ``events`` must hold each ``(keys, ts)`` once.
    """
    k = list(keys)
    b = events.withColumn("_b", _bucket(ts, bucket_seconds))
    local = b.withColumn("_lp", F.lag(ts).over(Window.partitionBy(*k, "_b").orderBy(ts)))
    bucket_last = b.groupBy(*k, "_b").agg(F.max(ts).alias("_bmax"))
    carried = bucket_last.withColumn(
        "_carry", F.lag("_bmax").over(Window.partitionBy(*k).orderBy("_b"))).drop("_bmax")
    return (local.join(carried, [*k, "_b"])
            .withColumn(prev, F.coalesce("_lp", "_carry"))
            .drop("_lp", "_carry", "_b"))


def gaps(events: DataFrame, keys: Sequence[str], ts: str, threshold_seconds: float,
         bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Consecutive events of a key more than ``threshold_seconds`` apart (strictly).

    Returns ``keys + [gap_start, gap_end, gap_s]``.
    """
    with_prev = with_previous(events.select(*keys, ts), keys, ts, bucket_seconds=bucket_seconds)
    gap_s = (F.unix_micros(ts) - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    return (with_prev.filter(F.col("prev_ts").isNotNull())
            .select(*keys, F.col("prev_ts").alias("gap_start"), F.col(ts).alias("gap_end"),
                    gap_s.alias("gap_s"))
            .filter(F.col("gap_s") > F.lit(float(threshold_seconds))))


def with_session_start(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
                       bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``session_start``: a new session begins when an event comes more than
    ``gap_seconds`` after the previous one of its key (or is the key's first)."""
    k = list(keys)
    with_prev = with_previous(events, k, ts, bucket_seconds=bucket_seconds)
    starts = with_prev.withColumn("_start", F.when(
        F.col("prev_ts").isNull()
        | ((F.unix_micros(ts) - F.unix_micros("prev_ts")) > F.lit(int(gap_seconds * 1_000_000))),
        F.col(ts))).withColumn("_b", _bucket(ts, bucket_seconds))
    local = starts.withColumn("_ls", F.max("_start").over(
        Window.partitionBy(*k, "_b").orderBy(ts)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bucket_starts = starts.groupBy(*k, "_b").agg(F.max("_start").alias("_bs"))
    carried = bucket_starts.withColumn("_carry", F.max("_bs").over(
        Window.partitionBy(*k).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bs")
    return (local.join(carried, [*k, "_b"])
            .withColumn("session_start", F.coalesce("_ls", "_carry"))
            .drop("_ls", "_carry", "_b", "_start", "prev_ts"))
