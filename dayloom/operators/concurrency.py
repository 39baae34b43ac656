"""How many half-open spans ``[start, end)`` are active at once.

The sweep turns each span into a +1 event at its start and a -1 event at its
end, nets the events per instant (a partial aggregate), and takes running sums.
To keep every sort bounded even when one group holds most of the spans, the
running sum is computed inside fixed time buckets (default one hour) and each
bucket adds the net of all earlier buckets of its group, taken from a small
per-bucket table. No window ever spans a whole group or the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_of(value: dt.datetime | str) -> F.Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def clean_spans(df: DataFrame, start: str, end: str, as_of: dt.datetime | str) -> DataFrame:
    """Drop spans with no start or ending before they start; an open end runs to ``as_of``.

    Open spans that start after ``as_of`` end before they start, and go as well.
    """
    end_col = F.coalesce(F.col(end), _as_of(as_of))
    return df.withColumn(end, end_col).filter(F.col(end) >= F.col(start))


def concurrency_profile(spans: DataFrame, groups: Sequence[str], start: str, end: str,
                        bucket_seconds: int = 3600, day_starts: bool = False) -> DataFrame:
    """Active-span count at every instant where it can change, per group.

    Returns ``groups + [t, active]``. A span ending at ``t`` does not overlap
    one starting at ``t``: both events net at the same instant. With
    ``day_starts`` each UTC midnight between a group's first and last event is
    added as an instant, so days covered only by spans carried over from the
    day before still get a value.
    """
    g = list(groups)
    events = (spans.select(*g, F.col(start).alias("t"), F.lit(1).alias("d"))
              .unionByName(spans.select(*g, F.col(end).alias("t"), F.lit(-1).alias("d"))))
    if day_starts:
        bounds = spans.groupBy(*g).agg(F.min(start).alias("lo"), F.max(end).alias("hi"))
        midnights = bounds.select(*g, F.explode(F.sequence(
            F.to_date("lo"), F.to_date("hi"))).alias("day")).select(
            *g, F.col("day").cast("timestamp").alias("t"), F.lit(0).alias("d"))
        events = events.unionByName(midnights)
    net = (events.groupBy(*g, "t").agg(F.sum("d").alias("net"))
           .withColumn("b", F.floor(F.unix_seconds("t") / F.lit(bucket_seconds))))
    local = net.withColumn("local", F.sum("net").over(
        Window.partitionBy(*g, "b").orderBy("t")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bucket_net = net.groupBy(*g, "b").agg(F.sum("net").alias("bnet"))
    order_w = Window.orderBy("b") if not g else Window.partitionBy(*g).orderBy("b")
    offsets = bucket_net.withColumn("offset", F.coalesce(F.sum("bnet").over(
        order_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select(*g, "b", "offset"), [*g, "b"])
            .select(*g, "t", (F.col("offset") + F.col("local")).alias("active")))


def _peak(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Greatest active count per key and the earliest instant reaching it."""
    best = F.max(F.struct(F.col("active"), (-F.unix_micros("t")).alias("neg")))
    return (profile.groupBy(*keys).agg(best.alias("m"))
            .select(*keys, F.col("m")["active"].cast("bigint").alias("peak"),
                    F.timestamp_micros(-F.col("m")["neg"]).alias("peak_at")))


def peak_concurrency(spans: DataFrame, groups: Sequence[str], start: str, end: str,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Peak active spans per group over all time, with the earliest instant of the peak."""
    profile = concurrency_profile(spans, groups, start, end, bucket_seconds)
    return _peak(profile, groups).filter(F.col("peak") > 0)


def daily_peak_concurrency(spans: DataFrame, groups: Sequence[str], start: str, end: str,
                           bucket_seconds: int = 3600) -> DataFrame:
    """Peak active spans per group and UTC day; spans crossing midnight count on both days."""
    profile = concurrency_profile(spans, groups, start, end, bucket_seconds, day_starts=True)
    return (_peak(profile.withColumn("day", F.to_date("t")), [*groups, "day"])
            .filter(F.col("peak") > 0))
