"""Keep one row per key: the latest version, a retained tail, or the newest n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (put the newest first).

    Planned as a shuffle on ``keys`` with a per-partition ``WindowGroupLimit``
    ahead of it, so only one candidate per key and map task is shuffled.
    ``order`` should end in columns that make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def keep_last_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each key group under ``order`` and number them 1..n.

    ``order`` must end in a unique column so that the cut is deterministic.
    With no keys this is a global top-n: ``orderBy().limit(n)`` semantics,
    planned as a TakeOrderedAndProject rather than a single-partition window.
    """
    if not keys:
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
