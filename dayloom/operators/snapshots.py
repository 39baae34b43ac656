"""Compare and mirror keyed snapshots (file listings, tables) with full outer joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_diff(src: DataFrame, dst: DataFrame, keys: Sequence[str],
                  compare: Sequence[str]) -> DataFrame:
    """Label each key ``add`` (only in src), ``delete`` (only in dst), ``update`` or ``keep``.

    Any difference in a ``compare`` column is an update, whichever side is
    newer; nulls compare equal to nulls. Each side must hold each key once.
    """
    k = list(keys)
    s = src.select(*k, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    d = dst.select(*k, *[F.col(c).alias(f"_d_{c}") for c in compare], F.lit(True).alias("_in_d"))
    same: Column = F.lit(True)
    for c in compare:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_d_{c}"))
    action = (F.when(F.col("_in_d").isNull(), "add").when(F.col("_in_s").isNull(), "delete")
              .when(same, "keep").otherwise("update"))
    return s.join(d, k, "full_outer").select(*k, action.alias("action"))


def snapshot_mirror(src: DataFrame, dst: DataFrame, keys: Sequence[str],
                    delete: bool = True) -> DataFrame:
    """The next target snapshot after copying ``src`` over ``dst``.

    Every source row is taken as it is; with ``delete`` off, target rows whose
    key the source lacks are kept as they were.
    """
    if delete:
        return src
    kept = dst.join(src.select(*keys), list(keys), "left_anti")
    return src.unionByName(kept.select(*src.columns))
