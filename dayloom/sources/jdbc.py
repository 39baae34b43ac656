"""Parallel reads from and idempotent writes to relational databases over JDBC.

The JDBC driver jar for the target database must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
              lower: int | None = None, upper: int | None = None, slices: int = 1,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table (or ``(subquery) alias``) in ``slices`` parallel ranges of ``partition_col``.

    The bounds only shape the ranges: rows below ``lower`` fall in the first
    slice and rows above ``upper`` in the last, so every row is read once
    whatever the bounds.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_col and slices > 1:
        if lower is None or upper is None:
            raise ValueError("a sliced read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_col)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(slices)))
    return reader.load()


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "append",
              key: Sequence[str] | None = None, properties: dict[str, str] | None = None,
              batch_size: int = 10000) -> None:
    """Replace (``mode="overwrite"``) or append to a database table.

    With ``key`` and append mode, rows whose key is already stored are left
    out, so appending the same rows twice stores them once.
    """
    props = dict(properties or {})
    if key and mode == "append":
        spark = df.sparkSession
        try:
            stored = jdbc_scan(spark, url, table, properties=props).select(*key)
            df = df.join(stored, list(key), "left_anti")
        except Exception as exc:
            if "exist" not in str(exc).lower() and "not found" not in str(exc).lower():
                raise
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.save()
