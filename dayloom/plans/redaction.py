"""Hide the secrets of connections wherever tasks printed them."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.plans.environments import MASK, SENSITIVE_KEYWORDS
from dayloom.session import shared_work_dir
from dayloom.sources.tables import read_table

BLOCK_CHARS = 2_000_000  # of secrets that one task searches for at once, about 150 MB in memory


def secret_options(extra: str | None) -> list[str]:
    """Texts under sensitive keys of a JSON object; none for anything but a strict JSON object."""
    def no_number(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        options = json.loads(extra or "", parse_constant=no_number, parse_int=float)
    except (ValueError, RecursionError):
        return []
    if not isinstance(options, dict):
        return []
    # Half of a surrogate pair can be escaped in JSON, but stands in no text.
    return [value for key, value in options.items() if isinstance(value, str)
            and any(word in key.lower() for word in SENSITIVE_KEYWORDS)
            and value == value.encode("utf-8", "ignore").decode()]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _secret_options(extra: pd.Series) -> pd.Series:
    return pd.Series([secret_options(x if isinstance(x, str) else None) for x in extra])


def connection_secrets(connections: DataFrame) -> DataFrame:
    """Each distinct ``secret``: passwords, and sensitive texts among the further options."""
    options = connections.select(F.explode(_secret_options("extra")).alias("secret"))
    return connections.select(F.col("password").alias("secret")).union(options).where("secret != ''").distinct()


def covered(searcher: ahocorasick.Automaton, text: str) -> list[tuple[int, int]]:
    """Ranges of the characters inside any match, in order; ranges that touch are one."""
    ranges: list[tuple[int, int]] = []
    for last, size in searcher.iter(text):
        begin = last - size + 1
        while ranges and ranges[-1][1] >= begin:
            begin = min(begin, ranges.pop()[0])
        ranges.append((begin, last + 1))
    return ranges


def _finder(secrets: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = ahocorasick.Automaton()
        for secret in secrets:
            searcher.add_word(secret, len(secret))
        searcher.make_automaton()
        for batch in batches:
            rows = [(path, *found) for path, text in zip(*(c.to_pylist() for c in batch.columns))
                    for found in covered(searcher, text or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))],
                ["path", "begin", "end"])
    return find


def hide_secrets(logs: DataFrame, secrets: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``path``, ``content`` with every secret hidden, and ``hidden``, the number of places.

    Secrets are searched for in blocks of bounded size, each in tasks of its
    own, so that memory doesn't grow with their number. ``path`` names a row.
    """
    spark = logs.sparkSession
    stored = f"{shared_work_dir(spark, 'secrets')}/secrets"
    secrets.write.parquet(stored)
    secrets = spark.read.schema(secrets.schema).parquet(stored)
    blocks = -(-(secrets.select(F.sum(F.length("secret"))).first()[0] or 0) // block_chars)
    found = spark.createDataFrame([], "path string, begin int, end int")
    for block in range(blocks):
        own = [r.secret for r in secrets.where(F.pmod(F.xxhash64("secret"), F.lit(blocks)) == block).collect()]
        if own:
            found = found.union(logs.select("path", "content").mapInArrow(_finder(own), found.schema))
    # Ranges of several blocks can overlap or touch.
    in_order = Window.partitionBy("path").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = found.withColumn("starts", (reached.isNull() | (F.col("begin") > reached)).cast("int"))
    places = (starts.withColumn("place", F.sum("starts").over(in_order)).groupBy("path", "place")
              .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
              .groupBy("path").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("places")))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), "places.end"), F.concat("places.begin", F.array(F.length("content"))),
                      lambda begin, end: F.substring(F.col("content"), begin + 1, end - begin))
    return logs.select("path", "content").join(places, "path", "left").select(
        "path", F.when(F.col("places").isNull(), F.col("content")).otherwise(F.array_join(kept, MASK)).alias("content"),
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("hidden"))


def task_log_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task logs with the passwords and other secrets of all connections hidden."""
    return hide_secrets(read_table(spark, tables_dir, "task_logs"),
                        connection_secrets(read_table(spark, tables_dir, "connections")))
