"""Tables stored in versions, the current one named by a commit record.

A version is written as a whole before a single small record makes it current.
Readers follow the records, so they see the old rows or the new ones and never
a mixture, and a stop before the commit leaves only files that nobody reads.
One job may commit to a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def committed_versions(spark: SparkSession, store: str) -> list[str]:
    """Versions of the store in the order of their commits; none for a new store."""
    try:
        records = spark.read.schema("number int, version string").json(f"{store}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.version for r in records.orderBy("number").collect()]


def commit_version(spark: SparkSession, store: str, number: int, version: str) -> None:
    """Make a written version the current one: a single record in a single file."""
    spark.createDataFrame([(number, version)], "number int, version string").coalesce(1).write.mode("append").json(
        f"{store}/commits")


def replace_table(rows: DataFrame, store: str) -> DataFrame:
    """Store ``rows`` as the new content of a table and return what readers now see."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{store}/{version}")
    commit_version(spark, store, len(committed_versions(spark, store)), version)
    return current_table(spark, store)


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The last committed content of a table written by :func:`replace_table`."""
    return spark.read.parquet(f"{store}/{committed_versions(spark, store)[-1]}")
