"""Tables that the corpus operators read, and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.session import shared_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per document, with at least ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items that must not occur in training text: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of texts: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` named by place.

    An operator can add columns to the result without clashing with those of
    the caller, whose names ``toDF`` gives back at the end.
    """
    return docs.toDF(*[c if c in ("doc_id", "text") else f"given_{i}" for i, c in enumerate(docs.columns)])


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    This cuts lineage so that it survives lost executors, runs the work above
    once, and gives the optimizer the table's true size.
    """
    spark = frame.sparkSession
    path = shared_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
