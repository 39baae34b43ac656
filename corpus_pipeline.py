"""Turn raw documents into packed training sequences.

Rejects poor documents, keeps one of each group of near copies, drops documents
that hold benchmark passages, replaces secrets, and packs the rest. Each stage
reads what the one before it wrote, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import decontaminate, jaccard, packing, quality, secret_scan
from dayloom.llm.corpus import benchmark, documents, written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.passing(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return jaccard.one_of_each(docs, size=5, similar=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.uncontaminated(docs, benchmark(spark, tables_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced and their character count brought up to date."""
    clean = secret_scan.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in full-length sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
