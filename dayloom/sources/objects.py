"""List (and optionally read) the objects under a prefix as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def object_scan(spark: SparkSession, uri: str, glob: str | None = None,
                with_content: bool = False) -> DataFrame:
    """``(path, size, mtime[, content])`` for every file under ``uri`` matching ``glob``.

    Uses the ``binaryFile`` source with recursive lookup; when ``content`` is
    not selected the reader never opens the files. Like every Hadoop file
    source it skips names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(uri)
    cols = [F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("mtime")]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)
