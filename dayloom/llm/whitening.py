"""Whiten embeddings: decorrelate their main directions and give each unit variance.

Centred vectors become a distributed block matrix. Its transpose times itself is
the scatter matrix, small enough to be decomposed in one place; multiplying the
blocks by the whitening matrix projects every vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.corpus import embeddings, written

SCALE = 256          # vectors are compared and summed exactly as multiples of 1/SCALE
COMPONENTS = 4
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 16   # multiplied together when the scatter matrix is summed
LEAST_SPREAD = 1e-9  # of the total variance; directions with less are rounding errors

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number coordinates ``x`` of the vectors that are complete and finite."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def _numbered(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows with a number ``row`` each; numbers may leave gaps, but at most between tasks."""
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), purpose)
    task, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    widest = rows.agg(F.max(place)).first()[0] or 0
    return rows.withColumn("row", task * (widest + 1) + place).drop("at")


def _blocks(rows: DataFrame, centre: np.ndarray) -> BlockMatrix:
    """Centred vectors of numbered rows as blocks of whole rows."""
    middle = F.array(*[F.lit(float(c)) for c in centre])
    centred = rows.select("row", array_to_vector(
        F.zip_with("x", middle, lambda x, c: x.cast("double") - c)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(centre))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, summed over many tasks.

    MLlib sends all blocks for one block of the result to one task unless told
    to split the inner dimension; Python's ``multiply`` lacks that argument.
    """
    splits = matrix.numRowBlocks // BLOCKS_A_TASK + 1
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    rows, columns = onto.shape
    local = DenseMatrix(rows, columns, onto.ravel(order="F"))
    spark = SparkSession.active()
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), rows, columns))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and main direction of ``vectors`` (``vec_id``, ``embedding``).

    Directions are numbered from 1 by falling variance and have either sign.
    They come from the ``n`` distinct vectors, so copies don't pull them.
    ``whitened`` is the vector along the direction in units of its standard
    deviation, ``explained`` the direction's share of the variance,
    ``identity_error`` how far the covariance of the results is from the
    identity, and ``deviation`` the squared distance from the mean times n
    squared, exact, or null beyond 64 bits.

    Vectors that are null, empty, of another length than most (the longest of
    equally common lengths), or hold null or infinite values are left out.
    Repeated rows are projected each for itself. An empty table, or vectors
    without any spread, give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _numbered(_usable(vectors), "vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == usual.size)
    distinct = _numbered(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = [r.total for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum("col").alias("total")).orderBy("pos").collect()]
    centre = np.array([total / n for total in sums])

    blocks = _blocks(distinct, centre)
    values, directions = np.linalg.eigh(_scatter(blocks) / n)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > LEAST_SPREAD * values.sum()]
    if not len(order):
        return spark.createDataFrame([], RESULT)
    onto = directions[:, order] / np.sqrt(values[order])
    error = float(np.abs(_scatter(_projected(blocks, onto)) / n - np.eye(len(order))).max())

    found = _projected(_blocks(rows, centre), onto).blocks.flatMap(
        lambda block: [(block[0][0] * BLOCK_ROWS + i, row.tolist())
                       for i, row in enumerate(block[1].toArray())])
    places = spark.createDataFrame(found, "row long, places array<double>")
    total = F.array(*[F.lit(s) for s in sums])
    apart = F.zip_with("x", total, lambda x, s: x.cast("decimal(19,0)") * F.lit(n) - s)
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                          lambda a, d: (a + d.cast("decimal(38,0)") * d.cast("decimal(38,0)")).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v)) for v in values[order] / values.sum()])
    return (rows.select("vec_id", "row", squared.try_cast("long").alias("deviation"))
            .join(places, "row")
            .select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main directions of every usable embedding."""
    return whitened(embeddings(spark, tables_dir))
