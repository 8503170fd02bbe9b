"""Whitening of embeddings: uncorrelated components of unit variance, by distributed block matrices.

Each distinct vector becomes one row of a block matrix. Its transpose times itself is the
scatter matrix, whose eigenvectors are found locally (it is as small as the vectors are
long). The rows times the whitening matrix are the projections.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored

BLOCK_ROWS = 4096
#: Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """Projections of distinct vectors and what they were fitted on.

    ``rows`` has ``vector``, ``deviation`` (exact squared distance from the mean, times the
    square of ``n``) and ``whitened``. ``explained`` is each component's share of the whole variance.
    """

    rows: DataFrame
    n: int
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def grid(vector: str, steps: int = 256) -> Column:
    """Vectors on a grid of ``1 / steps``, as whole numbers, so that sums over them are exact in any order."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``index``, from 0 without gaps, to a stored table; only counts of rows per task are collected."""
    placed = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "placed-rows")
    task = F.shiftright("_place", 33)
    counts = placed.groupBy(task.alias("task")).count().orderBy("task").collect()
    starts = np.cumsum([0, *(c["count"] for c in counts)]).tolist()
    offsets = F.array(*map(F.lit, starts))[F.array_position(F.array(*(F.lit(c["task"]) for c in counts)), task).cast("int") - 1]
    index = offsets + F.col("_place").bitwiseAND((1 << 33) - 1) if counts else F.lit(0)
    return placed.withColumn("index", index.cast("long")).drop("_place")


def block_matrix(rows: DataFrame, vector: Column, width: int, block_rows: int = BLOCK_ROWS) -> BlockMatrix:
    """The ``vector`` of each ``index`` as one row of a matrix in blocks of whole rows."""
    table = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(table, 0, width).toBlockMatrix(block_rows, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. The long shared side is split, so that no task gets all rows."""
    splits = max(1, -(-matrix.numRows() // (BLOCK_ROWS * 16)))
    # The Python method has no argument for the number of splits.
    blocks = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(blocks, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector_col: str = "vector", n_components: int = 4) -> Whitening | None:
    """Fit and project the distinct vectors of whole numbers in ``vector_col``; all need one length.

    Components are numbered by falling variance. Those without variance are left out, so there
    may be fewer than ``n_components``. Without vectors the result is None.
    """
    rows = numbered(vectors.select(F.col(vector_col).alias("vector")).distinct())
    width = F.size("vector")
    n, shortest, longest = rows.agg(F.count("*"), F.min(width), F.max(width)).first()
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries; whitening needs one length")
    sums = list(rows.agg(*(F.sum(F.col("vector")[k]) for k in range(longest))).first())
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = block_matrix(rows, F.zip_with("vector", mean, lambda x, m: x - m), longest)
    covariance = scatter(centred) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    used = int((values[:n_components] > LEAST_VARIANCE * max(values[0], 0)).sum())
    if not used:
        return Whitening(rows.select("vector", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")),
                         n, axes[:, :0], values[:0], 0.0)

    projection = axes[:, :used] / np.sqrt(values[:used])
    axis_rows = vectors.sparkSession.createDataFrame(list(enumerate(projection.tolist())), "index long, axes array<double>")
    projected = centred.multiply(block_matrix(axis_rows, F.col("axes"), used, longest))
    table = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    table = stored(table.select(F.col("index").alias("_index"), vector_to_array("vector").alias("whitened")), "whitened-rows")
    whitened = block_matrix(table.withColumnRenamed("_index", "index"), F.col("whitened"), used)
    error = float(np.abs(scatter(whitened) / n - np.eye(used)).max())

    exact = "decimal(38,0)"
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x).cast(exact)
    products = F.aggregate(F.zip_with("vector", F.array(*(F.lit(s) for s in sums)), lambda x, s: x * s), F.lit(0).cast("long"), lambda total, x: total + x)
    n_squares = (squares * F.lit(n).cast("decimal(19,0)")).cast(exact)
    deviation = (n_squares - 2 * products.cast(exact)) * F.lit(n).cast("decimal(19,0)") + F.lit(str(sum(s * s for s in sums))).cast(exact)
    result = rows.join(table, F.col("index") == F.col("_index")).select("vector", deviation.cast(exact).alias("deviation"), "whitened")
    return Whitening(result, n, axes[:, :used], values[:used] / values.sum(), error)
