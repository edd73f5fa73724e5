"""Whiten embeddings: turn them into uncorrelated components of equal variance.

The centred vectors are indexed as rows of a distributed block matrix. Its
transpose times itself is the scatter matrix, as small as the vectors are wide;
that one is decomposed locally. A further product of block matrices projects
all vectors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedjobs.llm.common import read_table
from keyedjobs.storage import store

BLOCK_VALUES = 1 << 17  # numbers in a block, a megabyte
LEAST_SHARE = 1e-10  # components with less variance, measured against the first, are rounding errors
WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def numbered(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """``rows`` with ``index``, counted from 0 without gaps, and how many there are."""
    placed = store(rows.withColumn("_place", F.monotonically_increasing_id()), purpose)
    part, place = F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each task that wrote rows.
    sizes = store(placed.groupBy(part).agg(F.count(F.lit(1)).alias("size")), purpose)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_offset"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    joined = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn("index", F.col("_offset") + place).drop("_part", "_place", "_offset"), total


def block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """(index, values) as a matrix of blocks that span all columns."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(max(1, BLOCK_VALUES // width), width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, by partial products of a few blocks of rows each."""
    splits = math.ceil(matrix.numRows() / matrix.rowsPerBlock / 8)
    # Python's multiply does not pass on the number of splits; without it one task would get all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns; none whose variance is a rounding error."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(most, int((values > max(values[0], 0) * LEAST_SHARE).sum()))
    return values[:kept], vectors[:, :kept]


def whiten(
    rows: DataFrame, n_components: int = 16, scale: float = 64.0, shift: int = 1_000_000,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The whitened components of every vector, one row each, numbered from 1 by falling variance.

    Entries are made whole numbers, floor(scale * entry) + shift, so that sums
    are exact. Means and variances are those of the different vectors, ``n`` in
    number. Returns the id, component, n, deviation (the squared distance from
    the mean, times n squared), whitened, explained (the component's share of
    the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity matrix, at most).

    Rows whose vector is null or holds a null, NaN or infinite entry are left
    out; repeated rows and null ids are not. Vectors must have the same length,
    else a ValueError is raised. Components without variance cannot be
    whitened and have no rows, so equal vectors, or a single one, give none.
    """
    usable = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf"))
    values = F.transform(F.col(vector_column).cast("array<double>"), lambda c: F.floor(c * scale).cast("bigint") + shift)
    members = store(
        rows.where(F.col(vector_column).isNotNull() & F.forall(vector_column, usable)).select(F.col(id_column).alias("id"), values.alias("x")),
        "whitening-members",
    )
    distinct, n = numbered(members.select("x").distinct(), "whitening-vectors")
    narrowest, width = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if narrowest != width:
        raise ValueError(f"vectors have between {narrowest} and {width} entries")
    id_type = members.schema["id"].dataType.simpleString()
    none = rows.sparkSession.createDataFrame([], f"id {id_type}, {WHITENED}").withColumnRenamed("id", id_column)
    if not width:
        return none
    sums = [row.total for row in distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).orderBy("at").collect()]
    total = F.lit(sums).cast("array<bigint>")
    # n * x - S is a whole number, so nothing is lost before the division.
    from_mean = F.zip_with("x", total, lambda x, s: x * n - s)
    centred = block_matrix(distinct.select("index", F.transform(from_mean, lambda d: d / n).alias("values")), n, width)
    covariance = scatter(centred) / n
    variances, axes = principal_axes(covariance, n_components)
    if not variances.size:
        return none
    whitening = DenseMatrix(width, variances.size, (axes / np.sqrt(variances)).ravel("F"))
    spark_context = rows.sparkSession.sparkContext
    projected = centred.multiply(BlockMatrix(spark_context.parallelize([((0, 0), whitening)], 1), width, variances.size))
    error = float(np.abs(scatter(projected) / n - np.eye(variances.size)).max())
    # The rows of the result as a table, without a detour through Python.
    whitened = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    classes = store(
        distinct.join(whitened.select("index", vector_to_array("vector").alias("whitened")), "index")
        .select("x", "whitened", F.aggregate(from_mean, F.lit(0).cast("bigint"), lambda sum, d: sum + d * d).alias("deviation")),
        "whitening-classes",
    )
    explained = F.lit((variances / np.trace(covariance)).tolist())
    return members.join(classes, "x").select(
        F.col("id").alias(id_column), F.posexplode("whitened").alias("at", "whitened"), "deviation"
    ).select(
        id_column, (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(read_table(spark, folder, "embeddings"))
