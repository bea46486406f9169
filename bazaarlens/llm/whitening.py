"""Whitening of vectors with distributed block matrices.

Entries are put on a grid of 1/256, so that sums over all rows are exact whole
numbers.  The covariance comes from the distinct vectors alone: their centred
rows are indexed, cut into blocks, and multiplied by their own transpose.  Its
eigenvectors, a matrix as wide as a vector is long, are found in one place; a
product of blocks then projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import ship_package, stage

#: Steps of the grid in a unit.
GRID = 256
# Entries in a block: 8 MB.
_BLOCK_ENTRIES = 1 << 20
# Eigenvalues below this share of the largest are rounding errors of zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Sums and count of the distinct vectors, and the components by falling eigenvalue (one per column)."""
    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def on_grid(vectors: DataFrame, vector: str) -> DataFrame:
    """Add ``x``, the vector in whole steps of the grid; rows with missing or non-finite entries are dropped."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite & (F.size(vector) > 0)).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once, with ``index`` counting from 0 without gaps."""
    spark = rows.sparkSession
    rows = stage(rows.withColumn("_at", F.monotonically_increasing_id()), spark, name)
    part = F.shiftright("_at", 33)
    counts = sorted(rows.groupBy(part.alias("part")).count().collect())  # one row per task that wrote them
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total))
        total += count
    starts = spark.createDataFrame(starts, "_part long, _start long")
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("index", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_start", "_at"))


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sums of the entries of ``x``, added up per batch first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.asarray(batch.column(0).flatten()).reshape(len(batch), -1)
                totals = [sum(map(int, column)) for column in x.T] if np.abs(x).max() > 1 << 40 else x.sum(axis=0).tolist()
                yield pa.RecordBatch.from_pydict({"n": [len(batch)] * len(totals), "place": list(range(len(totals))), "total": list(map(str, totals))})

    parts = rows.select("x").mapInArrow(run, "n long, place long, total string")
    found = parts.groupBy("place").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("place").collect()
    return (found[0][1] if found else 0), [int(row[2]) for row in found]


def _matrix(rows: DataFrame, centre: list[float], width: int) -> BlockMatrix:
    """Centred rows as a matrix of blocks; each block holds all entries of its rows."""
    means = F.lit(centre)
    centred = rows.select("index", array_to_vector(F.zip_with("x", means, lambda a, b: a - b)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"))
    return matrix.toBlockMatrix(max(1, _BLOCK_ENTRIES // width), width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, with the rows' blocks shared out among tasks.

    The splits come from the number of blocks, so a task multiplies a few
    blocks whatever the number of rows.
    """
    splits = max(1, -(-matrix.numRows() // (4 * matrix.rowsPerBlock)))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    rows, columns = weights.shape
    local = Matrices.dense(rows, columns, weights.flatten(order="F").tolist())
    context = matrix.blocks.context
    return matrix.multiply(BlockMatrix(context.parallelize([((0, 0), local)], 1), rows, columns))


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening, float]:
    """Project vectors on their leading components, each scaled to variance 1.

    Returns the rows of ``vectors`` with ``x`` (the vector in grid steps) and
    ``whitened`` (an array, one value per component), the fitted model, and how
    far the covariance of the whitened distinct vectors is from the identity.

    Every distinct vector counts once in means and covariance.  Rows whose
    vector is null or empty, or holds a null or non-finite entry, are dropped.
    All others must be of one length, or a ValueError is raised.  Components
    without variance are left out, so vectors that are all equal, and an empty
    table, give empty arrays.  Columns named ``x``, ``whitened`` or ``index``
    are replaced.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = _numbered(on_grid(vectors, vector).drop("whitened", "index"), "vectors")
    lengths = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} entries")
    width = lengths[0]
    fit = _numbered(rows.select("x").distinct(), "distinct-vectors")
    count, sums = _sums(fit)
    nothing = rows.drop("index").withColumn("whitened", F.array().cast("array<double>"))
    if count < 2:
        return nothing, Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0), 0.0
    centre = [s / count for s in sums]
    fitted = _matrix(fit, centre, width)
    covariance = _scatter(fitted) / count
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > values.max() * _RANK_TOLERANCE][:components]
    model = Whitening(count, sums, directions[:, order], values[order], float(np.trace(covariance)))
    weights = model.components / np.sqrt(model.eigenvalues)
    identity_error = float(np.abs(_scatter(_project(fitted, weights)) / count - np.eye(len(order))).max())

    projected = callMLlibFunc("getIndexedRows", _project(_matrix(rows, centre, width), weights).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = projected.select("index", vector_to_array("vector").alias("whitened"))
    return rows.join(projected, "index", "left").drop("index"), model, identity_error


def squared_deviation(x: Column, count: int, sums: list[int]) -> Column:
    """Sum over all entries of (count times entry minus sum) squared, exactly; null beyond 64 bits."""
    totals = F.array(*[F.lit(s).cast("long") for s in sums])
    apart = F.zip_with(x, totals, lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(count).cast("long")), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
