"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are one tall matrix whose rows lie in many tasks. Each pass
sums the small Gram matrix of its rows, after triangular solves with the factors
found so far, and a Cholesky factor of that sum is the next one: the rows come
out closer to orthonormal every time. A small shift keeps the factor defined
when directions are missing or nearly so. The product R of all factors has the
singular values and right singular vectors of the whole matrix, hence the
principal components, at an accuracy that the Gram matrix alone can't give.

Vectors count in units of 1/1024, rounded down, so sums and squared deviations
are exact whole numbers. Driver and tasks hold a few matrices of the vectors'
length, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units to one, and what is added so that usual values are positive.
SCALE, OFFSET = 1024, 100_000
#: Entries beyond this size count as not finite: their whole numbers would not fit.
LARGEST = float(1 << 32)
#: Passes that make the rows orthonormal to rounding; a component of a smaller share of the variance than LEAST has none.
PASSES, LEAST = 3, 1e-20
#: Rows that a task turns into a matrix at once.
ROWS = 8192


class Whitening(NamedTuple):
    """Sums of whole-number vectors, their count, and the components as columns with their variances."""

    total: np.ndarray
    count: int
    directions: np.ndarray
    variances: np.ndarray
    variance: float


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A matrix of whole numbers from equally long vectors."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1) + OFFSET


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for lo in range(0, len(batch), ROWS):
            part = batch.slice(lo, ROWS)
            yield part, whole_numbers(part.column("vector"))


def _matrix_sum(rows: DataFrame, per_block, kind: str) -> np.ndarray:
    """Sum of the matrices that ``per_block`` makes of the whole-number rows, added up line by line in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            part = per_block(x)
            total = part if total is None else total + part
        if total is not None:
            line = np.repeat(np.arange(len(total)), total.shape[1])
            place = np.tile(np.arange(total.shape[1]), len(total))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (line, place, total.ravel())], names=["line", "place", "value"])

    cells = rows.mapInArrow(run, f"line long, place long, value {kind}").groupBy("line", "place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells["line"].max() + 1, cells["place"].max() + 1), np.int64 if kind == "long" else np.float64)
    out[cells["line"], cells["place"]] = cells["value"]
    return out


def fit(rows: DataFrame) -> Whitening | None:
    """Components of the finite, equally long vectors in ``vector``; None if there are none."""
    if rows.isEmpty():
        return None
    sums = _matrix_sum(rows, lambda x: np.append(x.sum(axis=0), len(x))[None], "long")[0]
    total, n = sums[:-1], int(sums[-1])
    mean = total / n
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        out = (x - mean).T
        for factor in factors:
            out = np.linalg.solve(factor.T, out)
        return out

    product = np.eye(len(total))
    for _ in range(PASSES):
        gram = _matrix_sum(rows, lambda x: (q := orthogonalised(x)) @ q.T, "double")
        size = np.trace(gram)
        if size == 0:
            break
        # Rounding errors of the sum stay below this multiple of its size.
        shift = 11 * (n * len(total) + len(total) * (len(total) + 1)) * np.finfo(float).eps / 2 * size if not factors else 1e-14 * size
        factors.append(np.linalg.cholesky((gram + gram.T) / 2 + min(shift, size) * np.eye(len(total))).T)
        product = factors[-1] @ product
    if not factors:
        return Whitening(total, n, np.zeros((len(total), 0)), np.zeros(0), 0.0)
    _, singular, directions = np.linalg.svd(product)
    variances = singular**2 / n
    there = variances > LEAST * variances.sum()
    return Whitening(total, n, directions[there].T, variances[there], float(variances.sum()))


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int] | np.ndarray:
    """Exact sums over dimensions of (count * x - total) squared."""
    if len(x) and float(np.abs(x).max()) * model.count >= 2.0**62:
        x = x.astype(object)
    apart = x * model.count - model.total
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2.0**62:
        return (apart * apart).sum(axis=1)
    return [sum(int(v) ** 2 for v in row) for row in apart]


def whiten(
    vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every usable vector on the first ``components`` principal components, each scaled to variance one.

    Vectors that are null or hold a null, NaN or infinite entry are left out, and
    so are those of another length than most. Repeated rows count, and are
    returned, as often as they come. Returns a row for each vector and component:
    the id column, ``component`` from 1 by falling variance, ``n`` (vectors),
    ``deviation`` (the exact sum of (n * x - S)² over dimensions, for whole
    numbers x and their sums S), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of all
    whitened vectors is from the identity). Components without variance can't be
    scaled and have no rows. A deviation too large for 64 bits is an error.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(finite(F.col("vector")) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    schema = "id long, component int, n long, deviation long, whitened double, explained double"
    model = fit(rows)
    k = min(components, len(model.variances)) if model else 0
    error = 0.0
    if k:
        scaled = model.directions[:, :k] / np.sqrt(model.variances[:k])
        mean = model.total / model.count

        def products(x: np.ndarray) -> np.ndarray:
            w = np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
            return w.T @ w

        seen = _matrix_sum(rows, products, "double") / model.count
        error = float(np.abs(seen[:k, :k] - np.outer(seen[k, :k], seen[k, :k]) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches) if k else ():
            columns = [
                part.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, model.count)),
                pa.array(squared_deviations(x, model), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(model.variances[:k] / model.variance, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col).withColumn("identity_error", F.lit(error))
