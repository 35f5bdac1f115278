"""Embedding whitening: decorrelated components of unit variance.

The covariance of all distinct vectors is factored by a Cholesky decomposition
with pivoting, and one-sided Jacobi rotations make the columns of the
triangular factor orthogonal. The squared lengths of the rotated columns are
the eigenvalues, the columns of length one the components. Working on the
factor keeps small eigenvalues accurate, and the pivots show the rank.

Sums and products are taken over whole numbers, so the covariance is exact
before it is factored, whatever the number of vectors. Only these sums, whose
size depends on the dimension alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from ..sources.tables import materialize
from .columns import release_memory
from .vectors import integer_vectors, lists, matrix, product

SCALE, COMPONENTS = 256, 4


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors."""
    n: int
    centre: np.ndarray
    """Whole numbers near the mean, taken off before anything is multiplied."""
    rest: list[int]
    """Sums of the vectors per component after that."""
    eigenvalues: np.ndarray
    components: np.ndarray
    """One unit vector per row, by falling eigenvalue."""
    trace: float


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a``; it has as many columns as ``a`` has rank.

    Sorted by pivots, the rows of ``l`` form a lower triangle.
    """
    left = np.diag(a).copy()
    least = len(a) * np.finfo(float).eps * left.max(initial=0)
    factor, open_rows = np.zeros_like(a), np.ones(len(a), dtype=bool)
    for k in range(len(a)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[open_rows, k] = column[open_rows]
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        open_rows[pivot], left[pivot] = False, 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal (one-sided Jacobi).

    Each step rotates disjoint pairs of columns at once; a sweep meets all pairs.
    """
    w = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    places = np.arange(w.shape[1])
    half = len(places) // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(max(1, len(places) - 1)):
            p, q = places[:half], places[half:][::-1]
            a, b, c = (w[:, p] ** 2).sum(0), (w[:, q] ** 2).sum(0), (w[:, p] * w[:, q]).sum(0)
            scale = np.sqrt(a * b)
            turn = np.abs(c) > np.finfo(float).eps * scale
            largest = max(largest, (np.abs(c[turn]) / scale[turn]).max(initial=0))
            zeta = (b - a) / np.where(turn, 2 * c, 1)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, t)
            w[:, p], w[:, q] = cos * (w[:, p] - t * w[:, q]), cos * (w[:, q] + t * w[:, p])
            places[1:] = np.roll(places[1:], 1)
        if largest < len(w) * np.finfo(float).eps:
            break
    return w[:, :factor.shape[1]]


def _sums(x: DataFrame, dimension: int, centre: np.ndarray | None) -> np.ndarray:
    """Sums of the vectors, or with a centre, of the products of what is left of them without it."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 1 if centre is None else dimension
        total = np.zeros((rows, dimension), object)
        for batch in batches:
            values = matrix(batch["x"], dimension)
            left = np.ones((1, len(values)), np.int64) if centre is None else (values - centre).T
            total = total + product(left, values if centre is None else values - centre)
        at, = np.nonzero(np.triu(np.ones(total.shape)).ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array([Decimal(int(v)) for v in total.ravel()[at]], type=pa.decimal128(38, 0))], names=["at", "total"])
        release_memory()

    rows = x.mapInArrow(partial, "at long, total decimal(38,0)").groupBy("at").agg(F.sum("total")).collect()
    total = np.zeros((1 if centre is None else dimension) * dimension, object)
    for at, value in rows:
        total[at] = int(value)
    return total.reshape(-1, dimension)


def fit(distinct: DataFrame, dimension: int) -> Whitening:
    """Learn the whitening from distinct integer vectors (``x``)."""
    n = distinct.count()
    sums = _sums(distinct, dimension, None)[0]
    centre = np.array([int(s) // n for s in sums], dtype=np.int64)
    rest = [int(s) - n * int(c) for s, c in zip(sums, centre)]
    upper = _sums(distinct, dimension, centre)
    covariance = np.empty((dimension, dimension))
    for i in range(dimension):
        for j in range(i, dimension):
            # Whole numbers until the one division, which takes the rest of the mean off exactly.
            covariance[i, j] = covariance[j, i] = (n * upper[i, j] - rest[i] * rest[j]) / (n * n)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns ** 2).sum(0)
    order = np.argsort(-eigenvalues)
    columns, eigenvalues = columns[:, order], eigenvalues[order]
    return Whitening(n, centre, rest, eigenvalues, (columns / np.sqrt(eigenvalues)).T, float(np.trace(covariance)))


def _whitened(rows: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``rows`` with ``whitened array<double>`` and two sums for the distance from the mean."""
    dimension, mean = len(model.centre), np.array([r / model.n for r in model.rest])
    axes = (model.components[:components] / np.sqrt(model.eigenvalues[:components])[:, None]).T
    rest = np.array(model.rest, dtype=np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch["x"], dimension) - model.centre
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in others], lists((y - mean) @ axes), pa.array((y * y).sum(1)), pa.array(y @ rest)],
                names=[*others, "whitened", "squares", "products"])
        release_memory()

    others = [c for c in rows.columns if c != "x"]
    schema = StructType([rows.schema[c] for c in others]).add("whitened", ArrayType(DoubleType()))
    return rows.mapInArrow(project, schema.add("squares", LongType()).add("products", LongType()))


def identity_error(distinct: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    kept = min(components, len(model.eigenvalues))
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = _whitened(distinct, model, components).agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs])
    return max(abs(v - (i == j)) for v, (i, j) in zip(found.first(), pairs))


def whitened(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
             scale: int = SCALE) -> tuple[DataFrame, Whitening | None, float | None]:
    """Every usable vector projected on the strongest components, the model,
    and how far the result is from white (``identity_error``).

    Rows have ``row`` (all columns but the vector), ``whitened array<double>``
    and ``deviation decimal(38,0)``: the exact squared distance of n times the
    vector from the sum of all n distinct vectors, times ``scale`` each.

    Defined results: see ``integer_vectors`` for vectors that are left out.
    Copies count once in the model and are all projected. There are only as
    many components as the covariance has rank, so none for a single distinct
    vector. Without any component the result is empty and has no model.
    """
    spark = vectors.sparkSession
    rows, dimension = integer_vectors(vectors, vec_id, vector, scale)
    distinct = materialize(spark, rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, dimension) if dimension else None
    if model is None or not len(model.eigenvalues):
        nothing = rows.where(F.lit(False)).select("row", F.array().cast("array<double>").alias("whitened"),
                                                  F.lit(None).cast("decimal(38,0)").alias("deviation"))
        return nothing, None, None
    n, rest = model.n, sum(r * r for r in model.rest)

    def whole(value: int):
        return F.lit(Decimal(value)).cast("decimal(38,0)")

    deviation = (F.col("squares").cast("decimal(19,0)") * whole(n * n)
                 - F.col("products").cast("decimal(19,0)") * whole(2 * n) + whole(rest))
    found = _whitened(rows, model, components).select("row", "whitened", deviation.cast("decimal(38,0)").alias("deviation"))
    return found, model, identity_error(distinct, model, components)
