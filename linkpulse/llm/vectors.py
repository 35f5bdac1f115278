"""Embedding columns as exact integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LARGEST = 1 << 24


def integer_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """``floor(scale * component)`` of every usable vector, and their dimension.

    Columns: ``row``, a struct of all input columns but ``vector`` (so that no
    name can clash), and ``x array<int>``. A vector is usable if it has
    components, none of them null, NaN or infinite. If lengths differ, the
    vector with the smallest id sets the dimension and others are left out.
    The dimension is 0 if no vector is usable. A scaled component of
    ``LARGEST`` or more raises an error, as its squares would overflow.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    # NaN counts as greater than infinity, and a null leaves the test undecided.
    finite = F.forall("v", lambda c: F.abs(c) < float("inf")) & (F.size("v") > 0)
    usable = rows.select(F.struct(*others).alias("row"), F.col(f"`{vector}`").alias("v")).where(finite)
    first = usable.agg(F.min_by(F.size("v"), F.struct(F.col(f"row.`{vec_id}`").isNull(), F.col(f"row.`{vec_id}`"), "v")))
    dimension = first.first()[0] or 0
    too_large = F.raise_error(F.lit(f"a vector component reaches {LARGEST} / {scale}")).cast("double")
    x = F.transform("v", lambda c: F.floor(
        F.when(F.abs(c) < LARGEST / scale, c.cast("double") * scale).otherwise(too_large)).cast("int"))
    return usable.where(F.size("v") == dimension).select("row", x.alias("x")), dimension


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists, all ``width`` long, as an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices, exact at any size."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:  # every partial sum is a whole number that a double holds
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b if largest < 1 << 63 else a.astype(object) @ b.astype(object)
