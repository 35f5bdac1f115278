"""Column helpers shared by the operators."""

from __future__ import annotations

import ctypes
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F


def computed_once(value: Column) -> Column:
    """``value``, evaluated once per row however often later steps use it.

    The optimizer copies an expensive expression into each filter and field
    access that refers to it, but never through a generator.
    """
    return F.explode(F.array(value))


def bounded_batches(spark: SparkSession, rows: int = 1000, size: int = 8 << 20) -> None:
    """Send at most ``rows`` texts, of about ``size`` bytes, at once to Python
    workers of this session; a longer text goes alone.

    Spark's default of 10,000 rows of any size suits narrow rows; whole texts
    would take hundreds of megabytes in every worker.
    """
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(records)) <= rows:
        spark.conf.set(records, rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers stay for later tasks, and what an idle one still holds adds
    to what the workers of the next stage need.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # not every C library has it
        ctypes.CDLL(None).malloc_trim(0)
