"""Result tables kept as folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table below the checkpoint root and read it back,
    cutting the lineage of long plans."""
    path = new_run_dir(spark, job) + "/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever Spark can reach."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there, there.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    there, files = _located(spark, path)
    return files.exists(there)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    there, files = _located(spark, path)
    files.delete(there, True)
