"""Sinks: partitioned table files and keyed wire records.

File output goes through Spark's committer, so a failed or retried task
leaves no partial files; the jobs write each run to a new folder or replace
only the partitions they computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet files partitioned by ``partition_by``."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_wire_records(df: DataFrame, path: str, key: str = "wire_key",
                       value: str = "wire_value", fmt: str = "json") -> None:
    """Write keyed records (string key, JSON text value) as files; the same
    two columns are what a Kafka sink takes as ``key`` and ``value``."""
    df.select(F.col(key).alias("key"), F.col(value).alias("value")).write.mode("overwrite").format(fmt).save(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Send published records (``topic``, ``record_key``, ``value``) to their Kafka topics.

    Needs the Spark Kafka connector on the classpath.
    """
    (records.select("topic", F.col("record_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).options(**(options or {})).save())
