"""Feed and table readers.

Every feed arrives as message-bus records with one envelope:
``key, value, topic, partition, offset, ts`` and, for the capacity, routes and
traffic feeds, the sending ``spoke``. A record is identified by
``(topic, partition, offset)``; delivery is at-least-once, so exact copies may
appear. Tables are stored one Parquet dataset per name below a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

ENVELOPE_DDL = "key string, value string, topic string, partition int, offset bigint, ts timestamp"
SPOKE_ENVELOPE_DDL = ENVELOPE_DDL + ", spoke string"

# Feed table name -> topic it carries, as named by the sending devices.
FEED_TOPICS = {
    "alarm_feed": "alarms",
    "counter_feed": "throughput",
    "capacity_feed": "operational_scpc",
    "route_feed": "wan_op_db",
    "traffic_feed": "traffic",
}
SPOKE_FEEDS = ("capacity_feed", "route_feed", "traffic_feed")
RECORD_ID = ("topic", "partition", "offset")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def feed_schema(feed: str) -> str:
    return SPOKE_ENVELOPE_DDL if feed in SPOKE_FEEDS else ENVELOPE_DDL


def _accept_repeated_fields(spark: SparkSession) -> None:
    """Parse JSON objects that repeat a field, the last one winning, as other JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed table with its envelope schema (no inference)."""
    _accept_repeated_fields(spark)
    return spark.read.schema(feed_schema(feed)).parquet(table_path(data_dir, feed))


def read_feed_stream(spark: SparkSession, path: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed folder (or a single feed file) as a file stream.

    New files dropped into the folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    _accept_repeated_fields(spark)
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        # A file stream treats a plain path as its folder; a one-file glob
        # lets a single Parquet file serve as the stream's whole input.
        reader = reader.option("basePath", os.path.dirname(local))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                           starting_offsets: str = "latest",
                           max_offsets_per_trigger: int | None = None,
                           spoke_header: str | None = "spoke",
                           options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to feed topics on Kafka and expose the common envelope.

    A new job starts at the latest offsets, as the devices' consumers do.
    The sending site is taken from the record header ``spoke_header`` (NULL
    when absent). Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", str(spoke_header is not None).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    if spoke_header is not None:
        named = F.filter("headers", lambda h: h["key"] == F.lit(spoke_header))
        spoke = F.try_element_at(named, F.lit(-1))["value"].cast("string")
    else:
        spoke = F.lit(None).cast("string")
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("ts"),
        spoke.alias("spoke"))


def with_spoke(df: DataFrame) -> DataFrame:
    """Add a null ``spoke`` to feeds that do not carry one."""
    return df if "spoke" in df.columns else df.withColumn("spoke", F.lit(None).cast("string"))
