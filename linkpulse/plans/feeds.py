"""Feed hygiene: quarantine, de-duplication, completeness, lateness, archive.

These jobs look at the raw envelopes of all five feeds. Record ids
``(topic, partition, offset)`` are unique per record and spread evenly, so
shuffles keyed on them do not suffer from hot record keys or hot sites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.rates import floor_time
from ..operators.records import distinct_records
from ..operators.scans import scan_before
from ..operators.validation import rejected
from ..session import new_run_dir
from ..sources.feeds import FEED_TOPICS, read_feed, with_spoke
from ..sources.sinks import write_partitioned, write_table

OFFSET_BUCKET = 1 << 16


def rejects_of(envelope: DataFrame, feed: str) -> DataFrame:
    """Unusable records of one feed with their raw key, value and reason."""
    return rejected(envelope, feed).select(
        "topic", "partition", "offset", "key", "value", F.col("reject_reason").alias("reason"))


def all_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records of all feeds, each record once.

    Only rejected rows reach the de-duplication shuffle.
    """
    parts = [rejects_of(read_feed(spark, data_dir, feed), feed) for feed in FEED_TOPICS]
    return distinct_records(reduce(DataFrame.unionByName, parts))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_rejects(spark, data_dir).select("topic", "partition", "offset", "reason")


def run_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write every rejected record, raw key and value included, partitioned
    by topic and reason."""
    path = f"{out_dir}/quarantine"
    write_partitioned(all_rejects(spark, data_dir), path, ["topic", "reason"])
    return path


def feed_rejects_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejects into a fresh folder and read them back."""
    path = run_quarantine(spark, data_dir, new_run_dir(spark, "quarantine"))
    # A schema of its own lets a quarantine without any reject be read too.
    written = spark.read.schema("topic string, partition int, offset long, reason string").parquet(path)
    return written.select("topic", "partition", "offset", "reason")


def all_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five feeds as one envelope (``spoke`` NULL where not carried)."""
    return reduce(DataFrame.unionByName,
                  [with_spoke(read_feed(spark, data_dir, feed)) for feed in FEED_TOPICS])


def dedup_counter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter feed with every redelivered copy removed."""
    return distinct_records(read_feed(spark, data_dir, "counter_feed")) \
        .withColumnRenamed("key", "record_key")


def dedup_counter_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated counter feed as a table and read it back."""
    path = new_run_dir(spark, "dedup_counter_feed") + "/table"
    write_table(dedup_counter_feed(spark, data_dir), path)
    return spark.read.parquet(path)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition: offset range, distinct records, never-seen offsets
    and redelivered copies."""
    env = all_envelopes(spark, data_dir).select("topic", "partition", "offset")
    return (env.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("offset").alias("records"), F.count("*").alias("rows"))
            .select("topic", "partition", "first_offset", "last_offset", "records",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("rows") - F.col("records")).alias("copies")))


def late_arrivals(spark: SparkSession, data_dir: str, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records that arrived after a newer record of their partition.

    The greatest earlier timestamp is a running maximum along offsets,
    computed by a bucketed scan over offset ranges so that a partition with
    most of the records still spreads over many tasks.
    """
    env = all_envelopes(spark, data_dir).select("topic", "partition", "offset", "ts")
    bucket = F.floor(F.col("offset") / F.lit(offset_bucket))
    scanned = scan_before(env, ["topic", "partition"], ["offset"], F.col("ts"), "newest_before",
                          bucket, how="max", inclusive=False, distinct_on=["offset"])
    lateness_us = F.unix_micros(F.col("newest_before")) - F.unix_micros(F.col("ts"))
    return (scanned.where(F.col("newest_before") > F.col("ts"))
            .select("topic", "partition", "offset", "ts",
                    F.floor(lateness_us / F.lit(1000)).cast("bigint").alias("lateness_ms")))


ARCHIVE_PARTITIONS = ["topic", "hour_utc"]


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed records, each once, with their UTC hour."""
    env = distinct_records(all_envelopes(spark, data_dir))
    hour = floor_time(F.col("ts"), 3600)
    return env.select(F.col("key").alias("record_key"), "value", "topic", "partition", "offset",
                      "ts", "spoke", hour.alias("hour"),
                      F.date_format(hour, "yyyy-MM-dd'T'HH").alias("hour_utc"))


def append_to_archive(spark: SparkSession, rows: DataFrame, archive_path: str) -> None:
    """Append the records the archive does not hold yet.

    Records are compared by topic, hour and id, so re-running on the same input
    adds nothing and late records land in their own hour.
    """
    try:
        existing = spark.read.parquet(archive_path).select(
            *[F.col(c).cast("string").alias(c) for c in ARCHIVE_PARTITIONS], "partition", "offset")
    except Exception as exc:  # no archive yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    new_rows = rows if existing is None else rows.join(
        existing, [*ARCHIVE_PARTITIONS, "partition", "offset"], "left_anti")
    new_rows.write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(archive_path)


def feed_archive(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Land the five feeds in a topic/hour partitioned archive and read it back."""
    path = archive_path or new_run_dir(spark, "feed_archive") + "/archive"
    append_to_archive(spark, archive_rows(spark, data_dir), path)
    return spark.read.parquet(path).select("record_key", "value", "topic", "partition", "offset",
                                           "ts", "spoke", "hour")
