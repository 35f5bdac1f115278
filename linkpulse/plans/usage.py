"""Bytes carried per link and traffic class, for usage reports and billing,
and how they compare with the bandwidth profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.json_fields import field, number
from ..functions.rates import floor_time, time_bucket
from ..operators.scans import asof_latest, previous_row
from ..operators.validation import accepted, keep_where
from ..sources.feeds import read_feed, read_table
from .counters import SAMPLE_ORDER, counter_bucket_seconds
from .profile import profile_links, site_bucket_seconds

#: Readings farther apart belong to different sampling sessions.
SESSION_SECONDS = 60
#: ``link-trafficClass-direction-``; only the link may hold hyphens.
SERIES_KEY = r"(?s)^(.*)-([^-]*)-([^-]*)-$"


def link_usage_hourly(spark: SparkSession, data_dir: str, bucket_seconds: int | None = None) -> DataFrame:
    """Bytes and measured seconds per site, link, class, direction and UTC hour.

    Only readings that are numbers, or text holding one, and not negative take
    part; others are skipped, as a zero would look like a restart. A falling
    count adds nothing.
    """
    bucket_seconds = bucket_seconds or counter_bucket_seconds(spark, data_dir)
    samples = accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed").select(
        "key", *SAMPLE_ORDER, number(field(F.col("payload"), "bytes")).alias("bytes"))
    readings = keep_where(samples, F.col("bytes") >= 0)
    steps = previous_row(readings, ["key"], SAMPLE_ORDER, ["ts", "bytes"], "prev", time_bucket(F.col("ts"), bucket_seconds),
                         distinct_on=["partition", "offset"])
    seconds = (F.unix_micros("ts") - F.unix_micros("prev.ts")) / F.lit(1e6)
    labels = [F.when(F.col("key").rlike(SERIES_KEY), F.regexp_extract("key", SERIES_KEY, i)).alias(name)
              for i, name in enumerate(("link", "trafficClass", "direction"), start=1)]
    usage = (steps.where(seconds <= SESSION_SECONDS)
             .groupBy("key", floor_time(F.col("ts"), 3600).alias("hour"))
             .agg(F.sum(F.greatest(F.col("bytes") - F.col("prev.bytes"), F.lit(0.0))).alias("bytes"), F.sum(seconds).alias("seconds"))
             .select(*labels, "hour", "bytes", "seconds")
             .groupBy("link", "trafficClass", "direction", "hour").agg(F.sum("bytes").alias("bytes"), F.sum("seconds").alias("seconds")))
    sites = read_table(spark, data_dir, "site_links").select("link", "spoke")
    return usage.join(sites, "link", "left").select("spoke", "link", "trafficClass", "direction", "hour", "bytes", "seconds")


def class_share_vs_weight(spark: SparkSession, data_dir: str, bucket_seconds: int | None = None) -> DataFrame:
    """The share of its link's traffic that a class used in an hour, beside the
    share that the profile in force at the start of the hour grants it.

    ``granted_share`` is NULL without a profile for the link, without the class
    in it, or if its weights are undefined or add up to 0.
    """
    bucket_seconds = bucket_seconds or site_bucket_seconds(spark, data_dir)
    used = link_usage_hourly(spark, data_dir).where(F.col("link").isNotNull() & (F.col("bytes") > 0))
    # At most a few classes per link, direction and hour.
    total = F.sum("bytes").over(Window.partitionBy("link", "direction", "hour"))
    used = used.select("link", "trafficClass", "direction", "hour", "bytes", (F.col("bytes") / total).alias("used_share"),
                       F.col("hour").alias("ts"), F.lit(1).alias("rank"))
    groups = profile_links(spark, data_dir, bucket_seconds=bucket_seconds).where(F.col("has_capacity") & F.col("link").isNotNull())
    groups = groups.select("link", "ts", F.lit(0).alias("rank"), "partition", "offset", "link_pos", "members")
    found = asof_latest(used, groups, ["link"], ["ts", "rank", "partition", "offset", "link_pos"], F.col("members"), "granted",
                        lambda df: time_bucket(F.col("ts"), bucket_seconds))

    def weight(members):
        return F.aggregate(members, F.lit(0.0), lambda total, m: total + m["weight"])

    own = F.filter("granted", lambda m: m["chan_name"] == F.col("trafficClass"))
    share = F.when((F.size(own) > 0) & (weight(F.col("granted")) != 0), weight(own) / weight(F.col("granted")))
    return found.select("link", "trafficClass", "direction", "hour", "bytes", "used_share", share.alias("granted_share"))
