"""Running a batch job with all its outputs: result rows, wire records, quarantine."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import distinct_records
from ..session import new_run_dir
from ..sources.feeds import SPOKE_FEEDS, read_feed
from ..sources.sinks import write_partitioned, write_table, write_wire_records
from .feeds import rejects_of
from .profile import channel_profile, profile_wire
from .throughput import link_throughput, throughput_wire


def run_job(spark: SparkSession, data_dir: str, out_dir: str, job: Callable[[SparkSession, str], DataFrame],
            wire_of: Callable[[DataFrame], DataFrame], feeds: tuple[str, ...]) -> DataFrame:
    """Write ``job``'s rows, their wire records and the unusable records of its ``feeds`` below ``out_dir``.

    Returns the rows as written. Wire records are taken from them, so the job runs once.
    """
    rows = job(spark, data_dir)
    write_table(rows, f"{out_dir}/rows")
    written = spark.read.schema(rows.schema).parquet(f"{out_dir}/rows")
    write_wire_records(wire_of(written), f"{out_dir}/wire")
    rejects = reduce(DataFrame.unionByName, [rejects_of(read_feed(spark, data_dir, f), f) for f in feeds])
    write_partitioned(distinct_records(rejects), f"{out_dir}/quarantine", ["topic", "reason"])
    return written


def run_link_throughput(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link throughput with its wire records and quarantine, by default in a fresh folder."""
    return run_job(spark, data_dir, out_dir or new_run_dir(spark, "link_throughput"), link_throughput, throughput_wire, ("counter_feed",))


def run_channel_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, total: str = "sum") -> DataFrame:
    """Channel-group profiles with their wire records and quarantine, by default in a fresh folder."""
    return run_job(spark, data_dir, out_dir or new_run_dir(spark, "channel_profile"),
                   lambda spark, data_dir: channel_profile(spark, data_dir, total), profile_wire, SPOKE_FEEDS)


def run_channel_profile_first_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with the capacity total of earlier deployments (see ``channel_profile_first_total``)."""
    return run_channel_profile(spark, data_dir, total="first")
