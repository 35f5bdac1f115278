"""Link registry coverage: registered links against the links the feeds name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.decode import (capacity_entry_rows, decode_capacity, decode_counters, decode_routes,
                                decode_traffic, route_entry_rows, traffic_link_rows)
from ..operators.validation import accepted
from ..sources.feeds import read_feed, read_table

SOURCES = ("in_registry", "in_counters", "in_capacity", "in_routes", "in_traffic")


def _names(df: DataFrame, column: str, source: str) -> DataFrame:
    flags = [F.lit(s == source).alias(s) for s in SOURCES]
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("link"), *flags)


def link_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link name seen in the registry or any feed, exact text, with
    where it appears. Copies do not change a set of names, so no
    de-duplication is needed; each source contributes its distinct names
    through a partial aggregate before the shuffle."""
    counters = decode_counters(accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed"))
    capacity = capacity_entry_rows(decode_capacity(accepted(read_feed(spark, data_dir, "capacity_feed"),
                                                            "capacity_feed")))
    routes = route_entry_rows(decode_routes(accepted(read_feed(spark, data_dir, "route_feed"), "route_feed")))
    traffic = traffic_link_rows(decode_traffic(accepted(read_feed(spark, data_dir, "traffic_feed"),
                                                        "traffic_feed")))
    parts = [
        _names(read_table(spark, data_dir, "site_links"), "link", "in_registry"),
        _names(counters, "link", "in_counters"),
        _names(capacity, "linkname", "in_capacity"),
        _names(routes, "link", "in_routes"),
        _names(traffic, "link", "in_traffic"),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("link")
            .agg(*[F.max(s).alias(s) for s in SOURCES]))
