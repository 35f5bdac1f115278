"""Decoding accepted feed records into typed rows.

Input is a feed envelope that already passed validation and carries its
parsed ``payload`` (VARIANT). Output columns are plain Spark types; nested
messages stay nested (arrays of structs) so that one message remains one row
until a job needs it unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.cache import per_context
from ..functions.json_fields import (as_array, as_boolean, as_integer, as_string, code_text,
                                     field, lenient_double, parse_number_texts)

def _payload():
    return F.col("payload")

CAPACITY_ENTRY = "struct<linkname:string,rate:double>"
ROUTE_LINK = "struct<link:string,dscps:array<string>>"
TRAFFIC_CLASS = "struct<name:string,cir:double,mir:double,expression:string>"


def decode_alarms(df: DataFrame) -> DataFrame:
    """Alarm payload fields, each the string as sent (NULL if absent, null or
    not a string) and ``suppress`` as a boolean."""
    return df.select("key", "value", "partition", "offset", "ts", *_alarm_columns())


@per_context
def _alarm_columns() -> tuple:
    P = _payload()
    return (
        as_string(field(P, "id")).alias("alarm_id"),
        as_string(field(P, "source")).alias("source"),
        as_string(field(P, "name")).alias("name"),
        as_string(field(P, "severity")).alias("severity"),
        as_string(field(P, "time")).alias("event_time"),
        as_string(field(P, "time-zone")).alias("time_zone"),
        as_string(field(P, "message")).alias("message"),
        as_boolean(field(P, "suppress")).alias("suppress"),
    )


def decode_counters(df: DataFrame) -> DataFrame:
    """Counter samples: labels as sent and the cumulative byte count."""
    return df.select("key", "partition", "offset", "ts", *_counter_columns())


@per_context
def _counter_columns() -> tuple:
    P = _payload()
    return (
        as_string(field(P, "trafficClass")).alias("trafficClass"),
        as_string(field(P, "link")).alias("link"),
        as_string(field(P, "direction")).alias("direction"),
        as_string(field(P, "timestamp")).alias("payload_time"),
        lenient_double(field(P, "bytes")).alias("bytes"),
    )


def decode_capacity(df: DataFrame) -> DataFrame:
    """Capacity snapshots: one row per message with its entries in order."""
    return df.select("spoke", "partition", "offset", "ts", _capacity_entries())


@per_context
def _capacity_entries() -> Column:
    P = _payload()
    entries = F.transform(
        as_array(P),
        lambda e: F.struct(as_string(field(e, "linkname")).alias("linkname"),
                           lenient_double(field(e, "avaiableIPrate")).alias("rate")))
    return entries.cast(f"array<{CAPACITY_ENTRY}>").alias("entries")


def decode_routes(df: DataFrame) -> DataFrame:
    """Route messages: sequence number and per-link service codes as text.

    A message whose ``links`` is null names no link (empty array).
    """
    return (df.withColumn("number_texts", parse_number_texts(F.col("value")))
            .select("spoke", "partition", "offset", "ts", *_route_columns()))


@per_context
def _route_columns() -> tuple:
    P, texts = _payload(), F.col("number_texts")

    def codes(entry, place):
        written = as_array(field(F.get(as_array(field(texts, "links")), place), "dscp_value"))
        return F.transform(as_array(field(entry, "dscp_value")), lambda c, i: code_text(c, F.get(written, i)))

    links = F.transform(
        as_array(field(P, "links")),
        lambda e, i: F.struct(as_string(field(e, "key")).alias("link"), codes(e, i).alias("dscps")))
    return (as_integer(field(P, "seq")).alias("seq"),
            F.coalesce(links, F.array()).cast(f"array<{ROUTE_LINK}>").alias("links"))


def decode_traffic(df: DataFrame) -> DataFrame:
    """Traffic messages: per link entry its classes (rates in Mbit/s), in order."""
    return df.select("spoke", "partition", "offset", "ts", _traffic_links())


@per_context
def _traffic_links() -> Column:
    P = _payload()

    def klass(c):
        return F.struct(as_string(field(c, "name")).alias("name"),
                        lenient_double(field(c, "cir")).alias("cir"),
                        lenient_double(field(c, "mir")).alias("mir"),
                        as_string(field(c, "expression")).alias("expression"))

    links = F.transform(
        as_array(P),
        lambda e: F.struct(as_string(field(e, "link")).alias("link"),
                           F.transform(as_array(field(e, "trafficclass")), klass).alias("classes")))
    return links.cast(f"array<struct<link:string,classes:array<{TRAFFIC_CLASS}>>>").alias("links")


def _explode_positions(df: DataFrame, array_col: str, pos: str, elem: str) -> DataFrame:
    """One row per element of ``array_col`` with its 0-based position.

    The outer explode plus a filter on the generated position selects the
    same rows as a plain explode, but keeps Spark from inferring a filter on
    the array and pushing it below the projection that parses the payload,
    which would parse every payload twice.
    """
    others = [c for c in df.columns if c != array_col]
    return (df.select(*others, F.posexplode_outer(array_col).alias(pos, elem))
            .where(F.col(pos).isNotNull()))


def capacity_entry_rows(capacity: DataFrame) -> DataFrame:
    """One row per entry of each snapshot; an empty snapshot gives no row."""
    return _explode_positions(capacity.select("spoke", "partition", "offset", "ts", "entries"),
                              "entries", "pos", "entry") \
        .select("spoke", "partition", "offset", "ts", "pos",
                F.col("entry.linkname").alias("linkname"), F.col("entry.rate").alias("rate"))


def route_entry_rows(routes: DataFrame) -> DataFrame:
    """One row per links entry of each route message, codes kept in order."""
    return _explode_positions(routes.select("spoke", "partition", "offset", "ts", "seq", "links"),
                              "links", "pos", "entry") \
        .select("spoke", "partition", "offset", "ts", "seq", "pos",
                F.col("entry.link").alias("link"), F.col("entry.dscps").alias("dscps"))


def traffic_link_rows(traffic: DataFrame) -> DataFrame:
    """One row per link entry of each traffic message, with its classes."""
    return _explode_positions(traffic.select("spoke", "partition", "offset", "ts", "links"),
                              "links", "link_pos", "entry") \
        .select("spoke", "partition", "offset", "ts", "link_pos",
                F.col("entry.link").alias("link"), F.col("entry.classes").alias("classes"))


def traffic_class_rows(traffic: DataFrame) -> DataFrame:
    """One row per class of each link entry; a link without classes gives one
    row with NULL class fields."""
    return traffic_link_rows(traffic) \
        .select("spoke", "partition", "offset", "ts", "link_pos", "link",
                F.posexplode_outer("classes").alias("class_pos", "c")) \
        .select("spoke", "partition", "offset", "ts", "link_pos", "link", "class_pos",
                F.col("c.name").alias("name"), F.col("c.cir").alias("cir"),
                F.col("c.mir").alias("mir"), F.col("c.expression").alias("expression"))
