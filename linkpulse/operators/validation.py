"""Record validation: why a feed record cannot be used, if it cannot.

Each feed record gets at most one reason, the first that applies, in this
order: ``null_value``, ``not_json``, ``wrong_shape``, ``missing_field`` and,
for counters only, ``null_key``. A record with no reason is accepted.

``missing_field`` means a required field is absent or, below the top level,
null or not of its kind. A top-level field present as JSON null is not
missing. Numeric fields that are read leniently accept any JSON scalar
(number, text or boolean); names and expressions must be strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.cache import per_context
from ..functions.json_fields import as_array, field, has_field, is_kind, parse_payload

NUMERIC_KINDS = ("number", "string", "boolean")

# Top-level JSON kind each feed's payload must have.
PAYLOAD_SHAPE = {
    "alarm_feed": "object",
    "counter_feed": "object",
    "route_feed": "object",
    "capacity_feed": "array",
    "traffic_feed": "array",
}


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def _capacity_entry_ok(e: Column) -> Column:
    return (is_kind(e, "object")
            & is_kind(field(e, "linkname"), "string")
            & is_kind(field(e, "avaiableIPrate"), *NUMERIC_KINDS))


def _route_entry_ok(e: Column) -> Column:
    return (is_kind(e, "object")
            & is_kind(field(e, "key"), "string")
            & is_kind(field(e, "dscp_value"), "array"))


def _traffic_class_ok(c: Column) -> Column:
    return (is_kind(c, "object")
            & is_kind(field(c, "name"), "string")
            & is_kind(field(c, "cir"), *NUMERIC_KINDS)
            & is_kind(field(c, "mir"), *NUMERIC_KINDS)
            & is_kind(field(c, "expression"), "string"))


def _traffic_entry_ok(e: Column) -> Column:
    classes = field(e, "trafficclass")
    return (is_kind(e, "object")
            & is_kind(field(e, "link"), "string")
            & is_kind(classes, "array")
            & _all(as_array(classes), _traffic_class_ok))


def fields_present(feed: str, payload: Column) -> Column:
    """True when every field the feed's job reads is present and usable."""
    if feed == "alarm_feed":
        return has_field(payload, "severity")
    if feed == "counter_feed":
        return has_field(payload, "bytes")
    if feed == "route_feed":
        links = field(payload, "links")
        return (links.isNotNull()
                & (is_kind(links, "null")
                   | (is_kind(links, "array") & _all(as_array(links), _route_entry_ok))))
    if feed == "capacity_feed":
        return _all(as_array(payload), _capacity_entry_ok)
    if feed == "traffic_feed":
        return _all(as_array(payload), _traffic_entry_ok)
    raise ValueError(f"unknown feed {feed!r}")


def reject_reason(feed: str, key: Column, value: Column, payload: Column) -> Column:
    """The first reason the record is unusable, or NULL when it is accepted."""
    reason = (F.when(value.isNull(), "null_value")
              .when(payload.isNull(), "not_json")
              .when(~is_kind(payload, PAYLOAD_SHAPE[feed]), "wrong_shape")
              .when(~fields_present(feed, payload), "missing_field"))
    if feed == "counter_feed":
        reason = reason.when(key.isNull(), "null_key")
    return reason


@per_context
def _payload_column() -> Column:
    return parse_payload(F.col("value"))


@per_context
def _reason_column(feed: str) -> Column:
    return reject_reason(feed, F.col("key"), F.col("value"), F.col("payload"))


def with_validation(df: DataFrame, feed: str) -> DataFrame:
    """Add ``payload`` (VARIANT) and ``reject_reason`` to a feed envelope."""
    return (df.withColumn("payload", _payload_column())
              .withColumn("reject_reason", _reason_column(feed)))


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` holds, evaluated after ``df``'s projection.

    A plain filter would be pushed below the projection that parses the
    payload and re-parse it for every reference; exploding a 0-or-1 element
    array selects the same rows but stays above the projection.
    """
    return (df.select("*", F.explode(F.when(cond, F.array(F.lit(True)))).alias("__keep"))
              .drop("__keep"))


def accepted(df: DataFrame, feed: str) -> DataFrame:
    """Records of a feed that its job can use, with their parsed ``payload``."""
    return keep_where(with_validation(df, feed), F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(df: DataFrame, feed: str) -> DataFrame:
    """Records of a feed that its job cannot use, with ``reject_reason``."""
    return keep_where(with_validation(df, feed), F.col("reject_reason").isNotNull()).drop("payload")
