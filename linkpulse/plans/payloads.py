"""What the feeds' payloads really carry: every field with its JSON types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.json_fields import as_array, is_kind, kind, parse_payload
from ..operators.records import distinct_records
from ..sources.feeds import FEED_TOPICS, read_feed
from ..sources.tables import materialize

#: Levels of nesting that one pass unfolds. Deeper payloads take further passes.
LEVELS = 4


def _children(node: Column) -> Column:
    """The values directly inside a JSON object or array, with their paths."""
    path, value = node["path"], node["value"]
    fields = F.map_entries(F.when(is_kind(value, "object"), F.try_variant_get(value, "$", "map<string,variant>")))
    return F.concat(
        F.coalesce(F.transform(fields, lambda f: F.struct(F.concat(path, F.lit("."), f["key"]).alias("path"), f["value"].alias("value"))), F.array()),
        F.coalesce(F.transform(as_array(value), lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value"))), F.array()))


def _unfolded(records: DataFrame) -> DataFrame:
    """``nodes`` unfolded by ``LEVELS`` levels: the distinct ``found`` paths and
    types of each record, and the ``rest`` below them as JSON text."""
    levels = ["nodes"]
    for _ in range(LEVELS):
        records = records.withColumn(f"level{len(levels)}", F.flatten(F.transform(levels[-1], _children)))
        levels.append(f"level{len(levels)}")
    found = F.array_distinct(F.concat(*[F.transform(c, lambda n: F.struct(n["path"].alias("path"), kind(n["value"]).alias("type")))
                                        for c in levels[:-1]]))
    rest = F.transform(levels[-1], lambda n: F.struct(n["path"].alias("path"), F.to_json(n["value"]).alias("text")))
    return records.select("topic", "partition", "offset", "ts", found.alias("found"), rest.alias("rest"))


def payload_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each path and JSON type found in a feed's payloads, with the number of
    records that hold it and the times of the first and the last of them.

    ``$`` is the whole payload, ``.name`` a field and ``[]`` any element of an
    array. A record stays one row while its payload is unfolded, so paths are
    counted once per record without a shuffle per value.
    """
    feeds = reduce(DataFrame.unionByName, [
        read_feed(spark, data_dir, f).select("topic", "partition", "offset", "ts", "value") for f in FEED_TOPICS])
    root = F.array(F.struct(F.lit("$").alias("path"), F.col("payload").alias("value")))
    records = (distinct_records(feeds).withColumn("payload", parse_payload(F.col("value")))
               .withColumn("nodes", F.when(F.col("payload").isNotNull(), root).otherwise(F.array())))
    passes = []
    while True:
        table = materialize(spark, _unfolded(records), "payload-fields")
        passes.append(table.select("topic", "ts", F.explode("found").alias("f")))
        deeper = table.where(F.size("rest") > 0)
        if deeper.isEmpty():
            break
        records = deeper.withColumn("nodes", F.transform(
            "rest", lambda n: F.struct(n["path"].alias("path"), F.parse_json(n["text"]).alias("value"))))
    return (reduce(DataFrame.unionAll, passes).groupBy("topic", "f.path", "f.type")
            .agg(F.count("*").alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
