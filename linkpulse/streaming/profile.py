"""Streaming channel-group profiles.

The state is two keyed tables: each site's latest capacity snapshot, and the
latest service codes of each site and link. A micro-batch joins its traffic
messages to this state and to its own capacity and route messages with the
batch job's as-of scans, in order ``(ts, capacity before routes before traffic,
partition, offset)``, so a busy site spreads over several tasks and both jobs
compute identical profiles. Then its newest snapshots and codes are merged into
the tables.

State never expires and emitted profiles are never revised. What earlier
batches left applies to all traffic of a batch that nothing in the batch itself
precedes. A capacity or route message no newer than the state is ignored, and
the sink writes each traffic message's profile once, so redelivery changes
nothing and no message comes too late. A replayed batch reads the state that
the batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.decode import CAPACITY_ENTRY, decode_capacity, decode_routes, decode_traffic, route_entry_rows
from ..operators.scans import auto_bucket_seconds
from ..operators.validation import accepted
from ..plans.profile import PROFILE_COLUMNS, linked_profiles, nest_profiles, profile_wire
from ..sources.feeds import SPOKE_FEEDS, read_feed_stream, table_path
from ..sources.keyed import KeyedTable
from .runner import batch_writer, once_writer, read_batches, run_to_end, start

SNAPSHOT_SCHEMA = f"spoke string, partition int, offset bigint, ts timestamp, entries array<{CAPACITY_ENTRY}>"
SNAPSHOT_ORDER = ["ts", "partition", "offset"]
CODES_SCHEMA = "spoke string, partition int, offset bigint, ts timestamp, pos int, link string, dscps array<string>"
CODES_ORDER = [*SNAPSHOT_ORDER, "pos"]
#: State of earlier batches precedes everything in a batch.
BEFORE_ALL = "0001-01-02 00:00:00"


def site_messages(streams: dict[str, DataFrame]) -> DataFrame:
    """The usable messages of the capacity, route and traffic feeds, decoded, as one stream.

    Each fills its own column: ``entries``, ``codes`` or ``links``.
    """
    decoded = [decode_capacity(accepted(streams["capacity_feed"], "capacity_feed")),
               decode_routes(accepted(streams["route_feed"], "route_feed")).withColumnRenamed("links", "codes"),
               decode_traffic(accepted(streams["traffic_feed"], "traffic_feed"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), decoded)


def _with_state(new: DataFrame, known: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """State rows, followed by those of ``new`` that are newer."""
    seen = known.select(*[F.col(k).alias(f"__{k}") for k in keys], F.struct(*order).alias("__seen"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    newer = (new.join(seen, same, "left").where(F.col("__seen").isNull() | (F.struct(*order) > F.col("__seen")))
             .select(*new.columns))
    return newer.unionByName(known.withColumn("ts", F.lit(BEFORE_ALL).cast("timestamp")))


def profile_sink(out_dir: str, state_dir: str, total: str = "sum",
                 publish: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: profiles of its traffic messages, their wire records, then the new state.

    ``publish`` gets the profiles written by the batch.
    """
    write = once_writer(f"{out_dir}/profiles", ["partition", "offset"])
    write_wire = batch_writer(f"{out_dir}/wire", fmt="json")
    tables: dict[str, KeyedTable] = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not tables:
            tables["snapshots"] = KeyedTable(spark, f"{state_dir}/snapshots", SNAPSHOT_SCHEMA, ["spoke"])
            tables["codes"] = KeyedTable(spark, f"{state_dir}/codes", CODES_SCHEMA, ["spoke", "link"])
        snapshots, codes = tables["snapshots"], tables["codes"]
        batch = batch.persist()
        try:
            capacity = batch.where(F.col("entries").isNotNull()).select(*snapshots.schema.names)
            routes = batch.where(F.col("codes").isNotNull()).drop("links").withColumnRenamed("codes", "links")
            routes = route_entry_rows(routes).select(*codes.schema.names)
            profiles = nest_profiles(linked_profiles(
                batch.where(F.col("links").isNotNull()).select("spoke", "partition", "offset", "ts", "links"),
                _with_state(capacity, snapshots.read(before=batch_id), ["spoke"], SNAPSHOT_ORDER),
                _with_state(routes, codes.read(before=batch_id), ["spoke", "link"], CODES_ORDER),
                total, auto_bucket_seconds(batch, ["spoke"], "ts"), cached=True))
            written = write(profiles, batch_id)
            write_wire(profile_wire(written).select(F.col("wire_key").alias("key"), F.col("wire_value").alias("value")), batch_id)
            if publish:
                publish(written, batch_id)
            snapshots.merge(capacity, SNAPSHOT_ORDER, batch_id)
            codes.merge(routes, CODES_ORDER, batch_id)
        finally:
            batch.unpersist()
    return sink


def start_profiles(streams: dict[str, DataFrame], out_dir: str, checkpoint: str, total: str = "sum",
                   publish: Callable[[DataFrame, int], None] | None = None, **trigger) -> StreamingQuery:
    """Start the profile job on streams of the capacity, route and traffic feeds."""
    return start(site_messages(streams), profile_sink(out_dir, f"{checkpoint}/tables", total, publish), checkpoint, **trigger)


def run_profile_stream(spark: SparkSession, sources: dict[str, str], out_dir: str, checkpoint: str,
                       total: str = "sum", max_files_per_trigger: int | None = None) -> None:
    """Run the profile job to the end of three feed folders."""
    streams = {f: read_feed_stream(spark, sources[f], f, max_files_per_trigger) for f in SPOKE_FEEDS}
    run_to_end(start_profiles(streams, out_dir, checkpoint, total))


def profiles_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/profiles").select(*PROFILE_COLUMNS)


def channel_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import new_run_dir
    run = new_run_dir(spark, "channel_profile_stream")
    run_profile_stream(spark, {f: table_path(data_dir, f) for f in SPOKE_FEEDS}, f"{run}/out", f"{run}/checkpoint")
    return profiles_written(spark, f"{run}/out")
