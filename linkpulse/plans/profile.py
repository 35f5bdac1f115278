"""Channel-group profiles: per traffic message, the bandwidth profile of each
of its links from the latest capacity snapshot and service-code routes.

Per site (``spoke``; a missing spoke is one site) messages are ordered by
``(ts, capacity before routes before traffic, partition, offset)``. For each
traffic message:

- its snapshot is the latest earlier capacity message, replaced whole by each
  new one (a link left out of the newest snapshot has no rate any more);
- a link's codes come from the latest earlier route entry naming that link
  (routes are upserted link by link and never deleted);
- each link entry becomes a channel group (see ``operators.profile``).

Both look-ups are as-of joins done by bucketed ordered scans (by site, and
by site and link), so a site that sends a large share of all messages is
still processed by many tasks. Messages are then re-nested in link order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.cache import per_context
from ..functions.rates import time_bucket
from ..operators import profile as P
from ..operators.decode import (decode_capacity, decode_routes, decode_traffic,
                                route_entry_rows, traffic_link_rows)
from ..operators.records import distinct_within_feed
from ..operators.scans import asof_latest
from ..operators.validation import accepted
from ..sources.feeds import read_feed

# Tie order between feeds at equal timestamps: capacity, then routes, then traffic.
CAPACITY_RANK, ROUTES_RANK, TRAFFIC_RANK = 0, 1, 2

GROUP_TYPE = ("array<struct<groupname:string,cir:double,mir:double,"
              "channel_group:array<struct<chan_name:string,weight:double,mir:double>>>>")
PROFILE_COLUMNS = ["spoke", "partition", "offset", "ts", "has_capacity", "channel_groups"]


def capacity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_capacity(accepted(read_feed(spark, data_dir, "capacity_feed"), "capacity_feed"))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_routes(accepted(read_feed(spark, data_dir, "route_feed"), "route_feed"))


def traffic_messages_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted traffic messages, decoded; redelivered copies still present
    (the as-of scans drop them inside their own shuffle)."""
    return decode_traffic(accepted(read_feed(spark, data_dir, "traffic_feed"), "traffic_feed"))


def traffic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted traffic messages."""
    return distinct_within_feed(decode_traffic(accepted(read_feed(spark, data_dir, "traffic_feed"),
                                                        "traffic_feed")))


def _bucketer(seconds: int):
    return lambda df: time_bucket(F.col("ts"), seconds)


def _frame_bucket_seconds(left: DataFrame, right: DataFrame) -> int:
    from ..operators.scans import auto_bucket_seconds
    both = left.select("spoke", "ts").unionByName(right.select("spoke", "ts"))
    return auto_bucket_seconds(both, ["spoke"], "ts")


def _resolve_bucket(spark: SparkSession, data_dir: str, bucket_seconds: int | None) -> int:
    return bucket_seconds if bucket_seconds is not None else site_bucket_seconds(spark, data_dir)


def site_bucket_seconds(spark: SparkSession, data_dir: str) -> int:
    """Bucket width for the per-site look-ups, sized from the busiest site of
    the three profile feeds (envelope columns only, no payload parsing)."""
    from functools import reduce
    from ..operators.scans import auto_bucket_seconds
    feeds = [read_feed(spark, data_dir, f).select("spoke", "ts")
             for f in ("capacity_feed", "route_feed", "traffic_feed")]
    return auto_bucket_seconds(reduce(DataFrame.unionByName, feeds), ["spoke"], "ts")


def attach_snapshot(traffic: DataFrame, capacity: DataFrame,
                    bucket_seconds: int | None = None, places: DataFrame | None = None) -> DataFrame:
    """Add ``snapshot`` (partition, offset, entries of the capacity message in
    force, NULL when none precedes) to each traffic row of the same spoke.
    For ``places`` see ``asof_latest``."""
    if bucket_seconds is None:
        bucket_seconds = _frame_bucket_seconds(traffic, capacity)
    right = capacity.select("spoke", "ts", F.lit(CAPACITY_RANK).alias("rank"), "partition", "offset",
                            F.struct("partition", "offset", "entries").alias("__snap"))
    left = traffic.withColumn("rank", F.lit(TRAFFIC_RANK))
    return asof_latest(left, right, ["spoke"], ["ts", "rank", "partition", "offset"],
                       F.col("__snap"), "snapshot", _bucketer(bucket_seconds),
                       distinct_on=["rank", "partition", "offset"], places=places).drop("rank", "__snap")


def attach_routes(links: DataFrame, route_entries: DataFrame,
                  bucket_seconds: int | None = None, places: DataFrame | None = None) -> DataFrame:
    """Add ``routed`` and ``dscps`` (codes of the latest route entry naming the
    link for the same spoke at or before the row's time; empty when none).
    For ``places`` see ``asof_latest``."""
    if bucket_seconds is None:
        bucket_seconds = _frame_bucket_seconds(links, route_entries)
    right = route_entries.select("spoke", "link", "ts", F.lit(ROUTES_RANK).alias("rank"),
                                 "partition", "offset", "pos",
                                 F.struct("dscps").alias("__route"))
    left = links.withColumn("rank", F.lit(TRAFFIC_RANK)).withColumn("pos", F.col("link_pos"))
    joined = asof_latest(left, right, ["spoke", "link"], ["ts", "rank", "partition", "offset", "pos"],
                         F.col("__route"), "__found", _bucketer(bucket_seconds),
                         distinct_on=["rank", "partition", "offset", "pos"], places=places)
    return (joined.withColumn("routed", F.col("__found").isNotNull())
            .withColumn("dscps", F.coalesce(F.col("__found.dscps"), F.array().cast("array<string>")))
            .drop("rank", "pos", "__route", "__found"))


def routed_links(spark: SparkSession, data_dir: str,
                 bucket_seconds: int | None = None) -> DataFrame:
    """Link entries of distinct traffic messages with their routed codes."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    links = traffic_link_rows(traffic_messages_with_copies(spark, data_dir))
    routes = route_entry_rows(route_messages(spark, data_dir))
    return attach_routes(links, routes, bucket_seconds)


def profile_links(spark: SparkSession, data_dir: str, total: str = "sum",
                  bucket_seconds: int | None = None) -> DataFrame:
    """One row per link entry of each distinct traffic message with every
    quantity of its channel group; messages without links keep one row with
    NULL ``link_pos`` so that they still yield a profile."""
    return linked_profiles(traffic_messages_with_copies(spark, data_dir), capacity_messages(spark, data_dir),
                           route_entry_rows(route_messages(spark, data_dir)), total,
                           _resolve_bucket(spark, data_dir, bucket_seconds))


def linked_profiles(traffic: DataFrame, capacity: DataFrame, routes: DataFrame, total: str, bucket_seconds: int,
                    cached: bool = False) -> DataFrame:
    """``profile_links`` of decoded traffic messages, capacity snapshots and route entries.

    ``cached``: the messages come from a persisted DataFrame.
    """
    sites = traffic.select("spoke", "ts") if cached else None
    site_links = traffic.select("spoke", "ts", F.explode_outer("links.link").alias("link")) if cached else None
    traffic = attach_snapshot(traffic, capacity, bucket_seconds, sites)
    exploded = traffic.select("spoke", "partition", "offset", "ts", "snapshot",
                              F.posexplode_outer("links").alias("link_pos", "entry")) \
        .select("spoke", "partition", "offset", "ts", "snapshot", "link_pos",
                F.col("entry.link").alias("link"), F.col("entry.classes").alias("classes"))
    with_routes = attach_routes(exploded, routes, bucket_seconds, site_links)

    entries = F.coalesce(F.col("snapshot.entries"), F.array().cast("array<struct<linkname:string,rate:double>>"))
    return group_columns(with_routes.withColumn("has_capacity", F.col("snapshot").isNotNull())
                         .withColumn("entries", entries), total)


def group_columns(links: DataFrame, total: str = "sum") -> DataFrame:
    """Add every quantity of a link entry's channel group to rows holding
    ``link``, ``classes``, ``dscps`` (codes routed to the link) and
    ``entries`` (the snapshot in force). Each quantity is its own column,
    computed once per row and reused by the ones after it."""
    e = _group_expressions(total)
    return (links
            .withColumn("kept", e["kept"])
            .withColumn("link_cir", e["link_cir"])
            .withColumn("link_mir", e["link_mir"])
            .withColumn("rate", e["rate"])
            .withColumn("total", e["total"])
            .withColumn("cir", e["cir"])
            .withColumn("mir", e["mir"])
            .withColumn("members", e["members"]))


@per_context
def _group_expressions(total: str) -> dict:
    return {
        "kept": P.kept_classes(P.with_class_pos(F.col("classes")), F.col("dscps")),
        "link_cir": P.link_cir(F.col("kept")),
        "link_mir": P.link_mir(F.col("kept")),
        "rate": P.link_rate(F.col("entries"), F.col("link")),
        "total": P.snapshot_total(F.col("entries"), total),
        "cir": P.capped(F.col("link_cir"), F.col("rate")),
        "mir": P.capped(F.col("link_mir"), F.col("rate")),
        "members": P.members(F.col("kept"), F.col("link_cir"), F.col("total"), F.col("rate")),
    }


def nest_profiles(links: DataFrame) -> DataFrame:
    """Re-nest link rows into one profile per traffic message, in link order."""
    group = F.when(F.col("link_pos").isNotNull(), F.struct(
        F.col("link_pos"),
        F.struct(F.col("link").alias("groupname"), "cir", "mir",
                 F.col("members").alias("channel_group")).alias("g")))
    nested = (links.groupBy("partition", "offset")
              .agg(F.first("spoke").alias("spoke"), F.first("ts").alias("ts"),
                   F.first("has_capacity").alias("has_capacity"),
                   F.array_sort(F.collect_list(group)).alias("groups")))
    return nested.select("spoke", "partition", "offset", "ts", "has_capacity",
                         F.transform("groups", lambda x: x["g"]).cast(GROUP_TYPE).alias("channel_groups"))


def channel_profile(spark: SparkSession, data_dir: str, total: str = "sum",
                    bucket_seconds: int | None = None) -> DataFrame:
    """One channel-group profile per distinct accepted traffic message."""
    return nest_profiles(profile_links(spark, data_dir, total, bucket_seconds))


def channel_profile_first_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``channel_profile`` with the capacity total of earlier deployments:
    the first entry's rate counted once per snapshot entry."""
    return channel_profile(spark, data_dir, total="first")


def profile_wire(profiles: DataFrame) -> DataFrame:
    """Keyed JSON records for the profile output topic; profiles without a
    capacity snapshot are not sent."""
    doc = F.struct(F.array(F.struct("spoke", "channel_groups")).alias("changroup_profile"))
    return (profiles.where(F.col("has_capacity"))
            .select("partition", "offset", F.lit("channel_group_profile").alias("wire_key"),
                    F.to_json(doc, {"ignoreNullFields": "false"}).alias("wire_value")))


def profile_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_wire(channel_profile(spark, data_dir))


# ---------------------------------------------------------------------------
# Tables derived from the profile inputs and results.

def capacity_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry of each distinct accepted capacity snapshot."""
    from ..operators.decode import capacity_entry_rows
    caps = distinct_within_feed(decode_capacity(accepted(read_feed(spark, data_dir, "capacity_feed"), "capacity_feed")))
    return capacity_entry_rows(caps)


def route_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per links entry of each distinct accepted route message."""
    routes = distinct_within_feed(decode_routes(accepted(read_feed(spark, data_dir, "route_feed"), "route_feed")))
    return route_entry_rows(routes)


def traffic_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class of each link entry of each distinct traffic message."""
    from ..operators.decode import traffic_class_rows
    return traffic_class_rows(traffic_messages(spark, data_dir))


def latest_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spoke's newest snapshot; a newer message replaces it whole."""
    latest = F.max_by(F.struct("partition", "offset", "ts", "entries"), F.struct("ts", "partition", "offset"))
    return (capacity_messages(spark, data_dir).groupBy("spoke").agg(latest.alias("s"))
            .select("spoke", "s.partition", "s.offset", "s.ts", "s.entries"))


def latest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current codes per spoke and link: the entry naming the link with the
    greatest (ts, partition, offset, pos)."""
    entries = route_entry_rows(route_messages(spark, data_dir))
    latest = F.max_by(F.struct("dscps", "partition", "offset", "ts"),
                      F.struct("ts", "partition", "offset", "pos"))
    return (entries.groupBy("spoke", "link").agg(latest.alias("r"))
            .select("spoke", "link", "r.dscps", "r.partition", "r.offset", "r.ts"))


def capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry count and both totals of every distinct accepted snapshot."""
    caps = distinct_within_feed(decode_capacity(accepted(read_feed(spark, data_dir, "capacity_feed"), "capacity_feed")))
    return caps.select("spoke", "partition", "offset", "ts", F.size("entries").alias("entries"),
                       P.snapshot_total(F.col("entries"), "sum").alias("total_sum"),
                       P.snapshot_total(F.col("entries"), "first").alias("total_first"))


def traffic_capacity_asof(spark: SparkSession, data_dir: str,
                          bucket_seconds: int | None = None) -> DataFrame:
    """The capacity message in force for each traffic message."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    t = attach_snapshot(traffic_messages_with_copies(spark, data_dir).drop("links"),
                        capacity_messages(spark, data_dir), bucket_seconds)
    return t.select("spoke", "partition", "offset", "ts",
                    F.col("snapshot.partition").alias("cap_partition"),
                    F.col("snapshot.offset").alias("cap_offset"),
                    F.col("snapshot").isNotNull().alias("has_capacity"))


def traffic_routes_asof(spark: SparkSession, data_dir: str,
                        bucket_seconds: int | None = None) -> DataFrame:
    """The service codes routed to each link entry of each traffic message."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    return routed_links(spark, data_dir, bucket_seconds).select(
        "spoke", "partition", "offset", "ts", "link_pos", "link", "routed", "dscps")


def _routed_class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    links = routed_links(spark, data_dir)
    return (links.select("spoke", "partition", "offset", "link_pos", "link", "dscps",
                         F.posexplode("classes").alias("class_pos", "c"))
            .select("spoke", "partition", "offset", "link_pos", "class_pos", "link", "dscps",
                    F.col("c.name").alias("name"), F.col("c.expression").alias("expression"),
                    F.col("c.cir").alias("cir"), F.col("c.mir").alias("mir"))
            .withColumn("kept", P.is_kept(F.col("expression"), F.col("dscps"))))


def kept_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic classes whose expression matches a code routed to their link."""
    return _routed_class_rows(spark, data_dir).where(F.col("kept")).select(
        "spoke", "partition", "offset", "link_pos", "class_pos", "link", "name", "expression", "cir", "mir")


def unrouted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes left out of profiles and why: the link has no codes
    (``no_route``) or none of its codes matches (``no_code_match``)."""
    rows = _routed_class_rows(spark, data_dir).where(~F.col("kept"))
    reason = F.when(F.size("dscps") == 0, "no_route").otherwise("no_code_match")
    return rows.select("spoke", "partition", "offset", "link_pos", "class_pos", "link", "name",
                       "expression", reason.alias("reason"))


def link_cir_mir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped committed and maximum rates of each link entry's kept classes."""
    links = routed_links(spark, data_dir)
    kept = P.kept_classes(F.col("classes"), F.col("dscps"))
    return links.select("spoke", "partition", "offset", "link_pos", "link",
                        F.size(kept).alias("kept"), P.link_cir(kept).alias("link_cir"),
                        P.link_mir(kept).alias("link_mir"))


def profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link entry of each traffic message: the channel group's rates."""
    return (profile_links(spark, data_dir).where(F.col("link_pos").isNotNull())
            .select("spoke", "partition", "offset", "link_pos", "ts", "has_capacity",
                    F.col("link").alias("groupname"), "link_cir", "link_mir", "rate", "cir", "mir",
                    F.size("kept").alias("kept")))


def profile_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept class of each traffic message: weight and maximum rate."""
    from ..functions.rates import class_weight
    links = profile_links(spark, data_dir).where(F.col("link_pos").isNotNull())
    rows = (links.select("spoke", "partition", "offset", "link_pos", "total", "rate", "link_cir",
                         F.explode("kept").alias("k")))
    weight = class_weight(F.col("k.cir") * F.lit(1e6), F.col("link_cir"), F.col("total"), F.col("rate"))
    return rows.select("spoke", "partition", "offset", "link_pos", F.col("k.class_pos").alias("class_pos"),
                       F.col("k.name").alias("chan_name"), F.col("k.mir").alias("mir"),
                       "total", "rate", "link_cir", weight.alias("weight"))


def profile_weight_totals(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Check that each group's weights add up to 100 * total / rate."""
    links = profile_links(spark, data_dir).where(
        F.col("link_pos").isNotNull() & (F.col("rate") > 0) & (F.col("link_cir") > 0))
    weight_sum = F.aggregate(F.col("members"), F.lit(0.0), lambda s, m: s + m["weight"])
    expected = F.lit(100.0) * F.col("total") / F.col("rate")
    return (links.select("spoke", "partition", "offset", "link_pos", "link",
                         weight_sum.alias("weight_sum"), expected.alias("expected"))
            .withColumn("ok", F.abs(F.col("weight_sum") - F.col("expected"))
                        <= F.lit(rel_tol) * F.abs(F.col("expected"))))


def oversubscribed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel groups whose committed rate exceeds the link's available rate."""
    links = profile_links(spark, data_dir).where(
        F.col("link_pos").isNotNull() & (F.col("rate") > 0) & (F.col("link_cir") > F.col("rate")))
    return links.select("spoke", "partition", "offset", "link_pos", "ts", "link", "link_cir", "rate",
                        (F.col("link_cir") / F.col("rate")).alias("ratio"))


def latest_profile(profiles: DataFrame) -> DataFrame:
    """Newest profile with a snapshot per spoke."""
    latest = F.max_by(F.struct("partition", "offset", "ts", "channel_groups"),
                      F.struct("ts", "partition", "offset"))
    return (profiles.where(F.col("has_capacity")).groupBy("spoke").agg(latest.alias("p"))
            .select("spoke", "p.partition", "p.offset", "p.ts", "p.channel_groups"))


def current_profile_by_spoke(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_profile(channel_profile(spark, data_dir))


def _close(a, b, rel_tol: float):
    return (a.isNull() & b.isNull()) | (
        F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)))


def profiles_equal(a, b, rel_tol: float = 1e-9):
    """Two ``channel_groups`` arrays are equal: same names, lengths and order,
    numbers equal within ``rel_tol``, NULL matching NULL."""
    def members_equal(x, y):
        return (F.size(x) == F.size(y)) & F.forall(
            F.zip_with(x, y, lambda m, n: m["chan_name"].eqNullSafe(n["chan_name"])
                       & _close(m["weight"], n["weight"], rel_tol) & _close(m["mir"], n["mir"], rel_tol)),
            lambda ok: ok)

    return (F.size(a) == F.size(b)) & F.forall(
        F.zip_with(a, b, lambda g, h: g["groupname"].eqNullSafe(h["groupname"])
                   & _close(g["cir"], h["cir"], rel_tol) & _close(g["mir"], h["mir"], rel_tol)
                   & members_equal(g["channel_group"], h["channel_group"])),
        lambda ok: ok)


def profile_changes(spark: SparkSession, data_dir: str,
                    bucket_seconds: int | None = None) -> DataFrame:
    """Profiles that differ from the spoke's previous profile."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    from ..operators.scans import previous_row
    from ..sources.tables import materialize
    profiles = materialize(spark, channel_profile(spark, data_dir, bucket_seconds=bucket_seconds)
                           .where(F.col("has_capacity")), "profile_changes")
    with_prev = previous_row(profiles, ["spoke"], ["ts", "partition", "offset"], ["channel_groups"],
                             "prev", time_bucket(F.col("ts"), bucket_seconds))
    changed = F.col("prev").isNull() | ~F.coalesce(
        profiles_equal(F.col("channel_groups"), F.col("prev.channel_groups")), F.lit(False))
    return with_prev.where(changed).select(*PROFILE_COLUMNS[:4], "channel_groups")


def route_seq_breaks(spark: SparkSession, data_dir: str,
                     bucket_seconds: int | None = None) -> DataFrame:
    """Route messages whose seq does not follow the spoke's previous one."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    from ..operators.scans import previous_row
    routes = (distinct_within_feed(decode_routes(accepted(read_feed(spark, data_dir, "route_feed"), "route_feed")))
              .where(F.col("seq").isNotNull()))
    with_prev = previous_row(routes, ["spoke"], ["ts", "partition", "offset"], ["seq"], "prev",
                             time_bucket(F.col("ts"), bucket_seconds))
    prev_seq = F.col("prev.seq")
    kind = (F.when(F.col("seq") == 1, "restart").when(F.col("seq") == prev_seq, "repeat")
            .when(F.col("seq") < prev_seq, "backward").otherwise("gap"))
    return (with_prev.where(F.col("prev").isNotNull() & (F.col("seq") != prev_seq + 1))
            .select("spoke", "partition", "offset", "ts", prev_seq.alias("prev_seq"), "seq",
                    kind.alias("kind")))


def route_change_log(spark: SparkSession, data_dir: str,
                     bucket_seconds: int | None = None) -> DataFrame:
    """History of each link's codes: one row per change, with validity."""
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    from ..operators.scans import next_row, previous_row
    order = ["ts", "partition", "offset", "pos"]
    entries = route_entries(spark, data_dir)
    with_prev = previous_row(entries, ["spoke", "link"], order, ["dscps"], "prev",
                             time_bucket(F.col("ts"), bucket_seconds))
    changes = with_prev.where(F.col("prev").isNull() | (F.col("dscps") != F.col("prev.dscps")))
    with_next = next_row(changes, ["spoke", "link"], order, ["ts"], "next", "ts", bucket_seconds)
    return with_next.select("spoke", "link", "partition", "offset", "pos", "dscps",
                            F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"))


def capacity_rate_history(spark: SparkSession, data_dir: str,
                          bucket_seconds: int | None = None) -> DataFrame:
    """Runs of constant available rate per spoke and link.

    A link's rate changes only at messages that name it or whose previous
    message named it, so only those (message, link) pairs are examined; a
    link absent from both keeps its rate of 0.
    """
    bucket_seconds = _resolve_bucket(spark, data_dir, bucket_seconds)
    from ..operators.scans import next_row, previous_row
    order = ["ts", "partition", "offset"]
    caps = distinct_within_feed(decode_capacity(accepted(read_feed(spark, data_dir, "capacity_feed"), "capacity_feed")))
    with_prev = previous_row(caps, ["spoke"], order, ["entries"], "prev",
                             time_bucket(F.col("ts"), bucket_seconds))
    prev_entries = F.coalesce(F.col("prev.entries"), F.array().cast("array<struct<linkname:string,rate:double>>"))
    names = F.array_distinct(F.concat(F.transform("entries", lambda e: e["linkname"]),
                                      F.transform(prev_entries, lambda e: e["linkname"])))
    cand = with_prev.select("spoke", "partition", "offset", "ts", "entries",
                            prev_entries.alias("prev_entries"), F.col("prev").isNotNull().alias("has_prev"),
                            F.explode(names).alias("linkname"))
    named_now = F.exists("entries", lambda e: e["linkname"] == F.col("linkname"))
    cand = (cand.withColumn("rate", P.link_rate(F.col("entries"), F.col("linkname")))
            .withColumn("prev_rate", P.link_rate(F.col("prev_entries"), F.col("linkname")))
            .withColumn("named_now", named_now))
    first_named = (caps.select("spoke", "ts", "partition", "offset",
                               F.explode(F.array_distinct(F.transform("entries", lambda e: e["linkname"])))
                               .alias("linkname"))
                   .groupBy(F.col("spoke").alias("of_spoke"), F.col("linkname").alias("of_link"))
                   .agg(F.min(F.struct("ts", "partition", "offset")).alias("first")))
    cand = cand.join(first_named, F.col("spoke").eqNullSafe(F.col("of_spoke")) & (F.col("linkname") == F.col("of_link"))) \
        .drop("of_spoke", "of_link")
    is_first = (F.col("first.ts") == F.col("ts")) & (F.col("first.partition") == F.col("partition")) \
        & (F.col("first.offset") == F.col("offset"))
    tracked = F.struct("ts", "partition", "offset") > F.col("first")
    starts = cand.where(is_first | (tracked & (F.col("rate") != F.col("prev_rate"))))
    with_next = next_row(starts, ["spoke", "linkname"], order, ["ts"], "next", "ts", bucket_seconds)
    return with_next.select("spoke", "linkname", F.col("partition").alias("from_partition"),
                            F.col("offset").alias("from_offset"), "rate",
                            F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"))


def _upserted(spark: SparkSession, df: DataFrame, job: str, keys: list[str], order: list[str],
              table_path: str | None) -> DataFrame:
    from ..session import new_run_dir
    from ..sources.keyed import merged
    return merged(df, table_path or new_run_dir(spark, job) + "/table", keys, order)


def latest_capacity_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Keep each spoke's newest snapshot in a table keyed by spoke."""
    return _upserted(spark, latest_capacity(spark, data_dir), "latest_capacity", ["spoke"],
                     ["ts", "partition", "offset"], table_path)


def latest_routes_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Keep the current codes per spoke and link in a table upserted per link."""
    entries = route_entry_rows(route_messages(spark, data_dir)).drop("seq")
    return _upserted(spark, entries, "latest_routes", ["spoke", "link"], ["ts", "partition", "offset", "pos"],
                     table_path).select("spoke", "link", "dscps", "partition", "offset", "ts")


def current_profile_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge each spoke's newest profile into a table keyed by spoke."""
    return _upserted(spark, current_profile_by_spoke(spark, data_dir), "current_profile_by_spoke", ["spoke"],
                     ["ts", "partition", "offset"], table_path)


def route_change_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route history with validity intervals as a table."""
    from ..sources.tables import materialize
    return materialize(spark, route_change_log(spark, data_dir), "route_change_log")


def capacity_rate_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the capacity rate history with validity intervals as a table."""
    from ..sources.tables import materialize
    return materialize(spark, capacity_rate_history(spark, data_dir), "capacity_rate_history")


def spoke_profile_headroom(spark: SparkSession, data_dir: str,
                           bucket_seconds: int | None = None) -> DataFrame:
    """Capacity left per site and UTC hour after the committed rates of the
    channel groups, for capacity planning.

    Per traffic message with a snapshot: total = the snapshot's summed rate,
    committed = the sum of its groups' (capped) committed rates, headroom =
    total - committed. Per site and hour of the message time: messages, and
    the smallest, mean and largest headroom. Both steps are partial
    aggregates, so a busy site costs one row per task before each shuffle.
    """
    links = profile_links(spark, data_dir, bucket_seconds=bucket_seconds).where(F.col("has_capacity"))
    per_message = (links.groupBy("spoke", "partition", "offset", "ts")
                   .agg(F.first("total").alias("total"),
                        F.sum(F.coalesce(F.col("cir"), F.lit(0.0))).alias("committed")))
    from ..functions.rates import floor_time
    return (per_message.withColumn("headroom", F.col("total") - F.col("committed"))
            .groupBy("spoke", floor_time(F.col("ts"), 3600).alias("hour"))
            .agg(F.count("*").alias("messages"), F.min("headroom").alias("min_headroom"),
                 F.avg("headroom").alias("avg_headroom"), F.max("headroom").alias("max_headroom")))
