"""Link throughput from cumulative byte counters.

Every counter series (record key ``link-class-direction-``) reports a byte
count that only grows between restarts. Per record key and epoch-aligned
window on the record time, the rate is the growth of the count within the
window: ``(max - min) * 8 / window_seconds`` bits per second, so a window
with one sample gives 0. Results are labelled with the payload labels of the
window's last-arriving record (greatest partition and offset) and keyed on
the wire by ``link-class-direction``.

Min, max and latest-by are insensitive to redelivered copies, so the
aggregation needs no de-duplication shuffle; partial aggregation before the
shuffle keeps a hot series from overloading one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.rates import add_seconds, bit_rate, floor_time, series_key
from ..operators.decode import decode_counters
from ..operators.validation import accepted
from ..session import new_run_dir
from ..sources.feeds import read_feed
from ..sources.tables import materialize, path_exists

WINDOW_SECONDS = 10
LABELS = ("trafficClass", "link", "direction")
THROUGHPUT_COLUMNS = ["key", "window_start", "window_end", "trafficClass", "link",
                      "direction", "throughput_bps", "result_key"]
THROUGHPUT_TABLE_DDL = ("key string, window_start timestamp, window_end timestamp, trafficClass string, link string, "
                        "direction string, throughput_bps double, result_key string, window_hour string")


def counter_samples_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted counter records, decoded; redelivered copies still present."""
    return decode_counters(accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed"))


def _last_labels():
    return F.max_by(F.struct(*[F.col(c) for c in LABELS]), F.struct("partition", "offset"))


def window_aggregates(samples: DataFrame, seconds: int = WINDOW_SECONDS,
                      slide: int | None = None, group: str = "key",
                      count_samples: bool = False) -> DataFrame:
    """Per ``group`` and window: min and max bytes and the last record's labels.

    Tumbling windows of ``seconds`` by default; with ``slide`` every record
    also lies in the ``seconds // slide`` windows that overlap it.
    """
    window = F.window("ts", f"{seconds} seconds", f"{slide or seconds} seconds")
    if slide is None or slide == seconds:
        with_window = samples.withColumn("window_start", floor_time(F.col("ts"), seconds))
    else:
        with_window = samples.withColumn("window_start", window.start)
    aggs = [F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"),
            _last_labels().alias("labels"), F.max(F.struct("partition", "offset")).alias("last_record")]
    if count_samples:
        aggs += [F.count_distinct("partition", "offset").alias("samples"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    if samples.isStreaming:
        # Only the window column itself carries the watermark, which drops late
        # records and closes old windows.
        return (samples.groupBy(group, window.alias("w")).agg(*aggs)
                .withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")}).drop("w"))
    return (with_window.groupBy(group, "window_start").agg(*aggs)
            .withColumn("window_end", add_seconds(F.col("window_start"), seconds)))


def throughput_from_samples(samples: DataFrame, seconds: int = WINDOW_SECONDS,
                            slide: int | None = None) -> DataFrame:
    """Rate per record key and window, labelled by the last-arriving record."""
    w = window_aggregates(samples.where(F.col("key").isNotNull()), seconds, slide)
    return w.select(
        "key", "window_start", "window_end",
        F.col("labels.trafficClass").alias("trafficClass"),
        F.col("labels.link").alias("link"),
        F.col("labels.direction").alias("direction"),
        bit_rate(F.col("min_bytes"), F.col("max_bytes"), seconds).alias("throughput_bps"),
        series_key(F.col("labels.link"), F.col("labels.trafficClass"),
                   F.col("labels.direction")).alias("result_key"),
    )


def link_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bits per second per counter key and 10-second window."""
    return throughput_from_samples(counter_samples_with_copies(spark, data_dir))


def throughput_wire(throughput: DataFrame, *more: str) -> DataFrame:
    """The keyed JSON record the throughput output topic carries; nulls are
    written out rather than dropped. ``more`` names further columns to keep."""
    value = F.to_json(F.struct(*[F.col(c) for c in (*LABELS, "throughput_bps")]),
                      {"ignoreNullFields": "false"})
    return throughput.select("key", "window_start", *more, F.col("result_key").alias("wire_key"),
                             value.alias("wire_value"))


def throughput_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return throughput_wire(link_throughput(spark, data_dir))


def counter_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window aggregates a throughput value is built from."""
    samples = counter_samples_with_copies(spark, data_dir).where(F.col("key").isNotNull())
    w = window_aggregates(samples, count_samples=True)
    return w.select("key", "window_start", "window_end", "samples", "min_bytes", "max_bytes",
                    "first_ts", "last_ts", "labels.trafficClass", "labels.link", "labels.direction")


def sliding_window_throughput(spark: SparkSession, data_dir: str,
                              width: int = 60, slide: int = 10) -> DataFrame:
    """Throughput per key over ``width``-second windows sliding by ``slide``."""
    return throughput_from_samples(counter_samples_with_copies(spark, data_dir), width, slide)


def label_keyed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput grouped by the payload's own labels instead of the record key."""
    from .counters import samples_with_labels_key
    s = samples_with_labels_key(spark, data_dir).withColumn(
        "series", series_key(F.col("link"), F.col("trafficClass"), F.col("direction")))
    w = (s.withColumn("window_start", floor_time(F.col("ts"), WINDOW_SECONDS))
         .groupBy("series", "window_start")
         .agg(F.count("*").alias("samples"), F.min("bytes").alias("min_bytes"),
              F.max("bytes").alias("max_bytes")))
    return w.select("series", "window_start", add_seconds(F.col("window_start"), WINDOW_SECONDS).alias("window_end"),
                    "samples", bit_rate(F.col("min_bytes"), F.col("max_bytes"), WINDOW_SECONDS).alias("throughput_bps"))


def direction_totals(throughput: DataFrame) -> DataFrame:
    """Throughput per link, direction and window, summed over classes."""
    return (throughput.where(F.col("link").isNotNull() & F.col("direction").isNotNull())
            .groupBy("link", "direction", "window_start")
            .agg(F.count("*").alias("series"), F.sum("throughput_bps").alias("throughput_bps")))


def link_direction_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction_totals(link_throughput(spark, data_dir))


def top_series_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the largest summed throughput in every UTC hour.

    ``row_number() <= k`` lets Spark keep only a partial top-k per task before
    the shuffle.
    """
    from pyspark.sql import Window
    per_key = (link_throughput(spark, data_dir)
               .groupBy(floor_time(F.col("window_start"), 3600).alias("hour"), "key")
               .agg(F.sum("throughput_bps").alias("bps_sum")))
    w = Window.partitionBy("hour").orderBy(F.col("bps_sum").desc(), F.col("key").asc())
    return (per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", "rank", "key", "bps_sum"))


def link_utilization(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Share of a link's available rate used per direction and window.

    The rate is an as-of look-up by link name into the capacity entries at or
    before the window start, whichever site sent them. Rows here are window
    totals (at most 360 per link, direction and hour), so hourly scan
    buckets are bounded by construction.
    """
    from ..operators.scans import asof_latest
    from ..plans.profile import capacity_messages
    from ..functions.rates import time_bucket
    totals = direction_totals(link_throughput(spark, data_dir))
    caps = capacity_messages(spark, data_dir)
    # Last entry per link name within each message, found inside the array.
    entries = caps.select("partition", "offset", "ts", F.posexplode("entries").alias("pos", "e"),
                          "entries")
    last_entry = entries.where(~F.exists(
        F.slice("entries", F.col("pos") + 2, F.size("entries")),
        lambda x: x["linkname"] == F.col("e.linkname")))
    right = last_entry.select(F.col("e.linkname").alias("link"), "ts", F.lit(0).alias("rank"),
                              "partition", "offset", F.col("e.rate").alias("__rate"))
    left = totals.withColumn("ts", F.col("window_start")).withColumn("rank", F.lit(1))
    joined = asof_latest(left, right, ["link"], ["ts", "rank", "partition", "offset"],
                         F.col("__rate"), "rate", lambda df: time_bucket(F.col("ts"), bucket_seconds))
    return joined.select("link", "direction", "window_start", "throughput_bps", "rate",
                         F.when(F.col("rate") != 0, F.col("throughput_bps") / F.col("rate")).alias("utilization"))


def spoke_window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput per site, direction and window via the link registry.

    The registry has one row per link, so the left join never duplicates a
    row; AQE broadcasts it when its measured size is small.
    """
    from ..sources.feeds import read_table
    totals = direction_totals(link_throughput(spark, data_dir))
    registry = read_table(spark, data_dir, "site_links").select("link", "spoke")
    return (totals.join(registry, "link", "left")
            .groupBy("spoke", "direction", "window_start")
            .agg(F.count_distinct("link").alias("links"), F.sum("throughput_bps").alias("throughput_bps")))


def class_mir_breaches(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Windows where a class carried more than the MIR of the profile in force.

    The profile is an as-of look-up by (link, class name) into the traffic
    messages at or before the window start; within a message the first class
    of that name on that link counts. Rows are window results (at most 360
    per series and hour), so hourly scan buckets are bounded by construction.
    """
    from ..operators.scans import asof_latest
    from ..functions.rates import time_bucket
    from ..operators.decode import traffic_class_rows
    from ..plans.profile import traffic_messages_with_copies
    # Copies are harmless: the per-message grouping below keeps one row per class name.
    classes = traffic_class_rows(traffic_messages_with_copies(spark, data_dir)).where(F.col("name").isNotNull())
    first = (classes.groupBy("partition", "offset", "ts", "link", "name")
             .agg(F.min_by("mir", F.struct("link_pos", "class_pos")).alias("mir")))
    right = first.select("link", F.col("name").alias("trafficClass"), "ts", F.lit(0).alias("rank"),
                         "partition", "offset", (F.col("mir") * F.lit(1e6)).alias("__mir"))
    rows = link_throughput(spark, data_dir).where(F.col("link").isNotNull() & F.col("trafficClass").isNotNull())
    left = rows.withColumn("ts", F.col("window_start")).withColumn("rank", F.lit(1))
    joined = asof_latest(left, right, ["link", "trafficClass"], ["ts", "rank", "partition", "offset"],
                         F.col("__mir"), "mir_bps", lambda df: time_bucket(F.col("ts"), bucket_seconds))
    return (joined.where(F.col("mir_bps").isNotNull() & (F.col("throughput_bps") > F.col("mir_bps")))
            .select("key", "window_start", "link", "trafficClass", "direction", "throughput_bps", "mir_bps"))


def throughput_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of window throughput per
    link and UTC hour (rank error at most 1/accuracy of the group)."""
    t = link_throughput(spark, data_dir).where(F.col("link").isNotNull())
    q = F.percentile_approx("throughput_bps", [0.5, 0.95, 0.99], accuracy)
    return (t.groupBy("link", floor_time(F.col("window_start"), 3600).alias("hour"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("link", "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def throughput_anomalies(spark: SparkSession, data_dir: str, threshold: float = 4.0,
                         min_windows: int = 30, accuracy: int = 1000) -> DataFrame:
    """Score every window of a series against that series' normal level.

    The normal level is learned per series as the median throughput and the
    median absolute deviation from it (both approximate, computed by partial
    aggregation); ``score`` is the deviation in robust standard units
    (1.4826 * MAD). A window is flagged when the series has at least
    ``min_windows`` windows and ``|score|`` exceeds ``threshold``.

    The window table is written once and read by the three passes that
    need it, instead of being recomputed from the raw counters by each.
    """
    t = materialize(spark, link_throughput(spark, data_dir), "throughput_anomalies")
    med = t.groupBy("key").agg(F.percentile_approx("throughput_bps", 0.5, accuracy).alias("median_bps"),
                               F.count("*").alias("windows"))
    dev = t.join(med, "key").withColumn("abs_dev", F.abs(F.col("throughput_bps") - F.col("median_bps")))
    mad = dev.groupBy("key").agg(F.percentile_approx("abs_dev", 0.5, accuracy).alias("mad_bps"))
    scored = dev.join(mad, "key")
    scale = F.col("mad_bps") * F.lit(1.4826)
    score = F.when(scale > 0, (F.col("throughput_bps") - F.col("median_bps")) / scale)
    return scored.select(
        "key", "window_start", "throughput_bps", "median_bps", "mad_bps", "windows",
        score.alias("score"),
        ((F.col("windows") >= min_windows) & F.coalesce(F.abs(score) > threshold,
                                                        (scale == 0) & (F.col("throughput_bps") != F.col("median_bps"))))
        .alias("is_anomaly"))


BACKFILL_FROM = "2026-03-02T06:00:00Z"
BACKFILL_TO = "2026-03-02T12:00:00Z"


def _window_bound(ts: str) -> datetime:
    t = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    t = t.replace(tzinfo=t.tzinfo or timezone.utc)
    if t.timestamp() % WINDOW_SECONDS:
        raise ValueError(f"backfill bounds must be multiples of {WINDOW_SECONDS} seconds: {ts}")
    return t


def _starts_between(lo: datetime, hi: datetime) -> Column:
    return (F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi))


def read_throughput_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of a result table that :func:`backfill_throughput` keeps."""
    return (spark.read.schema(THROUGHPUT_TABLE_DDL).parquet(table_path)
            .where(F.col("key").isNotNull()).select(*THROUGHPUT_COLUMNS))


def backfill_throughput(spark: SparkSession, data_dir: str, table_path: str,
                        start: str = BACKFILL_FROM, end: str = BACKFILL_TO) -> None:
    """Recompute throughput for windows starting in ``[start, end)`` and
    replace exactly those rows of the result table.

    The table is partitioned by the UTC hour of ``window_start``; dynamic
    partition overwrite rewrites only the hours that the range touches, so the
    job is idempotent. Rows of these hours outside the range are carried over.
    Each rewritten hour also gets a marker row without a key, so that an hour
    whose corrected input is empty is replaced too. A window's records all lie
    inside it, so the range becomes a record-time filter that reaches the
    Parquet scan.
    """
    lo, hi = _window_bound(start), _window_bound(end)
    first = lo.replace(minute=0, second=0)
    hours = max(0, -int((first - hi).total_seconds() // 3600))
    last = first + timedelta(hours=hours)
    samples = counter_samples_with_copies(spark, data_dir).where(
        (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    rows = throughput_from_samples(samples)
    if (first, last) != (lo, hi) and path_exists(spark, table_path):
        edges = read_throughput_table(spark, table_path).where(_starts_between(first, lo) | _starts_between(hi, last))
        # Written down first, as the hours they come from are about to be replaced.
        rows = rows.unionByName(materialize(spark, edges, "throughput-edges"))
    markers = spark.range(hours).select(
        F.timestamp_seconds(F.col("id") * 3600 + int(first.timestamp())).alias("window_start"))
    rows = rows.unionByName(markers, allowMissingColumns=True).withColumn(
        "window_hour", F.date_format(floor_time(F.col("window_start"), 3600), "yyyy-MM-dd'T'HH"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_hour").parquet(table_path))


def throughput_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        start: str = BACKFILL_FROM, end: str = BACKFILL_TO) -> DataFrame:
    """Backfill the range into the result table and return the table's rows
    in that range."""
    path = table_path or new_run_dir(spark, "throughput_backfill") + "/table"
    backfill_throughput(spark, data_dir, path, start, end)
    return read_throughput_table(spark, path).where(_starts_between(_window_bound(start), _window_bound(end)))
