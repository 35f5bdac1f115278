"""Counter analytics: decoded samples, restarts, per-sample rates, latest
reading per series, label consistency and approximate sketches.

Per-series look-backs use bucketed ordered scans, so a series holding a
large share of all samples is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.rates import floor_time, time_bucket
from ..operators.decode import decode_counters
from ..operators.records import distinct_within_feed
from ..operators.scans import auto_bucket_seconds, previous_row
from ..operators.validation import accepted, keep_where, with_validation
from ..sources.feeds import read_feed

SAMPLE_ORDER = ["ts", "partition", "offset"]


def counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct accepted counter record as a typed sample."""
    return distinct_within_feed(decode_counters(accepted(read_feed(spark, data_dir, "counter_feed"),
                                                         "counter_feed")))


def counter_samples_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_counters(accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed"))


def counter_bucket_seconds(spark: SparkSession, data_dir: str) -> int:
    """Bucket width for per-series scans, sized from the busiest series.

    Key and time are envelope columns, so sizing reads two columns and
    parses no payload.
    """
    return auto_bucket_seconds(read_feed(spark, data_dir, "counter_feed").where(F.col("key").isNotNull()),
                               ["key"], "ts")


def _with_previous(samples: DataFrame, bucket_seconds: int) -> DataFrame:
    """Previous sample of the series for every distinct sample; copies are
    dropped inside the scan's shuffle rather than by a shuffle of their own."""
    return previous_row(samples.select("key", *SAMPLE_ORDER, "bytes"), ["key"], SAMPLE_ORDER, ["ts", "bytes"], "prev",
                        time_bucket(F.col("ts"), bucket_seconds), distinct_on=["partition", "offset"])


def counter_resets(spark: SparkSession, data_dir: str,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Samples whose byte count is below the series' previous sample."""
    bucket_seconds = bucket_seconds or counter_bucket_seconds(spark, data_dir)
    s = _with_previous(counter_samples_with_copies(spark, data_dir), bucket_seconds)
    return (s.where(F.col("bytes") < F.col("prev.bytes"))
            .select("key", "partition", "offset", "ts", F.col("prev.bytes").alias("prev_bytes"), "bytes"))


def counter_delta_rates(spark: SparkSession, data_dir: str,
                        bucket_seconds: int | None = None) -> DataFrame:
    """Bit rate between consecutive samples of a series; a falling count is a
    restart from zero, so the new count is the growth."""
    bucket_seconds = bucket_seconds or counter_bucket_seconds(spark, data_dir)
    s = _with_previous(counter_samples_with_copies(spark, data_dir), bucket_seconds)
    delta = F.when(F.col("bytes") - F.col("prev.bytes") >= 0,
                   F.col("bytes") - F.col("prev.bytes")).otherwise(F.col("bytes"))
    seconds = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev.ts"))) / F.lit(1e6)
    return (s.where(F.col("prev.ts") < F.col("ts"))
            .select("key", "partition", "offset", "ts", F.col("prev.ts").alias("prev_ts"),
                    (delta * F.lit(8.0) / seconds).alias("bps")))


def latest_counter_reading(samples: DataFrame) -> DataFrame:
    """Newest sample per series, by (ts, partition, offset); partial
    aggregation keeps hot series cheap."""
    latest = F.max_by(F.struct("partition", "offset", "ts", "bytes", "trafficClass", "link", "direction"),
                      F.struct(*SAMPLE_ORDER))
    return samples.groupBy("key").agg(latest.alias("r")).select("key", "r.*")


def latest_counter_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_counter_reading(counter_samples_with_copies(spark, data_dir))


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key differs from ``link-class-direction-`` built from the
    payload labels (a missing label written ``null``)."""
    s = counter_samples_with_copies(spark, data_dir)
    expected = F.concat(*[F.concat(F.coalesce(F.col(c), F.lit("null")), F.lit("-"))
                          for c in ("link", "trafficClass", "direction")])
    mismatches = keep_where(s.select("partition", "offset", "key", expected.alias("expected")), F.col("key") != F.col("expected"))
    return distinct_within_feed(mismatches)


def distinct_series_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series keys per UTC hour."""
    s = decode_counters(accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed"))
    return (s.groupBy(floor_time(F.col("ts"), 3600).alias("hour"))
            .agg(F.approx_count_distinct("key", rsd).alias("approx_series")))


def heavy_series_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Series sending at least ``share`` of all accepted samples.

    Per-series counts are partial aggregates (a hot series costs one row per
    task before the shuffle); the total is a scalar subquery, so nothing is
    gathered on one task or on the driver.
    """
    recs = accepted(read_feed(spark, data_dir, "counter_feed"), "counter_feed").select("key", "partition", "offset")
    per_key = recs.groupBy("key").agg(F.count_distinct("partition", "offset").alias("est_records"))
    total = per_key.agg(F.sum("est_records")).scalar()
    return per_key.where(F.col("est_records") >= F.lit(share) * total)


def samples_with_labels_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counter records that hold a JSON object with bytes, null keys
    included, decoded as samples."""
    env = with_validation(read_feed(spark, data_dir, "counter_feed"), "counter_feed")
    ok = keep_where(env, F.col("reject_reason").isNull() | (F.col("reject_reason") == "null_key"))
    return distinct_within_feed(decode_counters(ok.drop("reject_reason")))


def latest_counter_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the newest reading of every series into a table keyed by series
    and return the table's current rows."""
    from ..session import new_run_dir
    from ..sources.keyed import merged
    path = table_path or new_run_dir(spark, "latest_counter_per_series") + "/table"
    return merged(latest_counter_per_series(spark, data_dir), path, ["key"], SAMPLE_ORDER)


def counter_silences(spark: SparkSession, data_dir: str, min_gap_seconds: int = 60,
                     bucket_seconds: int | None = None) -> DataFrame:
    """Spans in which a counter series sent no sample for at least
    ``min_gap_seconds``, to tell silent links and sessions that ended from
    idle ones. One row per gap between consecutive distinct samples of a key:
    key, gap_start (the earlier sample's time), gap_end (the later one's),
    gap_seconds."""
    bucket_seconds = bucket_seconds or counter_bucket_seconds(spark, data_dir)
    s = _with_previous(counter_samples_with_copies(spark, data_dir), bucket_seconds)
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev.ts"))) / F.lit(1e6)
    return (s.where(gap >= F.lit(float(min_gap_seconds)))
            .select("key", F.col("prev.ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_seconds")))
