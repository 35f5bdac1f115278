"""Alarm routing and alarm analytics.

Every alarm goes to exactly one of two outputs: ``severealarms`` when its
severity is exactly the text ``Critical`` (case, spacing and look-alike
letters matter, ``suppress`` is ignored), otherwise ``nonseverealarms``.
Records that cannot be routed (no JSON object, or no severity field) are
quarantined with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.json_fields import as_string, field, kind, parse_payload
from ..functions.rates import floor_time
from ..operators.decode import decode_alarms
from ..operators.followups import follow_counts
from ..operators.hold_off import notifications
from ..operators.records import distinct_within_feed
from ..operators.sessions import sessionize
from ..operators.validation import accepted, keep_where
from ..sources.feeds import read_feed
from ..sources.sinks import write_partitioned
from ..session import new_run_dir

SEVERE_TOPIC = "severealarms"
NON_SEVERE_TOPIC = "nonseverealarms"
SEVERE_VALUE = "Critical"
SESSION_GAP_SECONDS = 300
HOLD_OFF_SECONDS = 900
FOLLOW_SECONDS = 300


def out_topic(severity: Column) -> Column:
    """Output topic for a severity string (NULL or other text is non-severe)."""
    return F.when(severity == F.lit(SEVERE_VALUE), SEVERE_TOPIC).otherwise(NON_SEVERE_TOPIC)


def decoded_alarms(envelope: DataFrame) -> DataFrame:
    """Routable alarms, typed, with their output topic. Copies are kept."""
    return decode_alarms(accepted(envelope, "alarm_feed")) \
        .withColumn("out_topic", out_topic(F.col("severity")))


def route_alarms(envelope: DataFrame) -> DataFrame:
    """One row per distinct routable alarm record with its output topic."""
    return decoded_alarms(distinct_within_feed(envelope)).select(
        "partition", "offset", F.col("key").alias("record_key"), "value", "out_topic")


def alarm_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_alarms(read_feed(spark, data_dir, "alarm_feed"))


def run_alarm_routing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Route the alarm feed and write the severe, non-severe and quarantine
    outputs below ``out_dir``. Each output record keeps its key and payload."""
    from ..plans.feeds import rejects_of
    envelope = read_feed(spark, data_dir, "alarm_feed")
    routed = route_alarms(envelope)
    paths = {"routed": f"{out_dir}/routed", "quarantine": f"{out_dir}/quarantine"}
    write_partitioned(routed, paths["routed"], ["out_topic"])
    write_partitioned(rejects_of(distinct_within_feed(envelope), "alarm_feed"),
                      paths["quarantine"], ["reason"])
    return paths


def alarm_routing_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job into a fresh folder and read back both outputs."""
    paths = run_alarm_routing(spark, data_dir, new_run_dir(spark, "alarm_routing"))
    # A schema of its own lets an output without any alarm be read too.
    return spark.read.schema(
        "partition int, offset long, record_key string, value string, out_topic string").parquet(paths["routed"])


def alarm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of every distinct routable alarm."""
    alarms = decode_alarms(accepted(read_feed(spark, data_dir, "alarm_feed"), "alarm_feed"))
    return distinct_within_feed(alarms.drop("key", "value"))


def alarm_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routed alarms per source, UTC hour and output topic.

    Counting distinct record ids lets Spark de-duplicate and count in two
    partial-aggregation steps instead of shuffling every record to its group.
    """
    alarms = decoded_alarms(read_feed(spark, data_dir, "alarm_feed"))
    return (alarms.withColumn("hour", floor_time(F.col("ts"), 3600))
            .groupBy("source", "hour", "out_topic")
            .agg(F.count_distinct("partition", "offset").alias("alarms")))


def alarm_severity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct severity value carried by alarm objects, with counts."""
    env = read_feed(spark, data_dir, "alarm_feed").withColumn("payload", parse_payload(F.col("value")))
    objects = keep_where(env, kind(F.col("payload")) == "object")
    sev = field(F.col("payload"), "severity")
    return (objects.select("partition", "offset", as_string(sev).alias("severity"),
                           sev.isNotNull().alias("present"))
            .groupBy("severity", "present")
            .agg(F.count_distinct("partition", "offset").alias("records")))


def alarm_source_sessions(spark: SparkSession, data_dir: str,
                          gap_seconds: int = SESSION_GAP_SECONDS,
                          bucket_seconds: int | None = None) -> DataFrame:
    """Bursts of each source's alarms, split by ``gap_seconds`` of quiet.

    The scan buckets are sized from the feed's peak alarm rate, which bounds
    the rate of any one source, so sizing needs no payload parsing.
    """
    if bucket_seconds is None:
        from ..operators.scans import auto_bucket_seconds
        bucket_seconds = auto_bucket_seconds(read_feed(spark, data_dir, "alarm_feed"), [], "ts")
    alarms = (decoded_alarms(read_feed(spark, data_dir, "alarm_feed"))
              .select("source", "partition", "offset", "ts", "out_topic")
              .where(F.col("source").isNotNull())
              .withColumn("is_severe", (F.col("out_topic") == SEVERE_TOPIC).cast("int")))
    sessions = sessionize(alarms, ["source"], ["ts", "partition", "offset"], "ts", gap_seconds, bucket_seconds,
                          distinct_on=["partition", "offset"])
    return (sessions.groupBy("source", "session_start")
            .agg(F.max("ts").alias("last_ts"), F.count("*").alias("alarms"),
                 F.sum("is_severe").cast("bigint").alias("severe"))
            .select("source", "session_start",
                    (F.col("last_ts") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                    "alarms", "severe"))


def severe_alarm_notifications(spark: SparkSession, data_dir: str, hold_off_seconds: int = HOLD_OFF_SECONDS,
                               bucket_seconds: int | None = None) -> DataFrame:
    """Severe alarms as notifications, at most one per source and fault name in ``hold_off_seconds``.

    Repeats don't extend the hold-off, so an endless series of alarms notifies
    again and again.
    """
    severe = decoded_alarms(read_feed(spark, data_dir, "alarm_feed")).where(F.col("out_topic") == SEVERE_TOPIC)
    return notifications(severe, ["source", "name"], hold_off_seconds, bucket_seconds)


def alarm_followups(spark: SparkSession, data_dir: str, within_seconds: int = FOLLOW_SECONDS) -> DataFrame:
    """How often each kind of fault is followed by each other kind at the same source.

    Of a pair of faults, the one that is followed far more often than it is
    preceded comes first and may cause the other.
    """
    return follow_counts(alarm_table(spark, data_dir), within_seconds)
