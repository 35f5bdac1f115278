"""Streaming alarm routing, counter de-duplication and severe-alarm counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json_fields import as_string, field
from ..functions.rates import add_seconds
from ..operators.decode import decode_alarms
from ..operators.sessions import merge_sessions
from ..operators.validation import accepted, keep_where, with_validation
from ..plans.alarms import SESSION_GAP_SECONDS, SEVERE_VALUE, out_topic
from ..sources.feeds import read_feed_stream, table_path
from ..sources.keyed import KeyedTable
from .runner import BATCH_COL, HOUR_COL, batch_writer, latest_per_key, once_writer, read_batches, run_to_end, start

DEFAULT_LATENESS = "1 day"


def dedup_stream(stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                 id_cols=("topic", "partition", "offset")) -> DataFrame:
    """Pass each record once, whichever micro-batches its copies arrive in.

    Copies share their ``ts``, so record ids only need to be remembered for
    ``lateness`` after the newest time seen; the state stays bounded.
    """
    return stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(list(id_cols))


def route_alarm_stream(stream: DataFrame) -> DataFrame:
    """Validate and route a stream of alarm envelopes, copies included.

    Rows carry ``out_topic`` (``severealarms``/``nonseverealarms``) or, for
    records that cannot be routed, ``reason``.
    """
    checked = with_validation(stream, "alarm_feed")
    sev = F.col("payload")
    return checked.select(
        "partition", "offset", F.col("key").alias("record_key"), "value", "ts",
        F.when(F.col("reject_reason").isNull(), out_topic(as_string(field(sev, "severity")))).alias("out_topic"),
        F.col("reject_reason").alias("reason"))


def alarm_routing_sink(out_dir: str, publish: Callable[[DataFrame, int], None] | None = None):
    """Per micro-batch, one write: severe, non-severe and quarantined records
    land in ``output`` partitions, each record once. ``publish`` gets the
    routed ones."""
    writer = once_writer(out_dir, ["partition", "offset"], ["output"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        written = writer(batch.withColumn("output", F.coalesce(F.col("out_topic"), F.lit("quarantine"))), batch_id)
        if publish:
            publish(written.where(F.col("output") != "quarantine"), batch_id)
    return sink


def start_alarm_routing(stream: DataFrame, out_dir: str, checkpoint: str,
                        publish: Callable[[DataFrame, int], None] | None = None, **trigger) -> StreamingQuery:
    """Start the routing job on a stream of the alarm feed."""
    return start(route_alarm_stream(stream), alarm_routing_sink(out_dir, publish), checkpoint, **trigger)


def run_alarm_routing_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    stream = read_feed_stream(spark, source, "alarm_feed", max_files_per_trigger)
    run_to_end(start_alarm_routing(stream, out_dir, checkpoint))


def routed_alarms_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, out_dir).where(F.col("output") != "quarantine")
            .select("partition", "offset", "record_key", "value", "out_topic"))


def quarantined_alarms_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, out_dir).where(F.col("output") == "quarantine")
            .select("partition", "offset", "record_key", "value", "reason"))


def alarm_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the alarm feed read as a stream; return everything written."""
    from ..session import new_run_dir
    run = new_run_dir(spark, "alarm_routing_stream")
    run_alarm_routing_stream(spark, table_path(data_dir, "alarm_feed"), f"{run}/out", f"{run}/checkpoint")
    return routed_alarms_written(spark, f"{run}/out")


def severe_minutes(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Running count of distinct severe alarms per source and minute."""
    checked = keep_where(with_validation(dedup_stream(stream, lateness), "alarm_feed"),
                         F.col("reject_reason").isNull()).drop("reject_reason")
    alarms = decode_alarms(checked).where(F.col("severity") == F.lit("Critical"))
    return (alarms.groupBy("source", F.window("ts", "1 minute").alias("w"))
            .agg(F.count("*").alias("severe"))
            .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "severe"))


def run_severe_minutes_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    stream = read_feed_stream(spark, source, "alarm_feed", max_files_per_trigger)
    run_to_end(start(severe_minutes(stream), batch_writer(out_dir), checkpoint, output_mode="update"))


def severe_minutes_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir), ["source", "window_start"]).select(
        "source", "window_start", "window_end", "severe")


def severe_alarm_minutes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import new_run_dir
    run = new_run_dir(spark, "severe_alarm_minutes")
    run_severe_minutes_stream(spark, table_path(data_dir, "alarm_feed"), f"{run}/out", f"{run}/checkpoint")
    return severe_minutes_written(spark, f"{run}/out")


def run_counter_dedup_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Pass every counter record on once into ``out_dir`` (Parquet), however late it comes."""
    stream = read_feed_stream(spark, source, "counter_feed", max_files_per_trigger)
    passed = stream.withColumnRenamed("key", "record_key")
    run_to_end(start(passed, once_writer(out_dir, ["topic", "partition", "offset"]), checkpoint))


def stream_dedup_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import new_run_dir
    run = new_run_dir(spark, "stream_dedup_counters")
    run_counter_dedup_stream(spark, table_path(data_dir, "counter_feed"), f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out").drop(BATCH_COL, HOUR_COL)


SESSIONS_SCHEMA = "source string, session_start timestamp, last_ts timestamp, alarms bigint, severe bigint"


def alarm_sessions_sink(out_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> Callable[[DataFrame, int], None]:
    """Keeps a table of each source's alarm bursts that every micro-batch revises.

    New alarms extend, join or open bursts wherever they fall in time, so none
    comes too late, and bursts are there before they end.
    """
    write = once_writer(f"{out_dir}/alarms", ["partition", "offset"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = write(batch, batch_id)
        single = new.select("source", F.col("ts").alias("session_start"), F.col("ts").alias("last_ts"),
                            F.lit(1).cast("long").alias("alarms"), "severe")
        table = sessions_table(batch.sparkSession, out_dir)
        table.update(single, lambda rows: merge_sessions(rows, ["source"], gap_seconds), batch_id)
    return sink


def sessions_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/sessions", SESSIONS_SCHEMA, ["source"])


def start_alarm_sessions(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the session job on a stream of the alarm feed."""
    alarms = decode_alarms(accepted(stream, "alarm_feed")).select(
        "source", "partition", "offset", "ts", (F.col("severity") == SEVERE_VALUE).cast("long").alias("severe"))
    known = alarms.where(F.col("source").isNotNull()).withColumn("severe", F.coalesce("severe", F.lit(0)))
    return start(known, alarm_sessions_sink(out_dir), checkpoint, **trigger)


def run_alarm_sessions_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    stream = read_feed_stream(spark, source, "alarm_feed", max_files_per_trigger)
    run_to_end(start_alarm_sessions(stream, out_dir, checkpoint))


def alarm_sessions_written(spark: SparkSession, out_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The bursts of all alarms seen so far."""
    return sessions_table(spark, out_dir).read().select(
        "source", "session_start", add_seconds(F.col("last_ts"), gap_seconds).alias("session_end"), "alarms", "severe")
