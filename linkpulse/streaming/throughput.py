"""Streaming link throughput.

The windowed aggregate is the batch one (min, max and latest labels per
record key and 10-second window) run in update mode: each micro-batch emits
the windows whose result changed, without waiting for them to close. A
watermark bounds how long windows stay open for late records (one day by
default); the checkpoint keeps open windows and read positions across
restarts, so a resumed job continues each window from its saved min and max.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.decode import decode_counters
from ..operators.validation import accepted
from ..plans.throughput import THROUGHPUT_COLUMNS, throughput_wire, window_aggregates
from ..functions.rates import bit_rate, series_key
from ..sources.feeds import read_feed_stream, table_path
from .runner import batch_writer, latest_per_key, read_batches, run_to_end, start

WINDOW_SECONDS = 10
DEFAULT_LATENESS = "1 day"


def throughput_stream(stream: DataFrame, lateness: str = DEFAULT_LATENESS,
                      seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Running throughput per record key and window over a counter stream."""
    samples = decode_counters(accepted(stream, "counter_feed")).where(F.col("key").isNotNull())
    w = window_aggregates(samples.withWatermark("ts", lateness), seconds)
    return w.select(
        "key", "window_start", "window_end",
        F.col("labels.trafficClass").alias("trafficClass"), F.col("labels.link").alias("link"),
        F.col("labels.direction").alias("direction"),
        bit_rate(F.col("min_bytes"), F.col("max_bytes"), seconds).alias("throughput_bps"),
        series_key(F.col("labels.link"), F.col("labels.trafficClass"), F.col("labels.direction")).alias("result_key"),
        "last_record.partition", "last_record.offset")


def throughput_sink(out_dir: str, publish: Callable[[DataFrame, int], None] | None = None):
    """Per micro-batch: write the changed rows once, then their wire records
    from what was written (the stateful plan is not run twice).

    ``partition`` and ``offset`` name each window's last record. ``publish``
    gets the rows written by the batch.
    """
    rows_writer = batch_writer(f"{out_dir}/updates")
    wire_writer = batch_writer(f"{out_dir}/wire", fmt="json")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows_writer(batch, batch_id)
        written = batch.sparkSession.read.parquet(f"{out_dir}/updates/batch_id={batch_id}")
        wire_writer(throughput_wire(written).select(F.col("wire_key").alias("key"),
                                                    F.col("wire_value").alias("value")), batch_id)
        if publish:
            publish(written, batch_id)
    return sink


def start_throughput(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                     publish: Callable[[DataFrame, int], None] | None = None, **trigger) -> StreamingQuery:
    """Start the throughput job on a stream of the counter feed."""
    return start(throughput_stream(stream, lateness), throughput_sink(out_dir, publish), checkpoint,
                 output_mode="update", **trigger)


def run_throughput_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          lateness: str = DEFAULT_LATENESS,
                          max_files_per_trigger: int | None = None) -> None:
    stream = read_feed_stream(spark, source, "counter_feed", max_files_per_trigger)
    run_to_end(start_throughput(stream, out_dir, checkpoint, lateness))


def throughput_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted update with its batch id."""
    return read_batches(spark, f"{out_dir}/updates")


def throughput_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted result table: per (key, window_start) the newest update.

    The update log is merged on read, so a micro-batch only ever appends its
    own folder and a replayed batch replaces it.
    """
    return latest_per_key(throughput_updates(spark, out_dir), ["key", "window_start"]).select(*THROUGHPUT_COLUMNS)


def link_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..session import new_run_dir
    run = new_run_dir(spark, "link_throughput_stream")
    run_throughput_stream(spark, table_path(data_dir, "counter_feed"), f"{run}/out", f"{run}/checkpoint")
    return throughput_table(spark, f"{run}/out")
