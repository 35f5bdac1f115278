"""The alarm, throughput and profile jobs as one continuous job.

Every result becomes a record for a message bus: ``topic``, ``record_key`` and
``value``, and with ``partition`` and ``offset`` the input record behind it.

| topic | records |
| --- | --- |
| ``severealarms``, ``nonseverealarms`` | alarms as sent |
| ``throughput_result`` | a window's throughput, whenever it changes |
| ``profile_result`` | the profile of each traffic message with a capacity snapshot |

Results are first written as files, each once, also across restarts. ``send``
then passes a micro-batch's records on, for example to ``sinks.write_kafka``. A
micro-batch that failed after sending is sent again, so a bus may get a record twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.validation import rejected
from ..plans.profile import profile_wire
from ..plans.throughput import throughput_wire
from ..session import new_run_dir
from ..sources.feeds import FEED_TOPICS, SPOKE_FEEDS, read_feed_stream, table_path
from .feeds import quarantined_alarms_written, routed_alarms_written, start_alarm_routing
from .profile import profiles_written, start_profiles
from .runner import latest_per_key, once_writer, read_batches, start
from .throughput import DEFAULT_LATENESS, start_throughput, throughput_updates

THROUGHPUT_TOPIC, PROFILE_TOPIC = "throughput_result", "profile_result"
Send = Callable[[DataFrame], None]


def alarm_records(routed: DataFrame) -> DataFrame:
    return routed.select(F.col("out_topic").alias("topic"), "partition", "offset", "record_key", "value")


def throughput_records(updates: DataFrame) -> DataFrame:
    wire = throughput_wire(updates, "partition", "offset")
    return _records(wire, THROUGHPUT_TOPIC)


def profile_records(profiles: DataFrame) -> DataFrame:
    return _records(profile_wire(profiles), PROFILE_TOPIC)


def _records(wire: DataFrame, topic: str) -> DataFrame:
    return wire.select(F.lit(topic).alias("topic"), "partition", "offset", F.col("wire_key").alias("record_key"),
                       F.col("wire_value").alias("value"))


def _reject_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Unusable counter, capacity, route and traffic records. The alarm job keeps its own."""
    return reduce(DataFrame.unionByName, [
        rejected(stream, feed).select("topic", "partition", "offset", "key", "value", "ts", F.col("reject_reason").alias("reason"))
        for feed, stream in streams.items() if feed != "alarm_feed"])


class OutputJob:
    """Runs all jobs on streams of the five feeds (any with the feed envelope)
    until it is stopped, or with ``available_now`` to their present end.

    Output goes below ``out_dir``. Starting again with the same ``checkpoint``
    resumes where the job stopped.
    """

    def __init__(self, streams: dict[str, DataFrame], out_dir: str, checkpoint: str, send: Send | None = None,
                 lateness: str = DEFAULT_LATENESS, **trigger):
        def publish(records_of: Callable[[DataFrame], DataFrame]):
            return (lambda written, batch_id: send(records_of(written))) if send else None

        self.queries: list[StreamingQuery] = []
        try:
            self.queries.append(start_alarm_routing(
                streams["alarm_feed"], f"{out_dir}/alarms", f"{checkpoint}/alarms", publish(alarm_records), **trigger))
            self.queries.append(start_throughput(
                streams["counter_feed"], f"{out_dir}/throughput", f"{checkpoint}/throughput", lateness,
                publish(throughput_records), **trigger))
            self.queries.append(start_profiles(
                {f: streams[f] for f in SPOKE_FEEDS}, f"{out_dir}/profiles", f"{checkpoint}/profiles",
                publish=publish(profile_records), **trigger))
            self.queries.append(start(_reject_stream(streams), once_writer(f"{out_dir}/rejects", ["topic", "partition", "offset"]),
                                      f"{checkpoint}/rejects", **trigger))
        except Exception:
            self.stop(patience=0)
            raise

    def wait(self, poll: float = 0.2) -> None:
        """Wait until the job ends. If one part fails, the others are stopped and its error is raised."""
        while any(q.isActive for q in self.queries) and not any(q.exception() for q in self.queries):
            time.sleep(poll)
        failure = next((e for e in (q.exception() for q in self.queries) if e), None)
        if failure:
            self.stop()
            raise failure

    def stop(self, patience: float = 60) -> None:
        """Stop after the micro-batches under way, or after ``patience`` seconds.

        A micro-batch that is cut off is repeated after a restart, so nothing
        is lost or repeated in either case.
        """
        end = time.monotonic() + patience
        for query in self.queries:
            while query.isActive and query.status["isTriggerActive"] and time.monotonic() < end:
                time.sleep(0.05)
            query.stop()


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records published so far; of each throughput window only the last."""
    windows = latest_per_key(throughput_updates(spark, f"{out_dir}/throughput"), ["key", "window_start"])
    return reduce(DataFrame.unionByName, [
        alarm_records(routed_alarms_written(spark, f"{out_dir}/alarms")), throughput_records(windows),
        profile_records(profiles_written(spark, f"{out_dir}/profiles"))])


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records of the five feeds that could not be used, with the reason."""
    alarms = quarantined_alarms_written(spark, f"{out_dir}/alarms").select(
        F.lit(FEED_TOPICS["alarm_feed"]).alias("topic"), "partition", "offset", F.col("record_key").alias("key"), "value", "reason")
    return alarms.unionByName(read_batches(spark, f"{out_dir}/rejects").select(*alarms.columns))


def output_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs over the five feeds read as streams, and return what they published."""
    run = new_run_dir(spark, "output_topics")
    streams = {f: read_feed_stream(spark, table_path(data_dir, f), f) for f in FEED_TOPICS}
    OutputJob(streams, f"{run}/out", f"{run}/checkpoint").wait()
    return published(spark, f"{run}/out")
