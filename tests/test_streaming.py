"""Streaming jobs reproduce the batch jobs on the same input."""

import pytest

from linkpulse.plans import alarms, feeds, profile, throughput
from linkpulse.streaming import feeds as sfeeds
from linkpulse.streaming import profile as sprofile
from linkpulse.streaming import throughput as sthroughput

from .compare import diff, rows_of_spark

PAIRS = [
    (sfeeds.alarm_routing_stream, alarms.alarm_routing),
    (sthroughput.link_throughput_stream, throughput.link_throughput),
    (sfeeds.stream_dedup_counters, feeds.dedup_counter_feed),
    (sprofile.channel_profile_stream, profile.channel_profile),
]


@pytest.mark.parametrize("stream_fn,batch_fn", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, data_root, stream_fn, batch_fn):
    d = f"{data_root}/odd"
    s = stream_fn(spark, d)
    b = batch_fn(spark, d).select(*s.columns)
    a, c = rows_of_spark(s), rows_of_spark(b)
    assert a == c, diff(a, c)


def test_severe_minutes_counts_distinct_severe(spark, data_root):
    from pyspark.sql import functions as F
    d = f"{data_root}/odd"
    s = sfeeds.severe_alarm_minutes_stream(spark, d)
    t = alarms.alarm_table(spark, d).where(F.col("severity") == "Critical")
    b = (t.groupBy("source", F.window("ts", "1 minute").alias("w")).agg(F.count("*").alias("severe"))
         .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "severe"))
    assert rows_of_spark(s) == rows_of_spark(b.select(*s.columns))
