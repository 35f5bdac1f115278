"""The continuous job publishes what the batch jobs return."""

import json
import time

import pytest
from pyspark.sql import functions as F

from linkpulse.plans import alarms, feeds, profile, throughput
from linkpulse.sources.feeds import FEED_TOPICS, read_feed, read_feed_stream
from linkpulse.streaming.publish import OutputJob, output_topics_stream, published, quarantined

from .compare import close, diff, rows_of_spark


def parsed(df):
    """Rows by record, with throughput and profile values as JSON."""
    rows = {}
    for r in df.collect():
        value = r.value if r.topic.endswith("alarms") else json.loads(r.value)
        assert rows.setdefault((r.topic, r.partition, r.offset), (r.record_key, value)) == (r.record_key, value)
    return rows


def expected(spark, d):
    """The three batch jobs' records; a window's record is its last accepted one."""
    alarm = alarms.alarm_routing(spark, d).withColumnRenamed("out_topic", "topic")
    samples = throughput.counter_samples_with_copies(spark, d)
    last = throughput.window_aggregates(samples).select("key", "window_start", "last_record.*")
    rates = throughput.throughput_wire_records(spark, d).join(last, ["key", "window_start"])
    groups = profile.profile_wire_records(spark, d)
    both = [df.select(F.lit(t).alias("topic"), "partition", "offset", F.col("wire_key").alias("record_key"), F.col("wire_value").alias("value"))
            for df, t in ((rates, "throughput_result"), (groups, "profile_result"))]
    return parsed(alarm.select(*both[0].columns).union(both[0]).union(both[1]))


def test_publishes_all_results(spark, data_root):
    d = f"{data_root}/odd"
    found, want = output_topics_stream(spark, d), expected(spark, d)
    assert found.columns == ["topic", "partition", "offset", "record_key", "value"]
    assert found.count() == len(want) and set(parsed(found)) == set(want)
    for record, row in parsed(found).items():
        assert close(list(row), list(want[record])), record


def test_stops_and_resumes(spark, data_root, tmp_path):
    """A continuous run over half of each feed is stopped, and a second one reads the rest and the first half again."""
    d = f"{data_root}/sf0.001"
    sent = []

    def streams():
        return {f: read_feed_stream(spark, str(tmp_path / f), f) for f in FEED_TOPICS}

    def deliver(part):
        for feed in FEED_TOPICS:
            rows = read_feed(spark, d, feed)
            half = F.lit("2026-03-02 12:00:00").cast("timestamp")
            rows.where((F.col("ts") < half) if part == 0 else F.lit(True)).coalesce(1).write.mode("append").parquet(str(tmp_path / feed))

    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    deliver(0)
    job = OutputJob(streams(), out, checkpoint, available_now=False, processing_time="1 second",
                    send=lambda records: sent.extend(r.topic for r in records.select("topic").collect()))
    end = time.monotonic() + 120
    while any(q.lastProgress is None for q in job.queries) and time.monotonic() < end:
        time.sleep(0.2)
    job.stop()
    assert not any(q.isActive for q in job.queries) and set(sent) == {
        "severealarms", "nonseverealarms", "throughput_result", "profile_result"}
    first = published(spark, out).count()
    deliver(1)
    OutputJob(streams(), out, checkpoint).wait()
    found = published(spark, out)
    want = expected(spark, d)
    assert 0 < first < found.count() == len(want) and set(parsed(found)) == set(want)
    rejects = quarantined(spark, out).select("topic", "partition", "offset", "reason")
    a, b = rows_of_spark(rejects), rows_of_spark(feeds.feed_rejects(spark, d))
    assert a == b, diff(a, b)


def test_a_failing_part_stops_the_job(spark, data_root, tmp_path):
    streams = {f: read_feed_stream(spark, f"{data_root}/sf0.001/{f}.parquet", f) for f in FEED_TOPICS}
    broken = streams["alarm_feed"].withColumn("value", F.raise_error(F.lit("made up")).cast("string"))
    job = OutputJob(streams | {"alarm_feed": broken}, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    with pytest.raises(Exception, match="made up"):
        job.wait()
    assert not any(q.isActive for q in job.queries)
