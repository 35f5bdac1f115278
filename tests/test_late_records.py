"""Records that arrive long after newer ones; every record here is made up."""

import json

import pandas as pd
import pytest

from linkpulse.streaming import feeds, profile, throughput

NEW, OLD = "2026-03-09T12:00:00", "2026-03-05T08:00:00"


def records(topic, rows, spoke=None):
    frame = pd.DataFrame([{"key": "k", "value": json.dumps(v), "topic": topic, "partition": 0, "offset": o,
                           "ts": pd.Timestamp(ts, tz="UTC")} for o, ts, v in rows]).astype({"partition": "int32"})
    return frame.assign(spoke=spoke) if spoke else frame


def deliver(folder, frames):
    """Files of one micro-batch each, in order."""
    import os
    import time
    folder.mkdir(exist_ok=True)
    for frame in frames:
        n = len(list(folder.iterdir()))
        path = folder / f"part-{n:03}.parquet"
        frame.to_parquet(path, index=False, coerce_timestamps="ms")
        os.utime(path, (time.time() - 1000 + n, time.time() - 1000 + n))
    return str(folder)


@pytest.mark.parametrize("job", ["route", "dedup"])
def test_a_late_record_is_written_once(spark, tmp_path, job):
    late = (1, OLD, {"severity": "Critical", "bytes": 1})
    source = deliver(tmp_path / "in", [records("t", [(5, NEW, {"severity": "x", "bytes": 1})]), records("t", [late, late])])
    run = feeds.run_alarm_routing_stream if job == "route" else feeds.run_counter_dedup_stream
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    run(spark, source, out, checkpoint, 1)
    deliver(tmp_path / "in", [records("t", [late, (2, OLD, {"severity": "y", "bytes": 2})])])
    run(spark, source, out, checkpoint, 1)
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 2, 5]


def test_a_late_traffic_message_gets_its_profile_once(spark, tmp_path):
    link = [{"link": "L1", "trafficclass": []}]
    late = (1, OLD, link)
    sources = {
        "traffic_feed": deliver(tmp_path / "t", [records("traffic", r, "s1") for r in ([(5, NEW, link)], [late, late], [late])]),
        "capacity_feed": deliver(tmp_path / "c", [records("c", [(1, OLD, [{"linkname": "L1", "avaiableIPrate": 9}])], "s1")]),
        "route_feed": deliver(tmp_path / "r", [records("r", [(1, OLD, {"links": []})], "s1")])}
    profile.run_profile_stream(spark, sources, str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert sorted(r.offset for r in profile.profiles_written(spark, str(tmp_path / "out")).collect()) == [1, 5]


@pytest.mark.parametrize("lateness,windows", [("10 minutes", 2), ("30 days", 3)])
def test_the_lateness_bound_closes_windows(spark, tmp_path, lateness, windows):
    source = deliver(tmp_path / "in", [records("throughput", [(i, ts, {"bytes": i})]) for i, ts in enumerate(
        (NEW, "2026-03-09T12:00:30", OLD))])
    throughput.run_throughput_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"), lateness, 1)
    assert throughput.throughput_table(spark, str(tmp_path / "out")).count() == windows
