"""Hourly usage and granted shares against direct computations."""

import json
from datetime import timezone

import pytest

from linkpulse.plans.usage import class_share_vs_weight, link_usage_hourly


def counter(offset, time, value, key="L-1-Web-UP-", partition=0):
    return {"key": key, "value": json.dumps({"bytes": value}), "partition": partition, "offset": offset, "ts": f"2026-03-02T{time}Z"}


def test_usage_follows_readings_of_a_session(spark, table_dir):
    rows = [counter(1, "00:59:00", 100), counter(2, "00:59:30", "150"), counter(3, "00:59:40", "junk"), counter(4, "00:59:50", -1),
            counter(5, "01:00:10.5", " 2e2 "), counter(6, "01:00:20", 40), counter(7, "01:00:30", True), counter(8, "01:01:20", 100),
            counter(9, "01:02:20.001", 900), counter(10, "01:02:30", 901.5), counter(10, "01:02:30", 901.5)]
    rows += [counter(20 + i, f"02:00:0{i}", i * 5, key) for i, key in enumerate(["odd", "odd", "odd-key", "-a-b-"])]
    rows += [counter(30 + i, f"02:00:0{i}", i * 5, "Z-c-d-") for i in range(2)]
    d = table_dir({"counter_feed": rows, "site_links": [{"link": "L-1", "spoke": "s1"}, {"link": "l-1", "spoke": "no"}]})
    found = {(r.spoke, r.link, r.trafficClass, r.direction, r.hour.astimezone(timezone.utc).hour): (r.bytes, round(r.seconds, 6))
             for r in link_usage_hourly(spark, d).collect()}
    assert found == {("s1", "L-1", "Web", "UP", 0): (50, 30), ("s1", "L-1", "Web", "UP", 1): (50 + 0 + 60 + 1.5, 40.5 + 9.5 + 60 + 9.999),
                     (None, None, None, None, 2): (5, 1), (None, "Z", "c", "d", 2): (5, 1)}


def test_shares_used_and_granted(spark, table_dir):
    def profile(offset, time, classes, link="L"):
        return {"value": json.dumps([{"link": link, "trafficclass": [
            {"name": n, "cir": c, "mir": 9, "expression": "ip dscp 1"} for n, c in part]} for part in classes]),
            "offset": offset, "ts": f"2026-03-02T{time}Z", "spoke": "s"}

    counters = []
    for i, (name, step) in enumerate([("a", 30), ("b", 10), ("c", 0), ("z", 60)]):
        for hour in (0, 1, 2):
            counters += [counter(100 * i + 10 * hour + j, f"0{hour}:30:0{j}", j * step, f"L-{name}-UP-") for j in (0, 1)]
    d = table_dir({
        "counter_feed": counters, "site_links": [{"link": "L", "spoke": "s"}],
        "capacity_feed": [{"value": '[{"linkname": "L", "avaiableIPrate": 8000000}]', "offset": 1, "ts": "2026-03-02T00:00:01Z", "spoke": "s"}],
        "route_feed": [{"value": '{"links": [{"key": "L", "dscp_value": [1]}]}', "offset": 1, "ts": "2026-03-02T00:00:01Z", "spoke": "s"}],
        "traffic_feed": [profile(1, "00:10:00", [[("a", 1), ("b", 3)]]), profile(2, "01:00:00", [[("a", 9)], [("a", 1), ("a", 1), ("b", 2)]]),
                         profile(3, "01:30:00", [[("a", 0)]]), profile(4, "01:40:00", [[("a", 5)]], link="other")]})
    found = {(r.hour.astimezone(timezone.utc).hour, r.trafficClass): (r.used_share, r.granted_share) for r in class_share_vs_weight(spark, d).collect()}
    assert found == {(hour, name): (pytest.approx(used), granted if granted is None else pytest.approx(granted)) for hour, shares in enumerate(
        [(None, None), (0.5, 0.5), (None, None)]) for name, used, granted in [("a", 0.3, shares[0]), ("b", 0.1, shares[1]), ("z", 0.6, None)]}
