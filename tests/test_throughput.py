"""Throughput windows on hand-built counter series, including odd values."""

import json

import pytest

from linkpulse.plans.throughput import link_throughput, throughput_wire_records

KEY = "L1-C1-UPSTREAM-"


def _sample(offset, second, bytes_value, key=KEY, labels=("C1", "UPSTREAM", "L1"), partition=0):
    klass, direction, link = labels
    payload = {"timestamp": "x", "trafficClass": klass, "direction": direction, "link": link}
    value = json.dumps(payload)[:-1] + f', "bytes": {bytes_value}}}'
    return {"key": key, "value": value, "partition": partition, "offset": offset,
            "ts": f"2026-03-02T00:00:{second:06.3f}Z"}


def _rates(spark, table_dir, rows):
    df = link_throughput(spark, table_dir({"counter_feed": rows}))
    return sorted((r.key, r.window_start.second, r.throughput_bps) for r in df.collect())


def test_growth_within_window(spark, table_dir):
    rows = [_sample(1, 1, '"100"'), _sample(2, 4, '"400"'), _sample(3, 9, '"1100"')]
    assert _rates(spark, table_dir, rows) == [(KEY, 0, 800.0)]


def test_window_edges(spark, table_dir):
    rows = [_sample(1, 9.999, '"100"'), _sample(2, 10.0, '"500"')]
    assert _rates(spark, table_dir, rows) == [(KEY, 0, 0.0), (KEY, 10, 0.0)]


@pytest.mark.parametrize("values,expected", [
    (['"1000"', '"100"'], 720.0),          # restart inside a window
    (['"5"', '"-1"', '"7"'], 6.4),          # -1 is a real reading
    (['"abc"', '"100"'], 80.0),             # junk text reads as 0
    (['true', '" 1e2 "'], 79.2),            # true is 1, padded exponent text its number
])
def test_odd_values(spark, table_dir, values, expected):
    # Made-up counter readings, some deliberately malformed.
    rows = [_sample(i + 1, i + 1, v) for i, v in enumerate(values)]
    assert _rates(spark, table_dir, rows) == [(KEY, 0, pytest.approx(expected))]


def test_labels_of_last_arrival_and_null_key(spark, table_dir):
    rows = [_sample(5, 1, "10", labels=("A", "UPSTREAM", "L1")),
            _sample(9, 2, "20", labels=("B", "DOWNSTREAM", "L1"), partition=0),
            _sample(7, 3, "30", labels=("C", "UPSTREAM", "L1"), partition=0),
            _sample(8, 3, "30", key=None),
            _sample(7, 3, "30", labels=("C", "UPSTREAM", "L1"), partition=0)]   # redelivered copy
    df = link_throughput(spark, table_dir({"counter_feed": rows}))
    (r,) = df.collect()
    assert (r.trafficClass, r.direction, r.result_key, r.throughput_bps) == ("B", "DOWNSTREAM", "L1-B-DOWNSTREAM", 16.0)


def test_wire_record_writes_nulls(spark, table_dir):
    rows = [{"key": KEY, "value": '{"bytes": "1", "link": "L1"}', "partition": 0, "offset": 1,
             "ts": "2026-03-02T00:00:01Z"}]
    (r,) = throughput_wire_records(spark, table_dir({"counter_feed": rows})).collect()
    assert r.wire_key == "L1-null-null"
    assert json.loads(r.wire_value) == {"trafficClass": None, "link": "L1", "direction": None, "throughput_bps": 0.0}
