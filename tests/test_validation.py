"""Reject reasons per feed, on hand-built records (some deliberately broken)."""

from linkpulse.plans.counters import counter_samples
from linkpulse.plans.feeds import feed_rejects

T0 = "2026-03-02T00:00:00Z"


def _rec(offset, value, key="k", spoke=None):
    return {"key": key, "value": value, "partition": 0, "offset": offset, "ts": T0, "spoke": spoke}


def test_reasons(spark, table_dir):
    # Made-up payloads, several deliberately malformed.
    d = table_dir({
        "alarm_feed": [_rec(1, None), _rec(2, "{broken"), _rec(3, "[1]"), _rec(4, '{"id": "1"}'),
                       _rec(5, '{"severity": null}'), _rec(6, '{"severity": "Critical", "extra": 1}'),
                       _rec(6, '{"severity": "Critical", "extra": 1}')],
        "counter_feed": [_rec(1, '{"bytes": "1"}', key=None), _rec(2, '{"link": "a"}', key=None),
                         _rec(3, '{"bytes": null}'), _rec(4, '"text"')],
        "capacity_feed": [_rec(1, "[]"), _rec(2, '{"linkname": "a", "avaiableIPrate": 1}'),
                          _rec(3, '[{"linkname": "a", "avaiableIPrate": null}]'),
                          _rec(4, '[{"linkname": "a", "avaiableIPrate": "5"}]'), _rec(5, '[{"linkname": "a"}]')],
        "route_feed": [_rec(1, '{"seq": 1}'), _rec(2, '{"links": null}'), _rec(3, '{"links": [{"key": "a"}]}'),
                       _rec(4, '{"links": [{"key": "a", "dscp_value": []}]}'), _rec(5, '{"links": "a"}')],
        "traffic_feed": [_rec(1, "[]"), _rec(2, '[{"link": "a", "trafficclass": []}]'),
                         _rec(3, '[{"link": "a", "trafficclass": [{"name": "c", "mir": 1, "expression": "e"}]}]'),
                         _rec(4, '[{"link": "a", "trafficclass": [{"name": "c", "cir": "1", "mir": 1, "expression": "e"}]}]'),
                         _rec(5, '[{"link": null, "trafficclass": []}]')],
    })
    got = {(r.topic, r.offset): r.reason for r in feed_rejects(spark, d).collect()}
    assert got == {
        ("alarms", 1): "null_value", ("alarms", 2): "not_json", ("alarms", 3): "wrong_shape",
        ("alarms", 4): "missing_field",
        ("throughput", 1): "null_key", ("throughput", 2): "missing_field", ("throughput", 4): "wrong_shape",
        ("operational_scpc", 2): "wrong_shape", ("operational_scpc", 3): "missing_field",
        ("operational_scpc", 5): "missing_field",
        ("wan_op_db", 1): "missing_field", ("wan_op_db", 3): "missing_field", ("wan_op_db", 5): "missing_field",
        ("traffic", 3): "missing_field", ("traffic", 5): "missing_field",
    }


def test_last_of_repeated_fields_counts(spark, table_dir):
    d = table_dir({"counter_feed": [_rec(1, '{"bytes": 1, "link": "a", "bytes": 7}')]})
    assert feed_rejects(spark, d).count() == 0
    assert [r["bytes"] for r in counter_samples(spark, d).collect()] == [7.0]
