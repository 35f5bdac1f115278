"""Counter records whose key disagrees with their labels."""

import json

from linkpulse.plans.counters import label_mismatches


def _payload(**labels):
    return json.dumps({"link": "L", "trafficClass": "Web", "direction": "up", "bytes": 1} | labels)


def test_compares_keys_of_usable_records_exactly(spark, table_dir):
    rows = [("L-Web-up-", _payload()), ("l-Web-up-", _payload()), ("l-Web-up-", _payload()), ("L-null-up-", _payload(trafficClass=None)),
            ("L-7-up-", _payload(trafficClass=7)), (None, _payload()), ("", _payload()), ("x", None), ("x", "{"), ("x", '{"link": "L"}')]
    offsets = [0, 1, 1, 3, 4, 5, 6, 7, 8, 9]  # record 1 comes twice
    feed = [{"key": k, "value": v, "offset": o, "ts": "2026-03-02T00:00:00Z"} for o, (k, v) in zip(offsets, rows, strict=True)]
    found = sorted(tuple(r) for r in label_mismatches(spark, table_dir({"counter_feed": feed})).collect())
    assert found == [(0, 1, "l-Web-up-", "L-Web-up-"), (0, 4, "L-7-up-", "L-null-up-"), (0, 6, "", "L-Web-up-")]


def test_parses_payloads_before_any_filter(spark, table_dir):
    """A filter that needs labels would parse the payload again for each of them."""
    plan = label_mismatches(spark, table_dir({}))._jdf.queryExecution().executedPlan().toString()
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
