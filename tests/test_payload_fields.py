"""Paths and types of payload fields against a direct walk."""

import json

from linkpulse.plans.payloads import payload_field_types
from linkpulse.sources.feeds import FEED_TOPICS


def paths(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    for name, inner in value.items() if isinstance(value, dict) else [("", v) for v in value] if isinstance(value, list) else []:
        yield from paths(inner, f"{path}.{name}" if isinstance(value, dict) else f"{path}[]")


def test_equals_a_direct_walk(spark, table_dir):
    deep = "1"
    for i in range(11):
        deep = f'{{"d": [{deep}]}}' if i % 2 else f"[{deep}, true]"
    texts = {
        "alarm_feed": ['{"a": 1, "a": "last", "A": null}', '{"a": 1.5}', '{}', "[]", "7", "null", '"text"', "{broken", None, '{"a": 1} x',
                       '{"x.y": {"": [[], {}, [null]]}, "ü[]": false}'],
        "traffic_feed": ['[{"link": "L", "trafficclass": [{"cir": 1}, {"cir": "1"}]}, {"link": null}]', deep, deep]}
    tables = {f: [{"value": v, "offset": i, "ts": f"2026-03-02T00:00:{i:02}Z"} for i, v in enumerate(values)] for f, values in texts.items()}
    tables["traffic_feed"] += tables["traffic_feed"][:1]
    want = {}
    for feed, values in texts.items():
        for i, text in enumerate(values):
            try:
                found = set(paths(json.loads(text)))
            except (TypeError, ValueError):
                continue
            for path, kind in found:
                want.setdefault((FEED_TOPICS[feed], path, kind), []).append(i)
    rows = payload_field_types(spark, table_dir(tables)).collect()
    assert {(r.topic, r.path, r.type): (r.records, r.first_ts.second, r.last_ts.second) for r in rows} == {
        k: (len(v), min(v), max(v)) for k, v in want.items()}
    assert len(rows) == len(want) > 30


def test_empty_feeds(spark, table_dir):
    assert payload_field_types(spark, table_dir({})).count() == 0
