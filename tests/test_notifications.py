"""Hold-off notifications against a direct walk over the alarms."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from linkpulse.plans.alarms import severe_alarm_notifications

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def walked(alarms, hold=900):
    """alarms: distinct (source, name, ts, partition, offset)."""
    found, current = [], {}
    for source, name, ts, partition, offset in sorted(alarms, key=lambda a: a[2:]):
        key = source, name
        if key not in current or ts - current[key][4] >= timedelta(seconds=hold):
            current[key] = [source, name, partition, offset, ts, 0, ts]
            found.append(current[key])
        else:
            current[key][5] += 1
            current[key][6] = ts
    return sorted(map(tuple, found), key=lambda r: r[2:4])


@pytest.mark.parametrize("bucket_seconds", [None, 60, 1800])
def test_equals_a_direct_walk(spark, table_dir, bucket_seconds):
    """Made-up alarms: one source sends most of them in an endless series, others come in bursts."""
    draw, alarms = random.Random(5), set()
    for i in range(700):
        hot = i % 3 > 0
        second = draw.choice([draw.randrange(86400) if not hot else draw.randrange(40000), 900 * draw.randrange(90), 5000])
        source, name = ("hot", "link down") if hot else (draw.choice(["a", None, ""]), draw.choice(["x", "X", None]))
        alarms.add((source, name, START + timedelta(seconds=second), i % 2, i))
    rows = [{"value": json.dumps({"severity": "Critical", "source": s, "name": n}), "partition": p, "offset": o, "ts": t}
            for s, n, t, p, o in alarms]
    rows += rows[:50] + [{"value": '{"severity": "critical", "source": "a"}', "offset": 9999, "ts": START}]
    found = severe_alarm_notifications(spark, table_dir({"alarm_feed": rows}), bucket_seconds=bucket_seconds)
    assert found.columns == ["source", "name", "partition", "offset", "ts", "repeats", "last_ts"]
    rows = sorted(((*r[:4], r.ts.astimezone(timezone.utc), r.repeats, r.last_ts.astimezone(timezone.utc)) for r in found.collect()), key=lambda r: r[2:4])
    assert rows == walked(alarms)
    assert len(rows) + sum(r[5] for r in rows) == len(alarms)


def test_without_severe_alarms(spark, table_dir):
    assert severe_alarm_notifications(spark, table_dir({})).count() == 0
