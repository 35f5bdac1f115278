"""Faults that follow each other, against a comparison of all pairs of made-up alarms."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from linkpulse.operators.followups import follow_counts

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def all_pairs(events, within):
    events = [e for e in events if None not in e[:2]]
    found = {}

    def follows(b, a):
        return b[0] == a[0] and None not in (a[2], b[2]) and timedelta(0) < b[2] - a[2] <= timedelta(seconds=within)

    names = {e[1] for e in events}
    for name in names:
        own = [e for e in events if e[1] == name]
        for other in names:
            others = [e for e in events if e[1] == other]
            followed = sum(any(follows(b, a) for b in others) for a in own)
            if followed:
                found[name, other] = len(own), followed, sum(any(follows(b, a) for a in others) for b in own)
    return found


@pytest.mark.parametrize("within", [1, 60, 300])
def test_equals_all_pairs(spark, within):
    draw, events = random.Random(within), []
    for i in range(400):
        # A third of all alarms comes from one source; many are exactly one period apart or at the same time.
        at = draw.choice([draw.randrange(0, 50_000), within * draw.randrange(100), 777])
        ts = START + timedelta(seconds=at, milliseconds=draw.choice([0, 0, 1, 999]))
        events.append(("hot" if i % 3 == 0 else draw.choice(["a", "b", "", None]), draw.choice(["x", "X", "y", "", None]), ts))
    events += [("a", "x", None), *events[:20]]
    found = follow_counts(spark.createDataFrame(events, "source string, name string, ts timestamp"), within)
    assert {(r.name, r.next_name): (r.alarms, r.followed, r.preceded) for r in found.collect()} == all_pairs(events, within)


def test_without_alarms(spark):
    assert follow_counts(spark.createDataFrame([], "source string, name string, ts timestamp"), 300).count() == 0
