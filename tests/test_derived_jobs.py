"""Estimates, scores and newest profiles, against direct computations over the rows they derive from."""

import math
from collections import Counter, defaultdict

import pytest

from linkpulse.plans import counters, profile, throughput

from .compare import _norm, close


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_series_estimates(spark, folder):
    samples = counters.counter_samples(spark, folder).select("key", "ts", "partition", "offset").collect()
    series, sizes = defaultdict(set), Counter(r.key for r in samples)
    for r in samples:
        series[hour(r.ts)].add(r.key)
    found = {r.hour: r.approx_series for r in counters.distinct_series_approx(spark, folder).collect()}
    assert found.keys() == series.keys()
    assert all(abs(found[h] - len(keys)) <= 0.05 * len(keys) for h, keys in series.items())
    heavy = {r.key: r.est_records for r in counters.heavy_series_approx(spark, folder).collect()}
    assert heavy == {k: n for k, n in sizes.items() if n >= 0.01 * len(samples)}


def test_percentiles_and_anomalies(spark, folder):
    windows = throughput.link_throughput(spark, folder).select("key", "link", "window_start", "throughput_bps").collect()
    by_link, by_key = defaultdict(list), defaultdict(list)
    for r in windows:
        by_key[r.key].append(r.throughput_bps)
        if r.link is not None:
            by_link[r.link, hour(r.window_start)].append(r.throughput_bps)
    found = {(r.link, r.hour): r for r in throughput.throughput_percentiles_approx(spark, folder).collect()}
    assert found.keys() == by_link.keys()
    for k, values in by_link.items():
        values.sort()
        n, slack = len(values), math.ceil(0.01 * len(values))
        assert found[k].n == n
        for q, value in ((0.5, found[k].p50), (0.95, found[k].p95), (0.99, found[k].p99)):
            rank = math.ceil(q * n)
            assert value in values[max(0, rank - 1 - slack):rank + slack]

    def median(values):
        return sorted(values)[math.ceil(len(values) / 2) - 1]

    middle = {k: median(v) for k, v in by_key.items()}
    spread = {k: median([abs(x - middle[k]) for x in v]) for k, v in by_key.items()}
    scored = throughput.throughput_anomalies(spark, folder).collect()
    assert len(scored) == len(windows)
    for r in scored:
        off, scale = r.throughput_bps - middle[r.key], 1.4826 * spread[r.key]
        assert (r.median_bps, r.mad_bps, r.windows) == (middle[r.key], spread[r.key], len(by_key[r.key]))
        assert math.isclose(r.score, off / scale, rel_tol=1e-9) if scale else r.score is None
        assert r.is_anomaly == (r.windows >= 30 and (abs(off / scale) > 4 if scale else off != 0))


def test_newest_and_changed_profiles(spark, folder):
    rows = [r for r in profile.channel_profile(spark, folder).collect() if r.has_capacity]
    newest, changed = {}, set()
    for r in sorted(rows, key=lambda r: (r.ts, r.partition, r.offset)):
        if r.spoke not in newest or not close(_norm(newest[r.spoke].channel_groups, 15), _norm(r.channel_groups, 15)):
            changed.add((r.partition, r.offset))
        newest[r.spoke] = r
    current = profile.current_profile_by_spoke(spark, folder).collect()
    assert len(current) == len(newest)
    for r in current:
        assert (r.partition, r.offset, r.ts) == (newest[r.spoke].partition, newest[r.spoke].offset, newest[r.spoke].ts)
        assert close(_norm(r.channel_groups), _norm(newest[r.spoke].channel_groups), 1e-8)
    assert {(r.partition, r.offset) for r in profile.profile_changes(spark, folder).collect()} == changed
