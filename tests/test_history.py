"""History tables against a direct walk over each site's messages."""

from collections import defaultdict

from linkpulse.operators.decode import decode_capacity
from linkpulse.operators.records import distinct_within_feed
from linkpulse.operators.validation import accepted
from linkpulse.plans.profile import capacity_rate_history, route_change_log, route_entries
from linkpulse.sources.feeds import read_feed


def _walk_rates(messages):
    """Runs of constant rate per (spoke, link), by walking messages in order."""
    by_spoke = defaultdict(list)
    for m in messages:
        by_spoke[m.spoke].append(m)
    runs = []
    for spoke, ms in by_spoke.items():
        ms.sort(key=lambda m: (m.ts, m.partition, m.offset))
        open_runs, tracked = {}, set()
        for m in ms:
            rates = {}
            for e in m.entries:
                rates[e.linkname] = e.rate
            for link in tracked | set(rates):
                rate = rates.get(link, 0.0)
                cur = open_runs.get(link)
                if cur is None or cur[3] != rate:
                    if cur is not None:
                        runs.append(cur[:4] + (m.ts,))
                    open_runs[link] = (spoke, link, (m.partition, m.offset), rate, m.ts)
                tracked.add(link)
        for (spoke_, link, start, rate, ts) in open_runs.values():
            runs.append((spoke_, link, start, rate, None))
    return sorted((s or "", l, st, r, vt) for s, l, st, r, vt in runs)


def test_capacity_rate_history(spark, data_root):
    d = f"{data_root}/odd"
    msgs = decode_capacity(accepted(distinct_within_feed(read_feed(spark, d, "capacity_feed")),
                                    "capacity_feed")).collect()
    expected = _walk_rates(msgs)
    got = sorted((r.spoke or "", r.linkname, (r.from_partition, r.from_offset), r.rate, r.valid_to)
                 for r in capacity_rate_history(spark, d).collect())
    assert got == expected


def test_route_change_log(spark, data_root):
    d = f"{data_root}/odd"
    entries = route_entries(spark, d).collect()
    groups = defaultdict(list)
    for e in entries:
        groups[(e.spoke, e.link)].append(e)
    expected = []
    for (spoke, link), es in groups.items():
        es.sort(key=lambda e: (e.ts, e.partition, e.offset, e.pos))
        changes = [e for i, e in enumerate(es) if i == 0 or list(e.dscps) != list(es[i - 1].dscps)]
        for i, e in enumerate(changes):
            nxt = changes[i + 1].ts if i + 1 < len(changes) else None
            expected.append((spoke or "", link, e.partition, e.offset, e.pos, list(e.dscps), e.ts, nxt))
    got = [(r.spoke or "", r.link, r.partition, r.offset, r.pos, list(r.dscps), r.valid_from, r.valid_to)
           for r in route_change_log(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
