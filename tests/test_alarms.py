"""Alarm routing rules and the exactly-one-output law."""

from linkpulse.plans.alarms import (alarm_routing, alarm_routing_outputs, alarm_severity_values,
                                    alarm_source_sessions)
from linkpulse.plans.feeds import feed_rejects

T = "2026-03-02T00:{:02d}:{:02d}Z"


def _alarm(offset, minute, second, severity, source="tap-1", key="k"):
    sev = "" if severity is Ellipsis else (', "severity": null' if severity is None else f', "severity": "{severity}"')
    value = f'{{"id": "{offset}", "source": "{source}", "suppress": true{sev}}}'
    return {"key": key, "value": value, "partition": 0, "offset": offset, "ts": T.format(minute, second)}


def test_exact_critical_only(spark, table_dir):
    # Made-up alarms; the look-alike uses a Cyrillic letter on purpose.
    rows = [_alarm(1, 0, 0, "Critical"), _alarm(2, 0, 1, "critical"), _alarm(3, 0, 2, "Critical "),
            _alarm(4, 0, 3, "Critіcal"), _alarm(5, 0, 4, None), _alarm(6, 0, 5, ...),
            _alarm(1, 0, 0, "Critical")]
    d = table_dir({"alarm_feed": rows})
    got = {r.offset: r.out_topic for r in alarm_routing(spark, d).collect()}
    assert got == {1: "severealarms", 2: "nonseverealarms", 3: "nonseverealarms", 4: "nonseverealarms",
                   5: "nonseverealarms"}
    written = {r.offset: r.out_topic for r in alarm_routing_outputs(spark, d).collect()}
    assert written == got
    sev = {(r.severity, r.present): r.records for r in alarm_severity_values(spark, d).collect()}
    assert sev[("Critical", True)] == 1 and sev[(None, False)] == 1 and sev[(None, True)] == 1


def test_every_record_routed_or_quarantined(spark, data_root):
    d = f"{data_root}/odd"
    routed = {(r.partition, r.offset) for r in alarm_routing(spark, d).collect()}
    rejected = {(r.partition, r.offset) for r in feed_rejects(spark, d).where("topic = 'alarms'").collect()}
    from linkpulse.sources.feeds import read_feed
    every = {(r.partition, r.offset) for r in read_feed(spark, d, "alarm_feed").select("partition", "offset").collect()}
    assert not (routed & rejected)
    assert routed | rejected == every


def test_sessions_split_on_five_quiet_minutes(spark, table_dir):
    rows = [_alarm(1, 0, 0, "Critical"), _alarm(2, 4, 59, "Warning"), _alarm(3, 9, 59, "Warning"),
            _alarm(4, 14, 59, "Critical"), _alarm(5, 1, 0, "Warning", source="tap-2")]
    got = sorted((r.source, r.session_start.minute, r.session_start.second, r.alarms, r.severe)
                 for r in alarm_source_sessions(spark, table_dir({"alarm_feed": rows})).collect())
    assert got == [("tap-1", 0, 0, 2, 1), ("tap-1", 9, 59, 1, 0), ("tap-1", 14, 59, 1, 1), ("tap-2", 1, 0, 1, 0)]
