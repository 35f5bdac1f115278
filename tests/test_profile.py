"""Channel-group profiles: the worked two-link example and edge cases."""

import json

import pytest

from linkpulse.plans.profile import channel_profile, channel_profile_first_total, profile_wire_records, route_entries

T = "2026-03-02T00:00:{:02d}Z"
CLASSES = {
    "SAT_A": [("Voice", 1, 40, 46), ("Mail", 3, 20, 18), ("Bulk", 2, 10, 8)],
    "SAT_B": [("Web", 6, 50, 18), ("Bulk", 2, 60, 8), ("Voice", 4, 30, 46)],
}


def _traffic(links):
    return json.dumps([{"link": link, "trafficclass": [
        {"name": n, "cir": c, "mir": m, "expression": f"ethernet vlan 7 && ip dscp {code}"} for n, c, m, code in classes]}
        for link, classes in links.items()])


def _rec(offset, second, value, spoke=None, key="k"):
    return {"key": key, "value": value, "partition": 0, "offset": offset, "ts": T.format(second), "spoke": spoke}


def _example(spoke=None):
    cap = json.dumps([{"linkname": "SAT_A", "avaiableIPrate": 40000000},
                      {"linkname": "SAT_B", "avaiableIPrate": 16000000}])
    routes = json.dumps({"seq": 1, "links": [{"key": "SAT_A", "dscp_value": [18, 46, 46, 10]},
                                             {"key": "SAT_B", "dscp_value": [18, "46", 46, 10]}]})
    return {"capacity_feed": [_rec(1, 1, cap, spoke)], "route_feed": [_rec(1, 2, routes, spoke)],
            "traffic_feed": [_rec(1, 3, _traffic(CLASSES), spoke)]}


def _groups(row):
    return {g.groupname: (g.cir, g.mir, [(m.chan_name, m.weight, m.mir) for m in g.channel_group])
            for g in row.channel_groups}


@pytest.mark.parametrize("fn,weights", [
    (channel_profile, [35, 105, 210, 140]),
    (channel_profile_first_total, [50, 150, 300, 200]),
])
def test_worked_example(spark, table_dir, fn, weights):
    (row,) = fn(spark, table_dir(_example())).collect()
    assert row.spoke is None and row.has_capacity
    g = _groups(row)
    assert g["SAT_A"][:2] == (4000000.0, 40000000.0)
    assert g["SAT_B"][0] == pytest.approx(10000000.0) and g["SAT_B"][1] == 16000000.0
    got = [w for link in ("SAT_A", "SAT_B") for _, w, _ in g[link][2]]
    assert got == pytest.approx(weights, rel=1e-7)
    assert [n for n, _, _ in g["SAT_A"][2]] == ["Voice", "Mail"]
    assert [m for _, _, m in g["SAT_B"][2]] == [50.0, 30.0]


def test_snapshot_replaced_whole_and_routes_upserted(spark, table_dir):
    t = _example("spk-1")
    later_cap = json.dumps([{"linkname": "SAT_A", "avaiableIPrate": 5000000},
                            {"linkname": "SAT_A", "avaiableIPrate": 10000000}])
    later_routes = json.dumps({"seq": 2, "links": [{"key": "SAT_B", "dscp_value": []}]})
    t["capacity_feed"].append(_rec(2, 10, later_cap, "spk-1"))
    t["route_feed"].append(_rec(2, 10, later_routes, "spk-1"))
    t["traffic_feed"].append(_rec(2, 10, _traffic(CLASSES), "spk-1"))     # same ts: sees both updates
    t["traffic_feed"].append(_rec(3, 0, _traffic(CLASSES), "spk-1"))      # before any capacity
    rows = {r.offset: r for r in channel_profile(spark, table_dir(t)).collect()}
    assert not rows[3].has_capacity
    assert all(g.cir == 0.0 and g.mir == 0.0 for g in rows[3].channel_groups)
    g = _groups(rows[2])
    assert g["SAT_A"][:2] == (4000000.0, 10000000.0)           # last entry of the link wins
    assert [w for _, w, _ in g["SAT_A"][2]] == pytest.approx([37.5, 112.5])
    assert g["SAT_B"] == (0.0, 0.0, [])                          # empty list keeps no class
    wire = {r.offset: json.loads(r.wire_value) for r in profile_wire_records(spark, table_dir(t)).collect()}
    assert set(wire) == {1, 2}
    assert wire[1]["changroup_profile"][0]["spoke"] == "spk-1"


def test_missing_link_in_snapshot_gives_null_weights(spark, table_dir):
    t = _example()
    t["capacity_feed"] = [_rec(1, 1, json.dumps([{"linkname": "SAT_B", "avaiableIPrate": 16000000}]))]
    (row,) = channel_profile(spark, table_dir(t)).collect()
    g = _groups(row)
    assert g["SAT_A"][:2] == (0.0, 0.0)
    assert all(w is None for _, w, _ in g["SAT_A"][2])


def test_empty_message_and_repeated_link(spark, table_dir):
    t = _example()
    t["traffic_feed"] = [_rec(5, 9, "[]"),
                         _rec(6, 9, _traffic({"SAT_A": CLASSES["SAT_A"][:1]})[:-1] + ", "
                              + _traffic({"SAT_A": CLASSES["SAT_A"][1:2]})[1:])]
    rows = {r.offset: r for r in channel_profile(spark, table_dir(t)).collect()}
    assert rows[5].channel_groups == [] and rows[5].has_capacity
    groups = rows[6].channel_groups
    assert [g.groupname for g in groups] == ["SAT_A", "SAT_A"]
    assert [g.cir for g in groups] == pytest.approx([1000000.0, 3000000.0])
    assert [g.channel_group[0].weight for g in groups] == pytest.approx([140.0, 140.0])


def test_wire_record_writes_null_spoke_and_weights(spark, table_dir):
    t = _example()   # NULL spoke
    t["capacity_feed"] = [_rec(1, 1, json.dumps([{"linkname": "SAT_B", "avaiableIPrate": 16000000}]))]
    (r,) = profile_wire_records(spark, table_dir(t)).collect()
    doc = json.loads(r.wire_value)
    assert r.wire_key == "channel_group_profile"
    (entry,) = doc["changroup_profile"]
    assert "spoke" in entry and entry["spoke"] is None
    groups = {g["groupname"]: g for g in entry["channel_groups"]}
    assert all("weight" in m and m["weight"] is None for m in groups["SAT_A"]["channel_group"])
    assert groups["SAT_B"]["cir"] == pytest.approx(10000000.0)


def test_codes_keep_the_text_of_their_numbers(spark, table_dir):
    codes = r'21, 21.0, 21.50, 1e1, -0, 12345678901234567890123, "7.50", "a\"1.5", null, true'
    value = '{"seq": 1.50, "links": [{"key": "x1.0", "dscp_value": []}, {"key": "L", "dscp_value": [' + codes + "]}]}"
    d = table_dir({"route_feed": [{"value": value, "offset": 1, "ts": "2026-03-02T00:00:00Z", "spoke": "s"}]})
    rows = {r.link: r.dscps for r in route_entries(spark, d).collect()}
    assert rows == {"x1.0": [], "L": ["21", "21.0", "21.50", "1e1", "-0", "12345678901234567890123", "7.50", 'a"1.5', "null", "true"]}
