"""All turns and calls here are made up for the tests."""

import json
import random

import pytest

from linkpulse.llm.chat_format import canonical, format_chats, satisfies

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
COLUMNS = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string, chat string"


def call(i, **arguments):
    return json.dumps([{"id": i, "name": "add", "arguments": arguments}])


def chats(spark, rows, **more):
    """Each conversation's messages in order, as (parsed message, row)."""
    found = {}
    for r in format_chats(spark.createDataFrame([(*r, "x") for r in rows], COLUMNS), SCHEMAS, **more).collect():
        found.setdefault(r.conv_id, []).append(r)
    for c in found.values():
        c.sort(key=lambda r: r.position)
        assert [r.position for r in c] == list(range(len(c)))
    return {k: [(json.loads(r.message), r) for r in c] for k, c in found.items()}


def test_results_follow_their_calls(spark):
    chat = chats(spark, [
        (1, 0, "user", 'a "quoted"\nline é', None, None), (1, 1, "tool", "3", None, "c1"),
        (1, 2, "assistant", None, call("c1", b=1, a=2), None), (1, 3, "user", "thanks", None, None)])[1]
    assert [m["role"] for m, _ in chat] == ["user", "assistant", "tool", "user"]
    assert chat[1][0]["calls"][0]["valid"] and chat[2][0]["link"] == chat[2][1].link == "call"
    assert all(canonical(m) == r.message for m, r in chat)
    assert [(r.n_calls, r.n_invalid) for _, r in chat] == [(0, 0), (1, 0), (0, 0), (0, 0)]


def test_odd_rows_have_defined_results(spark):
    found = chats(spark, [
        (1, None, "user", "last", None, None), (1, 5, "tool", "x", None, "none"), (1, 5, "tool", "x", None, "none"),
        (1, 1, "assistant", "", "{broken", None), (1, 2, "assistant", "", call("d", a="1"), None),
        (1, 3, "assistant", "", call("d", a=1), None), (1, 4, "tool", "r", None, "d"), (None, 0, None, None, None, None),
        (None, 1, "assistant", "n", call("n", a=1), None), (None, 0, "tool", "m", None, "n"),
        (2, 0, "tool", "other conversation", None, "d")])
    assert [m["content"] for m, _ in found[1]] == ["", "", "", "r", "x", "x", "last"]
    assert [r.link for _, r in found[1]] == [None, None, None, "duplicate", "orphan", "orphan", None]
    assert sum(r.n_invalid for _, r in found[1]) == 2
    assert [m["content"] for m, _ in found[None]] == [None, "n", "m"] and found[None][2][1].link == "call"
    assert found[2][0][1].link == "orphan"
    assert chats(spark, []) == {}


def test_chains_of_calls_stored_in_reverse(spark):
    # Each message answers the next one's call; only the last needs no other.
    chain = [(1, t, "tool", str(t), call(f"c{t}", a=t), f"c{t + 1}") for t in range(9)] + [(1, 9, "assistant", "9", call("c9", a=9), None)]
    circle = [(2, 0, "tool", "a", call("a", a=1), "b"), (2, 1, "tool", "b", call("b", a=1), "a"), (2, 2, "tool", "self", call("s", a=1), "s"),
              (2, -1, "tool", "on the circle", None, "a")]
    found = chats(spark, chain + circle + [(1, 10, "user", "end", None, None), (1, 4, "user", "between", None, None)])
    assert [m["content"] for m, _ in found[1]] == ["between", *"9876543210", "end"]
    assert [m["content"] for m, _ in found[2]] == ["on the circle", "a", "b", "self"]


def directly_ordered(rows):
    """Messages of one conversation with distinct turns: each behind all that it depends on, else by turn."""
    makers = {json.loads(r[4])[0]["id"]: r for r in reversed(rows) if r[4]}

    def place(r):
        if r[5] not in makers:
            return r[1], 0
        top, steps = place(makers[r[5]])
        return (top, steps + 1) if top >= r[1] else (r[1], 0)
    return [r[3] for r in sorted(rows, key=lambda r: (*place(r), r[1]))]


def test_long_conversations_are_numbered_in_ranges(spark):
    rng = random.Random(5)
    turns = rng.sample(range(1000), 300)
    rows = [(7, t, "tool", str(t), call(f"c{i}", a=1), f"c{rng.randrange(i)}" if i and rng.random() < 0.8 else None) for i, t in enumerate(turns)]
    for size in (20, 1_000_000):
        found = chats(spark, rows + [(8, 0, "user", "short", None, None)], range_messages=size)
        assert [m["content"] for m, _ in found[7]] == directly_ordered(rows)
        assert len(found[8]) == 1


def test_schema_rules():
    schema = {"type": "object", "additionalProperties": False, "properties": {
        "n": {"type": "number"}, "e": {"enum": ["x", None]}, "l": {"type": ["array", "null"], "items": {"type": "integer"}}}}
    good = [{}, {"n": 1.5}, {"n": 2}, {"e": None}, {"l": [1, 2.0]}, {"l": None}]
    bad = [[], {"n": True}, {"n": "1"}, {"e": "y"}, {"l": [1.5]}, {"z": 1}]
    assert all(satisfies(v, schema) for v in good) and not any(satisfies(v, schema) for v in bad)


@pytest.mark.parametrize("calls", ["[" * 100_000 + "]" * 100_000, '[{"id": "a", "name": "f", "arguments": {"x": NaN}}]',
                                   '[{"id": "a", "name": "f", "arguments": {"x": 1e999}}]',
                                   r'[{"id": "\ud800", "name": "f", "arguments": "{\"x\": \"\\ud800\"}"}]'])
def test_odd_calls_stop_nothing(spark, calls):
    (message, row), = chats(spark, [(1, 1, "assistant", "made up", calls, None)])[1]
    json.loads(row.message, parse_constant=lambda name: pytest.fail(name))
    assert row.n_calls == row.n_invalid == 1 and message["content"] == "made up"
