"""Chat transcripts with linked tool calls, as canonical JSON.

Messages carry tool calls as a JSON list of ``{"id", "name", "arguments"}``;
a result message names the call it answers. Calls and results are joined by
conversation and identifier. Links then order the messages topologically: a
result that is stored ahead of its call moves behind the message that makes
it, wherever that one has moved itself, and all else keeps its turn. Arguments
are validated against the tool's JSON schema, and each message becomes one
JSON text with sorted keys and no spaces, numbered within its conversation. A
conversation is never gathered in one row, so it may have any length.

Defined results: a null turn comes last; of several calls with one identifier
the first counts, and its results are marked ``duplicate``; a result without a
call is an ``orphan`` and stays at its own turn, as do messages whose links
form a circle or hang on one; calls that are not valid JSON count as one
invalid call; a null conversation is a conversation of its own; repeated
message rows stay repeated.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from ..sources.tables import materialize

#: Messages of one conversation that a task orders together, on average; longer ones are cut into ranges of turns.
RANGE_MESSAGES = 1_000_000
#: Ranges of one conversation at most.
RANGES = 1000

_TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _refused(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parsed(text: str) -> Any:
    """The value of a JSON text. Raises ``ValueError`` for anything else, ``NaN`` and endless nesting included."""
    try:
        value = json.loads(text, parse_constant=_refused)
        canonical(value)
        return value
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces. Halves of characters, which no text can hold, become U+FFFD."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _LONE_SURROGATE.sub("\ufffd", text)


def _is_type(value: Any, name: str) -> bool:
    if name in ("integer", "number"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole or name == "number" and isinstance(value, float))
    return isinstance(value, _TYPES[name]) if name in _TYPES else True


def satisfies(value: Any, schema: dict) -> bool:
    """Whether a value meets a JSON schema's ``type``, ``enum``, ``required``,
    ``properties``, ``additionalProperties`` and ``items``."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_type(value, k) for k in kinds) or "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(k in value for k in schema.get("required", []))
                and (schema.get("additionalProperties", True) is not False or all(k in known for k in value))
                and all(satisfies(v, known[k]) for k, v in value.items() if k in known))
    return not isinstance(value, list) or all(satisfies(v, schema.get("items", {})) for v in value)


def _calls(text: str | None, schemas: dict[str, dict]) -> list[dict]:
    """The calls of one message: ``id``, canonical ``call`` and ``valid``."""
    if text is None:
        return []
    try:
        calls = _parsed(text)
    except ValueError:
        calls = None
    if not isinstance(calls, list):
        return [{"id": None, "call": canonical({"invalid": text}), "valid": False}]
    out = []
    for call in calls:
        call = call if isinstance(call, dict) else {"invalid": call}
        arguments = call.get("arguments")
        if isinstance(arguments, str):  # often sent as JSON inside a string
            try:
                arguments = _parsed(arguments)
            except ValueError:
                arguments = None
        name, own = call.get("name"), call.get("id")
        valid = isinstance(name, str) and name in schemas and isinstance(arguments, dict) and satisfies(arguments, schemas[name])
        out.append({"id": _LONE_SURROGATE.sub("\ufffd", own) if isinstance(own, str) else None, "valid": valid,
                    "call": canonical(call | ({"arguments": arguments} if arguments is not None else {}))})
    return out


def _places(links: DataFrame) -> DataFrame:
    """Where each answering message stands: ``top``, the latest turn among itself and
    the messages it depends on, and ``steps``, how far behind that turn's message.

    ``links`` has ``chat``, ``key`` and ``turn`` of the message, and ``up`` and
    ``up_turn`` of the one that makes its call. Each round looks twice as far
    up the links as the one before.
    """
    spark = links.sparkSession
    most = links.groupBy("chat").count().agg(F.max("count")).first()[0] or 0
    seen = links.select("chat", "key", "turn", "up", "up_turn", F.col("turn").alias("top"), F.lit(0).cast("long").alias("steps"),
                        F.lit(1).cast("long").alias("length"))
    for _ in range(most.bit_length() + 1):
        upper = seen.select("chat", F.col("key").alias("up"), F.struct("up", "up_turn", "top", "steps", "length").alias("u"))
        higher = F.col("u.top") >= F.col("top")
        seen = materialize(spark, seen.join(upper, ["chat", "up"], "left").select(
            "chat", "key", "turn", F.coalesce("u.up", "up").alias("up"), F.coalesce("u.up_turn", "up_turn").alias("up_turn"),
            F.when(higher, F.col("u.top")).otherwise(F.col("top")).alias("top"),
            F.when(higher, F.col("length") + F.col("u.steps")).otherwise(F.col("steps")).alias("steps"),
            (F.col("length") + F.coalesce("u.length", F.lit(0))).alias("length"), F.col("u").isNotNull().alias("going_on")), "chat-links")
        if seen.where("going_on").isEmpty():
            break
    behind = F.col("up_turn") >= F.col("top")
    return seen.select("chat", "key", F.when(F.col("going_on"), F.col("turn")).when(behind, F.col("up_turn")).otherwise(F.col("top")).alias("top"),
                       F.when(F.col("going_on"), 0).when(behind, F.col("length")).otherwise(F.col("steps")).alias("steps"))


def _numbered(rows: DataFrame, order: list[str], range_messages: int) -> DataFrame:
    """``rows`` with ``position``, from 0 within each ``chat``, by ``order``, which starts with ``top``."""
    sizes = rows.groupBy("chat").count().where(F.col("count") > range_messages)
    largest = sizes.agg(F.max("count")).first()[0]
    if not largest:
        return rows.withColumn("position", F.row_number().over(Window.partitionBy("chat").orderBy(*order)).cast("long") - 1)
    ranges = min(RANGES, -(-largest // range_messages))
    limits = rows.join(sizes, "chat", "left_semi").groupBy("chat").agg(
        F.percentile_approx("top", [k / ranges for k in range(1, ranges)]).alias("limits"))
    dealt = rows.join(limits, "chat", "left").withColumn(
        "part", F.coalesce(F.size(F.filter("limits", lambda x: x < F.col("top"))), F.lit(-1))).drop("limits")
    earlier = Window.partitionBy("chat").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.where("part >= 0").groupBy("chat", "part").count().select(
        "chat", "part", F.sum("count").over(earlier).alias("start"))
    own = F.row_number().over(Window.partitionBy("chat", "part").orderBy(*order)).cast("long") - 1
    return dealt.withColumn("own", own).join(starts, ["chat", "part"], "left").withColumn(
        "position", F.col("own") + F.coalesce("start", F.lit(0)))


def format_chats(messages: DataFrame, schemas: dict[str, dict], range_messages: int = RANGE_MESSAGES) -> DataFrame:
    """One row per message: ``conv_id``, ``position`` (from 0), ``message``
    (canonical JSON), ``link`` (of a result: ``call``, ``duplicate`` or
    ``orphan``) and the numbers of its calls and invalid calls.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    and ``tool_call_id``; other columns are ignored. ``schemas`` maps a tool's
    name to the JSON schema of its arguments.
    """
    @arrow_udf("array<struct<id: string, call: string, valid: boolean>>")
    def parsed(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("id", pa.string()), ("call", pa.string()), ("valid", pa.bool_())]))
        return pa.array([_calls(t, schemas) for t in texts.to_pylist()], type=kind)

    @arrow_udf("string")
    def quoted(texts: pa.Array) -> pa.Array:
        return pa.array([canonical(t) for t in texts.to_pylist()], type=pa.string())

    # A struct of a null equals itself, so messages without a conversation join like any others.
    rows = messages.select(F.struct("conv_id").alias("chat"), F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
                           "role", "text", "tool_call_id", "tool_calls",
                           F.xxhash64("turn", "role", "text", "tool_calls", "tool_call_id").alias("key"))
    made = (rows.where("tool_calls is not null").select("chat", "turn", "key", parsed.asNondeterministic()("tool_calls").alias("calls"))
            .select("chat", "turn", "key", F.posexplode("calls").alias("at", "call")).where("call.id is not null"))
    first = made.groupBy("chat", F.col("call.id").alias("tool_call_id")).agg(
        F.min(F.struct("turn", "at", "key")).alias("made"), F.count("*").alias("times"))
    links = materialize(messages.sparkSession, rows.select("chat", "key", "turn", "tool_call_id").distinct().join(first, ["chat", "tool_call_id"]).select(
        "chat", "key", "turn", F.col("made.key").alias("up"), F.col("made.turn").alias("up_turn"), "made.at",
        F.when(F.col("times") > 1, "duplicate").otherwise("call").alias("link")), "chat-calls")
    placed = links.select("chat", "key", "at", "link").join(_places(links.where("up <> key")), ["chat", "key"], "left")

    answers = F.col("tool_call_id").isNotNull()
    link = F.when(answers, F.coalesce("link", F.lit("orphan")))
    body = F.concat(
        F.lit("{"), F.when(F.size("calls") > 0, F.concat(
            F.lit('"calls":['), F.array_join(F.transform("calls", lambda c: F.concat(
                F.lit('{"call":'), c["call"], F.lit(',"valid":'), c["valid"].cast("string"), F.lit("}"))), ","),
            F.lit("],"))).otherwise(""),
        F.lit('"content":'), quoted("text"),
        F.when(answers, F.concat(F.lit(',"link":"'), link, F.lit('"'))).otherwise(""),
        F.lit(',"role":'), quoted("role"),
        F.when(answers, F.concat(F.lit(',"tool_call_id":'), quoted("tool_call_id"))).otherwise(""), F.lit("}"))
    steps = F.coalesce("steps", F.lit(0))
    written = (rows.withColumn("calls", parsed.asNondeterministic()("tool_calls")).join(placed, ["chat", "key"], "left").select(
        "chat", F.coalesce("top", "turn").alias("top"), steps.alias("steps"), F.when(steps > 0, F.col("at")).otherwise(0).alias("at"),
        "turn", "key", body.alias("message"), link.alias("link"), F.size("calls").alias("n_calls"),
        F.size(F.filter("calls", lambda c: ~c["valid"])).alias("n_invalid")))
    return _numbered(written, ["top", "steps", "at", "turn", "key"], range_messages).select(
        "chat.conv_id", "position", "message", "link", "n_calls", "n_invalid")
