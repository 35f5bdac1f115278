"""Typed access to JSON payloads held as text.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), so a
field's JSON kind (string, number, boolean, null, object, array) can be told
apart without a fixed schema. Everything here is a Column expression that runs
inside the JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, white space around.
NUMBER_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Stands behind a payload to show where its text ended.
END_MARK = "end-of-payload"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# First two letters of VARIANT type names and the JSON kind they stand for.
_KIND_BY_CODE = {"VO": "null", "ST": "string", "BO": "boolean", "OB": "object", "AR": "array"}
_CODE_BY_KIND = {k: c for c, k in _KIND_BY_CODE.items()}
# TINYINT, SMALLINT, INT, BIGINT, FLOAT, DOUBLE, DECIMAL: all JSON numbers.
_NUMBER_CODES = ["TI", "SM", "IN", "BI", "FL", "DO", "DE"]


def parse_payload(value: Column) -> Column:
    """Parse payload text into a VARIANT; NULL when the text is not JSON.

    The parser stops after the first complete value and ignores what follows,
    so the text is parsed as the first of two array elements: the second is
    only in its place if the text was exactly one value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == END_MARK) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def type_code(v: Column) -> Column:
    """First two letters of a VARIANT value's type name (NULL when absent)."""
    return F.substring(F.schema_of_variant(v), 1, 2)


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: 'object', 'array', 'string', 'number',
    'boolean' or 'null'; SQL NULL when the value is absent."""
    code = type_code(v)
    expr = F.when(code.isin(*_NUMBER_CODES), F.lit("number"))
    for c, k in _KIND_BY_CODE.items():
        expr = expr.when(code == c, F.lit(k))
    return expr


def field(v: Column, name: str) -> Column:
    """A field of a VARIANT object as VARIANT; NULL when absent.

    A field present with JSON null gives a non-null VARIANT holding null.
    Names are matched exactly, case included.
    """
    return F.try_variant_get(v, f"$['{name}']", "variant")


def has_field(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_kind(v: Column, *kinds: str) -> Column:
    """True when the value is present and of one of the given kinds."""
    codes = [c for k in kinds for c in (_NUMBER_CODES if k == "number" else [_CODE_BY_KIND[k]])]
    return F.coalesce(type_code(v).isin(*codes), F.lit(False))


def as_array(v: Column) -> Column:
    """A VARIANT array as ``array<variant>``; NULL when not an array."""
    return F.when(is_kind(v, "array"), F.try_variant_get(v, "$", "array<variant>"))


def as_string(v: Column) -> Column:
    """The content of a JSON string; NULL when absent, null or not a string."""
    return F.when(is_kind(v, "string"), F.variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    """A JSON boolean; NULL when absent, null or not a boolean."""
    return F.when(is_kind(v, "boolean"), F.variant_get(v, "$", "boolean"))


def as_integer(v: Column) -> Column:
    """A JSON integer that fits a bigint; NULL otherwise."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_KINDS),
                  F.variant_get(v, "$", "bigint"))


def number(v: Column) -> Column:
    """A JSON number, or text holding a decimal number, as a double; NULL for anything else."""
    text = F.regexp_extract(F.variant_get(v, "$", "string"), NUMBER_TEXT, 1)
    return (F.when(is_kind(v, "number"), F.variant_get(v, "$", "double"))
            .when(is_kind(v, "string") & (text != ""), text.try_cast("double")))


def lenient_double(v: Column) -> Column:
    """Read a numeric field the way the telemetry jobs always have.

    A JSON number gives its value; text holding a decimal number (exponent
    allowed, white space around ignored) gives that number; ``true`` gives 1;
    anything else (other text, ``false``, null, absent) gives 0.
    """
    code = type_code(v)
    text = F.regexp_extract(F.variant_get(v, "$", "string"), NUMBER_TEXT, 1)
    return (F.when(code.isin(*_NUMBER_CODES), F.variant_get(v, "$", "double"))
            .when(code == "ST", F.when(text != "", text.try_cast("double")).otherwise(F.lit(0.0)))
            .when(code == "BO", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(0.0)))


def parse_number_texts(value: Column) -> Column:
    """Payload text parsed with each number as a string of its own characters.

    VARIANT keeps the value of a number but not how it was written (``21.50``
    becomes 21.5). NULL for texts whose numbers are all plain integers, which
    keep their form anyway.
    """
    pieces = F.regexp_extract_all(value, F.lit(r'"(?:[^"\\]|\\.)*"|[^"]+'), F.lit(0))
    quoted = F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(
        F.regexp_replace(p, r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", '"$0"')))
    return F.when(value.rlike("[0-9][.eE]|-0|[0-9]{18}"), F.try_parse_json(F.array_join(quoted, "")))


def code_text(v: Column, number_text: Column) -> Column:
    """A service code as text: a string's content, anything else its JSON text.

    ``number_text`` is the same value from ``parse_number_texts``.
    """
    return (F.when(is_kind(v, "string"), F.variant_get(v, "$", "string"))
            .when(is_kind(v, "number"), F.coalesce(as_string(number_text), F.to_json(v)))
            .otherwise(F.to_json(v)))
