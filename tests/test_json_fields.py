"""Payload parsing: JSON kinds, lenient numbers and code text."""

from pyspark.sql import functions as F

from linkpulse.functions import json_fields as J


def _eval(spark, texts, expr_of):
    df = spark.createDataFrame([(t,) for t in texts], "v string").withColumn("j", J.parse_payload(F.col("v")))
    return [r[0] for r in df.select(expr_of(F.col("j"))).collect()]


def test_parse_rejects_broken_and_trailing_text(spark):
    texts = ['{"a": 1}', '{"a": 1} xyz', '{"a": ', "not json", '[1, 2]', "  \n{\"a\":1}\n ", None]
    assert _eval(spark, texts, lambda j: j.isNotNull()) == [True, False, False, False, True, True, False]


def test_only_one_whole_value_is_json(spark):
    texts = ['{"a": 1}{"a": 2}', '{"a": 1}}', '{"a": 1} junk}', '123 abc', '1, 2', '[1]]', '[1], [2]', '', '  ', ' 123 ']
    assert _eval(spark, texts, lambda j: j.isNotNull()) == [False] * 9 + [True]


def test_kind(spark):
    texts = ['{"x": 1}', '{"x": "1"}', '{"x": true}', '{"x": null}', '{"x": {}}', '{"x": []}', '{}', '{"x": 1.5}']
    kinds = _eval(spark, texts, lambda j: J.kind(J.field(j, "x")))
    assert kinds == ["number", "string", "boolean", "null", "object", "array", None, "number"]


def test_lenient_double(spark):
    texts = ['{"b": 12}', '{"b": "12"}', '{"b": " 1e3 "}', '{"b": "-1"}', '{"b": true}', '{"b": false}',
             '{"b": null}', '{"b": "abc"}', '{"b": "0x1F4"}', '{"b": ""}', '{"b": "true"}', '{"b": 2.5e2}',
             '{"b": "+5"}', '{"b": ".5"}', '{}']
    got = _eval(spark, texts, lambda j: J.lenient_double(J.field(j, "b")))
    assert got == [12.0, 12.0, 1000.0, -1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 250.0, 5.0, 0.5, 0.0]


def test_field_names_are_exact(spark):
    texts = ['{"Severity": "Critical", "time-zone": "GMT+1"}']
    assert _eval(spark, texts, lambda j: J.field(j, "severity").isNull()) == [True]
    assert _eval(spark, texts, lambda j: J.as_string(J.field(j, "time-zone"))) == ["GMT+1"]


def test_code_text(spark):
    texts = ['[21, "12", " 22"]']
    got = _eval(spark, texts, lambda j: F.transform(J.as_array(j), lambda c: J.code_text(c, c)))
    assert got == [["21", "12", " 22"]]
