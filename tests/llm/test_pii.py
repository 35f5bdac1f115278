"""The names, addresses and numbers here are made up for the tests."""

import re

from pyspark.sql import functions as F

from linkpulse.llm import pii as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "no data", "a@b.c", "x a.b%c@d-e.f.g, é o@p.q_r@s.t u@v", "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.00.1 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 5500000000000004", "+1 (555) 010-9999 +12 +1((((((5 +44 20 7946 0958.",
    "é😀 +1 555 010 9999\n😀 me@host.example\n4111111111111111", "a" * 30000, "1" * 30000, "a." * 9000 + "@b", "1 " * 9000,
    "a@" + "b." * 9000 + "c", "@@@@ a@@b.c a@b..c", "+1" * 3000, "5500 0000 0000 0004 +1 4111 1111 1111 1111",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    out = []
    for k, kind in enumerate(P.KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end()))
    return ",".join(f"{P.KINDS[k]}:{a}:{b}" for a, k, b in sorted(out))


def found(spark, texts, **limits):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, value string")
    rows = P.with_spans(docs, **limits).withColumn("listed", P.listed(F.col("spans"))).withColumn(
        "clean", P.sanitised(F.coalesce("text", F.lit("")), F.col("spans")))
    return rows.orderBy("doc_id").collect()


def test_patterns_match_a_plain_search(spark):
    for text, row in zip(TEXTS, found(spark, TEXTS)):
        assert row.listed == plain(text), (text or "")[:80]


def test_terms_that_give_an_entity_away(spark):
    texts = [f"Write to Zanthor about {w} at zed@host.example today" for w in ("apples", "pears", "plums", "figs")]
    texts += [f"We write about apples, pears and figs or plums at noon, part {i}, today" for i in range(40)]
    rows = found(spark, texts, least_lines=3)
    assert rows[0].clean == "Write to [TERM] about apples at [EMAIL] today"
    assert rows[1].listed == "term:9:16,email:32:48"
    assert all(r.listed == "" for r in rows[4:])


def test_an_entity_that_occurs_once_is_scored(spark):
    texts = ["Write to Zanthor at zed@host.example today"] + [f"We write at noon, part {i}, to you today" for i in range(40)]
    rows = found(spark, texts)
    assert rows[0].clean == "Write to [TERM] at [EMAIL] today"
    assert all(r.listed == "" for r in rows[1:])


def test_terms_are_marked_in_the_whole_text_of_their_entity(spark):
    texts = ["We asked Zanthor.\nIt is noon.\nZANTHOR\n\nzed@host.example\nIt is noon.\nBye, Zanthor"]
    texts += [f"We asked you, part {i}.\nIt is noon.\nBye" for i in range(40)]
    rows = found(spark, texts)
    assert rows[0].clean == "We asked [TERM].\nIt is noon.\n[TERM]\n\n[EMAIL]\nIt is noon.\nBye, [TERM]"
    assert all(r.listed == "" for r in rows[1:])


def test_copied_lines_prove_nothing(spark):
    rows = found(spark, ["Ask Zanthor at zed@host.example"] * 9)
    assert {r.clean for r in rows} == {"Ask Zanthor at [EMAIL]"}


def test_overlapping_spans_are_replaced_once(spark):
    row = found(spark, ["call +1 4111111111111 or a@b.c."])[0]
    assert row.clean.endswith("or [EMAIL].") and "4111" not in row.clean


def test_empty_table(spark):
    assert found(spark, []) == []
