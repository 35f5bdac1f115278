"""Personal data: exact patterns, and terms that give an entity away.

Emails, IP addresses, card and phone numbers are located by patterns. Taking
them out is not enough when the words beside them name the same person, so
corpus co-occurrence measures what a term discloses: the pointwise mutual
information of the term and the entity over the distinct texts of the corpus,
as a share of the entity's own information. A share of 1 means that the term
never appears without the entity. Every entity is scored, also one that occurs
once; counts are smoothed towards chance, so that little evidence weighs less.

Terms are the words on an entity's line and on the written lines before and
after it. One at or above the threshold is marked everywhere in each text that
holds the entity, and is generalised with it.

Copies of a text count once, so a text copied often discloses no more than
its original. Everything is DataFrame expressions; only texts with an entity
are taken apart.

Defined results: a null text has no spans; positions count code points from 0
and ends are exclusive; overlapping spans of different kinds are all reported,
and replaced together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.tables import materialize
from .columns import computed_once

#: A term's share of an entity's information from which it is sanitised.
DISCLOSURE = 0.9
#: Texts without evidence that each term is taken to occur in besides its own.
SMOOTHING = 0.4
#: Hashes of terms or texts that may be sent to every task; more are shuffled.
BROADCAST_ROWS = 1_000_000

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", TERM: "[TERM]"}

# Possessive quantifiers and the look-behind keep long runs linear; what they
# match is the leftmost run that the plain pattern would match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_ANY = "|".join(PATTERNS.values())
_PLACES = "array<struct<start:int,end:int,value:string>>"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _places(text: Column, pattern: Column) -> Column:
    """All matches as (start, end, value): lengths of the parts between them give their places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def placed(a: Column, p: Column) -> Column:
        start = a["at"] + F.length(p["before"])
        end = start + F.length(p["value"])
        return F.struct(end.alias("at"), F.array_append(a["found"], F.struct(
            start.alias("start"), end.alias("end"), p["value"].alias("value"))).alias("found"))

    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), F.array().cast(_PLACES).alias("found")), placed,
                       lambda a: a["found"])


def entities(text: Column) -> Column:
    """The pattern matches of a text, sorted, as (start, kind number, end, value)."""
    def of_kind(number: int, kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        valid = F.filter(_places(text, pattern), lambda p: _valid(kind, p["value"]))
        return F.when(F.rlike(text, pattern), F.transform(valid, lambda p: F.struct(
            p["start"].alias("start"), F.lit(number).alias("kind"), p["end"].alias("end"), p["value"].alias("value")))
        ).otherwise(F.array().cast(_SPANS))

    return F.array_sort(F.flatten(F.array(*[of_kind(k, kind) for k, kind in enumerate(KINDS)])))


def _words(line: Column) -> Column:
    """The lower-case letter words of a line, once each."""
    return F.array_distinct(F.filter(F.split(F.lower(line), r"[^\p{L}]+"), lambda w: F.length(w) > 2))


def _key(text: Column) -> Column:
    """Tells texts apart; equal texts count once."""
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def _surroundings(docs: DataFrame) -> DataFrame:
    """Each entity (``value``) of each text (``key``), with the words beside it on its and the next written lines."""
    written = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[\p{L}\p{N}]")))
    lines = docs.select(_key(F.col("text")).alias("key"), computed_once(written).alias("lines"))
    near = F.transform("lines", lambda line, i: F.when(F.rlike(line, F.lit(_ANY)), F.struct(
        line.alias("line"), F.concat_ws("\n", F.get("lines", i - 1), line, F.get("lines", i + 1)).alias("near"))))
    # An array that goes straight into explode would be computed again by the filter for empty ones.
    held = lines.select("key", computed_once(F.filter(near, lambda n: n.isNotNull())).alias("near")).select(
        "key", F.explode("near").alias("at")).select("key", "at.near", computed_once(F.array_distinct(F.transform(
            entities(F.col("at.line")), lambda s: s["value"]))).alias("values")).select("key", "near", F.explode("values").alias("value"))
    return held.select("key", "value", _words(F.replace(F.col("near"), F.col("value"), F.lit(" "))).alias("beside")).distinct()


def _text_words(docs: DataFrame) -> DataFrame:
    """Each word (``term``) of each text (``key``)."""
    return docs.select(_key(F.col("text")).alias("key"), computed_once(_words(F.col("text"))).alias("terms")).select(
        "key", F.explode("terms").alias("term"))


def _sent(rows: DataFrame) -> DataFrame:
    """Short rows, sent to every task of a join if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def disclosing_terms(docs: DataFrame, disclosure: float = DISCLOSURE, least_lines: int = 1) -> DataFrame:
    """For each text (``key``) of ``docs.text``, the ``terms`` in it that give one of its entities away.

    Callers may ask for terms that stand beside their entity at ``least_lines`` places or more.
    """
    spark = docs.sparkSession
    held = materialize(spark, _surroundings(docs), "entity-lines")
    holders = held.select("key", "value").distinct()
    pairs = materialize(spark, (
        held.select("value", F.explode("beside").alias("term")).groupBy("value", "term").agg(F.count("*").alias("lines"))
        .where(F.col("lines") >= least_lines).join(holders.groupBy("value").agg(F.count("*").alias("value_texts")), "value")
        .select("value", "term", "value_texts", F.xxhash64("term").alias("word"))), "entity-terms")
    words = _sent(pairs.select("word").distinct())
    # The score takes the logarithm of these counts, so a tenth does not matter.
    counts = (_text_words(docs).select("key.hash", F.xxhash64("term").alias("word")).join(words, "word")
              .groupBy("word").agg(F.approx_count_distinct("hash", 0.1).alias("term_texts")))
    total = float(max(1, docs.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]))
    chance = F.least(F.col("value_texts") / total, F.lit(1.0))

    def discloses(both: Column) -> Column:
        given_term = (both + SMOOTHING * chance) / (F.greatest("term_texts", both) + SMOOTHING)
        return (chance < 1) & (F.log2(given_term / chance) >= -disclosure * F.log2(chance))

    # Most words are too common to disclose anything even if each text with the entity had them.
    rare = materialize(spark, pairs.join(counts, "word").where(discloses(F.least("value_texts", "term_texts"))), "rare-terms")
    holding = docs.join(_sent(holders.select(F.col("key").alias("_key")).distinct()), _key(F.col("text")) == F.col("_key"), "left_semi")
    found = (_text_words(holding).join(rare, "term").join(holders, ["key", "value"]).select("key", *rare.columns).distinct())
    found = materialize(spark, found, "shared-terms")
    sure = (found.groupBy(*rare.columns).agg(F.count("*").alias("both")).where(discloses(F.col("both"))).select("value", "term"))
    return found.join(sure, ["value", "term"]).groupBy("key").agg(F.collect_set("term").alias("terms"))


def with_spans(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """``docs`` with ``spans``: all (start, kind number, end) of entities and of
    the terms that disclose them, sorted. Kind numbers index ``KINDS``; the
    next one is a term."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    terms = materialize(docs.sparkSession, disclosing_terms(docs.select(whole.alias("text")), **limits), "disclosing-terms")
    bare = computed_once(F.transform(entities(whole), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    named = F.transform(_places(whole, pattern), lambda p: F.struct(
        p["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), p["end"].alias("end")))
    spans = F.when(F.col("_terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", named)))
    spotted = docs.withColumn("spans", bare)
    # Only texts with an entity can have such terms, so the others need not be shuffled.
    holding = (spotted.where(F.size("spans") > 0).withColumn("_key", _key(whole))
               .join(terms.select(F.col("key").alias("_key"), F.col("terms").alias("_terms")), "_key", "left"))
    return holding.withColumn("spans", spans).select(*spotted.columns).unionAll(spotted.where(F.size("spans") == 0))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by a word for its kind; overlapping spans become one."""
    names = F.array(*[F.lit(PLACEHOLDERS[k]) for k in (*KINDS, TERM)])

    def replaced(a: Column, s: Column) -> Column:
        return F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(a["parts"], F.array(
                F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(names, s["kind"]))).alias("parts")))

    joined = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), replaced,
                         lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def listed(spans: Column, kinds: int = len(KINDS) + 1) -> Column:
    """``kind:start:end`` of the spans of the first ``kinds`` kinds, comma-joined."""
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"] < kinds), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
