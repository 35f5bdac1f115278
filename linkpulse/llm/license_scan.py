"""Find licence notices with a positional index of rare words.

Each notice template is a word sequence with a mandatory key phrase. Its
rarest words, by their document frequency in the corpus, form a small index:
word to (template, position). A file's words that are in the index propose
where a template would start; places that two of the template's rare words
agree on are verified by the key phrase at its position. Everything is one
Column expression per file, so nothing is shuffled.

Fixed phrases are also located exactly, by word number.

Defined results: words are runs of a-z, 0-9 and characters beyond ASCII after
lower-casing; a null text has none and gets no labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from .columns import computed_once

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 3

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    """A notice in normal form: its words, and the phrase no copy may lack."""

    label: str
    notice: str
    key_phrase: str


# Opening sentences of public licence notices.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files", "hereby granted free of charge"),
    Template("mit", "released under the mit license", "the mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
             "the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution 4"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_frequencies(docs: DataFrame, text: str = "text", templates=TEMPLATES) -> tuple[int, dict[str, int]]:
    """Number of documents, and of those that hold each word of the templates."""
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    found = docs.select(F.explode(F.array_append(F.array_intersect(words(F.col(text)), _array(vocabulary)), F.lit("")))
                        .alias("word"))
    counts = {r.word: r.n for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return counts.pop("", 0), counts


def rare_words(template: Template, total: int, frequency: dict[str, int]) -> dict[str, int]:
    """The template's words of highest inverse document frequency, with their positions."""
    first = {}
    for i, word in enumerate(template.notice.split()):
        first.setdefault(word, i)
    idf = {w: math.log((total + 1) / (frequency.get(w, 0) + 1)) for w in first}
    return {w: first[w] for w in sorted(first, key=lambda w: (-idf[w], w))[:RARE_WORDS]}


def with_licences(docs: DataFrame, total: int, frequency: dict[str, int], text: str = "text",
                  templates=TEMPLATES) -> DataFrame:
    """``docs`` with a struct column ``licences``.

    ``n_words``; ``phrases``: (start word, label) of each fixed phrase;
    ``notices``: (template number, start word) of each verified notice;
    ``labels``: all labels, sorted; ``score``: the greatest share of a found
    notice's words that stand in place (1 for a fixed phrase, 0 for none).
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        for word, position in rare_words(template, total, frequency).items():
            index.setdefault(word, []).append((number, position))
    rows = docs.withColumn("_words", words(F.col(text)))
    own = F.col("_words")

    def stands(phrase: list[str], at: Column) -> Column:
        return F.slice(own, at + 1, len(phrase)) == _array(phrase)

    spaced = F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" "))

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        first = F.transform(own, lambda w, i: F.when(w == parts[0], i))
        found = F.filter(first, lambda i: i.isNotNull() & stands(parts, i))
        return F.when(F.contains(spaced, F.lit(f" {phrase} ")), F.transform(
            found, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))).otherwise(
                F.array().cast("array<struct<start:int,label:string>>"))

    postings = F.create_map(*[x for word, at in sorted(index.items()) for x in (
        F.lit(word), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(p).alias("position")) for t, p in at]))])
    rare = F.filter(F.transform(own, lambda w, i: F.struct(postings[w].alias("at"), i.alias("i"))),
                    lambda x: x["at"].isNotNull())
    starts = F.array_sort(F.flatten(F.transform(rare, lambda x: F.transform(x["at"], lambda p: F.struct(
        p["template"].alias("template"), (x["i"] - p["position"]).alias("start"))))))
    keys = F.array(*[F.struct(_array(t.key_phrase.split()).alias("phrase"),
                              F.lit(_position(t)).alias("position"), _array(t.notice.split()).alias("notice"),
                              F.lit(t.label).alias("label")) for t in templates])
    empty = F.array().cast("array<struct<template:int,start:int>>")
    rows = rows.withColumn("_phrases", F.flatten(F.array(*[places(*p) for p in PHRASES.items()])))
    rows = rows.withColumn("_starts", F.when(F.arrays_overlap(own, _array(sorted(index))), starts).otherwise(empty))
    agreed = F.array_distinct(F.filter("_starts", lambda s, i: s == F.get(F.col("_starts"), i - 1)))

    def verified(s: Column) -> Column:
        key = keys[s["template"]]
        at = s["start"] + key["position"]
        return (at >= 0) & (F.slice(own, F.greatest(at, F.lit(0)) + 1, F.size(key["phrase"])) == key["phrase"])

    rows = rows.withColumn("_notices", F.when(F.size("_starts") > 0, F.filter(agreed, verified)).otherwise(empty))

    def share(s: Column) -> Column:
        notice = keys[s["template"]]["notice"]
        same = F.filter(notice, lambda w, i: (s["start"] + i >= 0) & (F.get(own, s["start"] + i) == w))
        return F.size(same) / F.size(notice)

    labels = F.concat(F.transform("_phrases", lambda p: p["label"]),
                      F.transform("_notices", lambda s: keys[s["template"]]["label"]))
    score = F.when(F.size("_phrases") > 0, 1.0).when(
        F.size("_notices") > 0, F.array_max(F.transform("_notices", share))).otherwise(0.0)
    return rows.withColumn("licences", computed_once(F.struct(
        F.size(own).cast("long").alias("n_words"), F.col("_phrases").alias("phrases"),
        F.col("_notices").alias("notices"), F.array_sort(F.array_distinct(labels)).alias("labels"),
        score.alias("score")))).drop("_words", "_phrases", "_starts", "_notices")


def _position(template: Template) -> int:
    """The word of the notice at which its key phrase starts."""
    return f" {template.notice} ".split(f" {template.key_phrase} ")[0].count(" ") if not template.notice.startswith(
        template.key_phrase) else 0
