import re

from linkpulse.llm import license_scan as S

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
TEXTS = [
    None, "", "!!", "Released under the MIT License.", "under the mit\nlicense UNDER THE MIT LICENSE", "cc by nc cc by nc",
    "Licensed under the Apache License, Version 2.0.", "apache license version 22", "mit license", "É CC-BY-NC é ÉCC by nc",
    NOTICE, "x " * 4000 + NOTICE + " y" * 50, "free of charge documentation", "GNU General Public License, version 3",
    "This work is licensed under the GNU General Public License, version 3.", "license " * 5000,
]


def brute_force(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    at = [(i, label) for phrase, label in S.PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(at)


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = S.with_licences(docs, *S.document_frequencies(docs)).orderBy("doc_id").collect()
    return [r.licences for r in found]


def test_phrases_match_a_direct_search(spark):
    for text, found in zip(TEXTS, scan(spark, TEXTS)):
        assert (found.n_words, sorted((p.start, p.label) for p in found.phrases)) == brute_force(text), text


def test_notices_need_their_key_phrase(spark):
    labels = [r.labels for r in scan(spark, TEXTS)]
    by_text = dict(zip(TEXTS, labels))
    assert by_text[NOTICE] == ["mit"]
    assert labels[11] == ["mit"]
    assert by_text["free of charge documentation"] == []
    assert by_text["This work is licensed under the GNU General Public License, version 3."] == ["gpl-3"]
    assert by_text[None] == by_text["license " * 5000] == []


def test_scores(spark):
    scores = {t: r.score for t, r in zip(TEXTS, scan(spark, TEXTS))}
    assert scores[NOTICE] == 1.0 and scores[None] == 0.0
    assert all(0 <= s <= 1 for s in scores.values())


def test_empty_table(spark):
    assert scan(spark, []) == []
