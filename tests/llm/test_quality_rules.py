import re
from collections import Counter

import numpy as np
import pytest

from linkpulse.llm import quality_rules as Q

TEXTS = [
    None, "", " \n\t ", "one", "one two", "a b c a b c", "a a a a a a", "x y z\nx y z\n\nx y z\n  \n", "É# $5 %|<>& É!",
    "w " * 3000, "a\x0bb\x0cc\rd e", " ".join(f"w{i % 97}" for i in range(5000)), "one two three one two four one two three",
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered |= {i, i + 1, i + 2}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered))


def test_statistics_match_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, extra string")
    rows = Q.with_statistics(docs).orderBy("doc_id").collect()
    for r, text in zip(rows, TEXTS):
        s = r.stats
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == brute_force(text), text
        assert r.extra == "kept"


def test_rules_single_out_low_quality_and_spare_the_rest():
    rng = np.random.default_rng(1)
    n = 3000
    low = rng.random(n) < 0.2
    x = {"a": np.where(low & (rng.random(n) < 0.5), 1 + rng.random(n), rng.random(n)), "b": rng.random(n)}
    x["b"] = np.where(low & (x["a"] < 1), x["b"] - 1, x["b"])
    rules = Q.learn_rules(x, low)
    hit = np.any([r.covers(x) for r in rules], axis=0)
    assert (hit == low).mean() > 0.99


def test_no_rules_without_signal():
    assert Q.learn_rules({"a": np.zeros(50)}, np.arange(50) % 2 == 0) == []
    assert Q.learn_rules({"a": np.arange(50.0)}, np.zeros(50, dtype=bool)) == []


def test_decision_is_the_first_rule_that_applies(spark):
    rules = [Q.Rule((("symbol_share", ">=", 0.5),)), Q.Rule((("word_length", "<=", 3.0),))]
    docs = spark.createDataFrame([(1, "## $$"), (2, "ab ab"), (3, "longer words"), (4, None)], "doc_id int, text string")
    rows = Q.with_statistics(docs).select("doc_id", Q.decision(rules, Q.F.col("stats")).alias("rule")).collect()
    assert {r.doc_id: r.rule for r in rows} == {1: 1, 2: 2, 3: None, 4: 2}


def test_training_survives_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert Q.train(docs, labels) == []
    assert Q.train(docs.limit(0), labels.limit(0)) == []
    assert Q.with_statistics(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,failed", [("w1 " * 60, True), (" ".join(f"w{i}" for i in range(60)), False), ("few words", True)])
def test_fixed_limits(spark, text, failed):
    row = Q.with_statistics(spark.createDataFrame([(text,)], "text string")).select(Q.base_failed(Q.F.col("stats"))).first()
    assert row[0] is failed
