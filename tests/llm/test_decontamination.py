import random
import re

import pytest

from linkpulse.llm.decontamination import contained_items


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(500)) for _ in range(n)]


def shingles(text, size=5):
    single = "\u0e00-\u0eff\u3040-\u9fff"
    w = re.findall(rf"[{single}]|[a-z0-9\x80-\u0dff\u0f00-\u2fff\ua000-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def contained(item, text):
    """Whether a text holds 80 % of an item's shingles, or all words of a shorter item in a row."""
    size = next((n for n in range(5, 0, -1) if shingles(item, n)), 0)
    return size > 0 and len(shingles(item, size) & shingles(text, size)) >= 0.8 * len(shingles(item, size))


@pytest.mark.parametrize("block_items", [3, 20_000])
def test_finds_what_exact_containment_finds(spark, block_items):
    items = {i: " ".join(words(5 + 7 * i, i)) for i in range(12)} | {90: "too short", 91: None, 92: ""}
    docs = {i: " ".join(words(40 * i, 100 + i)) for i in range(10)} | {50: None, 51: "", 52: "one"}
    for i in range(12):
        part = items[i].split()
        docs[100 + i] = " ".join(words(900, i + 200) + ["("] + [w.upper() + "," for w in part] + words(3000, i + 300))
        docs[200 + i] = " ".join(part[: len(part) // 2] + words(50, i))
        docs[300 + i] = " ".join(words(30, i) + part[:-1] + ["other"])
    want = {(d, i) for d, t in docs.items() for i, x in items.items()
            if contained(x, t)}
    found = contained_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                            spark.createDataFrame(list(items.items()), "item_id long, text string"), block_items=block_items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert len(want) >= 20


def test_repeated_rows_nulls_and_empty_tables(spark):
    text = " ".join(words(20, 1))
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 5), (2, None, 5)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, text), (7, text), (None, text)], "item_id long, text string")
    assert contained_items(docs, items).count() == 9
    assert contained_items(docs, items.limit(0)).count() == 0
    assert contained_items(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Yes", 2: "The answer", 3: "one two three four", 4: "最も長い川はどこですか。", 5: "東京", 6: "แม่น้ำที่ยาวที่สุด", 7: "...", 8: "last word", 9: "北京大学在哪里"}
    docs = {1: "he said yes", 2: "the, answer: yes!", 3: "one two three", 4: "one\ntwo three four", 5: "問題:最も長い川はどこですか?", 6: "東 京", 7: "東京abc",
            8: "ประเทศแม่น้ำที่ยาวที่สุดคือ", 9: "the last", 10: "word answer", 11: None, 12: "", 13: "x最も長い川、", 14: "yes", 15: "我问北京大学在哪里呢", 16: "北京的大学"}
    want = {(d, i) for d, t in docs.items() for i, x in items.items() if contained(x, t)}
    documents = spark.createDataFrame(list(docs.items()), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(documents, benchmark).collect()} == want
    assert {(1, 1), (2, 2), (4, 3), (5, 4), (7, 5), (8, 6), (15, 9)} <= want
    assert {r.item_id for r in contained_items(documents, benchmark, least_words=5).collect()} == {4, 6, 9}
