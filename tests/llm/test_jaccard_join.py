import random

import pytest

from linkpulse.llm import jaccard_join


def shingles(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = folded.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(docs):
    """Compare all pairs, and name each document by the smallest id it reaches."""
    sets, root = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed):
    """Made-up texts: chains of small edits, a large group of near copies, and odd rows."""
    rng = random.Random(seed)

    def word():
        return rng.choice(["alpha", "Beta", "gamma", "delta", "été", "x"]) + str(rng.randrange(60))

    texts = [None, "", " \n\t ", "one", "ONE", "one two three", "one two three four", "word " * 400]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    shared = [word() for _ in range(90)]
    for _ in range(70):
        copy = list(shared)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(90)] = word()
        texts.append("  ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    docs = corpus(seed)
    found = jaccard_join.similar_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_linked(docs)
    assert len(found) == len(docs)


def test_one_document_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, 1, 1), (2, text + " end", 2, 2), (2, text + " end", 2, 2), (9, "another text", 3, 3),
            (5, None, 4, 4), (6, "", 5, 5), (None, "has no id", 6, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, size int")
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.node) for r in kept.collect()} == {(2, 2), (9, 3), (5, 4), (6, 5), (None, 6)}
    assert kept.count() == 5
    assert jaccard_join.one_of_each_group(docs.limit(0)).count() == 0
