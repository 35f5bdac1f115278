import random

import numpy as np
import pytest
import xxhash

from linkpulse.llm import queries, simhash
from linkpulse.llm.simhash import fingerprint, near_fingerprints, near_groups


def direct_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(ids, prints, budget=4):
    """Smallest id that each row reaches, by comparing all pairs."""
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= budget and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(x for x, h in zip(ids, group) if h == g) for g in group]


@pytest.mark.parametrize("text", ["", " \n\t", "One", "one two THREE", "a b c d", "ÄB c d\x0be f g a b c d", "x y " * 40 + "z"])
@pytest.mark.parametrize("block", [1, 7, 1 << 18])
def test_fingerprint(monkeypatch, text, block):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    assert fingerprint(text.encode()) & (1 << 64) - 1 == direct_fingerprint(text)


@pytest.mark.parametrize("bucket_rows, chunk", [(1 << 16, 1 << 18), (20, 50)])
def test_links_equal_all_pairs(spark, monkeypatch, bucket_rows, chunk):
    """Random fingerprints with near ones around some, as few as one bucket or dealt to several tasks."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    draw = random.Random(chunk)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for centre in prints[:12]:
        for _ in range(15):
            prints.append(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))))
    prints += [prints[0] ^ (1 << b) for b in range(64)] + [0, 15, 31, (1 << 64) - 1]
    prints = sorted(set(prints))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "node long")).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(signed)))
    for r in links:
        assert ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4
        old, new = group[at[r.a]], group[at[r.b]]
        group = [new if g == old else g for g in group]
    assert [min(i for i, h in enumerate(group) if h == g) for g in group] == direct_groups(range(len(prints)), prints)


def test_job_over_a_table(spark, tmp_path):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d"]
    for _ in range(20):
        text = [draw.choice(words) for _ in range(300)]
        texts += [" ".join(text), " ".join(text).upper(), " ".join([*text[:-1], "end"]), " ".join(["start", *text])]
    rows = [(i, t, "x") for i, t in enumerate(draw.sample(texts, len(texts)))]
    spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    prints = [direct_fingerprint(t or "") for _, t, _ in rows]
    want = [(i, f"{p:016x}", g) for i, p, g in zip(range(len(rows)), prints, direct_groups(range(len(rows)), prints))]
    found = queries.fingerprint_groups(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == want
    assert len(set(g for _, _, g in want)) < len(rows) / 2


def test_odd_rows(spark):
    rows = [(7, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (None, "no other text is like this")]
    found = near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
