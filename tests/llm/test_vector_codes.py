import hashlib
import math

import numpy as np
import pytest

from linkpulse.llm import queries, vector_codes
from linkpulse.llm.vector_codes import compressed

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_k_means(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.array([[math.floor(scale * c) for c in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()
    for number in range(rounds + 1):
        squares = ((x[:, None] - books[None]) ** 2).sum(3)
        codes = squares.argmin(1)
        if number < rounds:
            for p in range(parts):
                for k in range(len(books)):
                    mine = x[codes[:, p] == k, p]
                    if len(mine):
                        books[k, p] = mine.sum(0) // len(mine)
    return {r[0]: (codes[i].tolist(), int(squares.min(1)[i].sum())) for i, r in enumerate(rows)}, books.transpose(1, 0, 2)


def random_rows(n, dimension, seed, spread=0.1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.5, (7, dimension))
    vectors = (centres[rng.integers(0, 7, n)] + rng.normal(0, spread, (n, dimension))).astype(np.float32)
    return [(i, v.tolist(), int(i % 3) if i % 5 else None, "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("entries, width, scale", [(16, 3, 1024), (40, 16, 1024), (40, 2, 8), (500, 16, 64)])
def test_equals_plain_k_means(spark, monkeypatch, entries, width, scale):
    monkeypatch.setattr(vector_codes, "WIDTH", width)
    rows = random_rows(400, 8, entries)
    found, books = compressed(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries, scale=scale)
    want, want_books = plain_k_means(rows, 4, entries, 4, scale)
    assert {r.row.vec_id: (r.codes, r.error) for r in found.collect()} == want
    assert (books == want_books).all()


def test_lists_settle_most_parts(spark):
    """After the first round, bounds and lists spare most parts the comparison with all entries."""
    rows = spark.createDataFrame(random_rows(3000, 8, 1, spread=0.3), SCHEMA)
    state, dimension = vector_codes.integer_vectors(rows, "vec_id", "embedding", 1024)
    start = np.array([r.x for r in state.orderBy("row.vec_id").limit(64).collect()]).reshape(64, 4, 2).transpose(1, 0, 2)
    first = vector_codes._assigned(state, start, None, 16, dimension)
    means = vector_codes._means(first, start, dimension)
    moved = vector_codes._root_up(((means - start) ** 2).sum(2))
    used = [u for r in vector_codes._assigned(first, means, moved, 16, dimension).select("used").collect() for u in r.used]
    assert np.mean(np.array(used) < 16) > 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [0.5, -0.25, 0.0, 1.0]
    rows = [(3, good, 1, "a"), (3, good, 1, "a"), (None, good, None, None), (4, None, 1, "a"), (5, [nan, 0.0, 0.0, 0.0], 1, "a"),
            (6, [-inf, 0.0, 0.0, 0.0], 1, "a"), (7, [None, 0.0, 0.0, 0.0], 1, "a"), (8, [], 1, "a"), (9, [1.0] * 8, 1, "a")]
    found, books = compressed(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.row.vec_id or 0, r.row.codes, r.codes, r.error) for r in found.collect() if r.row.codes) == [(3, "a", [0] * 4, 0)] * 2
    assert found.count() == 3
    assert books.shape == (4, 3, 1)
    empty, books = compressed(spark.createDataFrame([(4, None, 1, "a")], SCHEMA))
    assert empty.columns == ["row", "codes", "error"] and not empty.count() and not books.size
    with pytest.raises(Exception, match="a vector component reaches"):
        compressed(spark.createDataFrame([(1, [1e30] * 4, 1, "a")], SCHEMA))
    with pytest.raises(ValueError, match="cannot be cut"):
        compressed(spark.createDataFrame([(1, [1.0] * 5, 1, "a")], SCHEMA))


def test_job_over_a_table(spark, tmp_path):
    rows = random_rows(300, 64, 5)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    want, books = plain_k_means(rows, 4, 256, 4, 1024)
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    per_label = {}
    for vec_id, _, label, _ in rows:
        per_label[label] = per_label.get(label, 0) + want[vec_id][1]
    labels = {r[0]: r[2] for r in rows}
    assert len(found) == 300
    for r in found:
        codes, error = want[r.vec_id]
        assert tuple(r) == (r.vec_id, bytes(codes).hex(), error, per_label[labels[r.vec_id]], digest)
