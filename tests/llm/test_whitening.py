import math

import numpy as np
import pytest

from linkpulse.llm import queries
from linkpulse.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def direct(vectors, scale=256):
    """Distinct integer vectors, their eigenvalues and eigenvectors by the standard solver."""
    x = np.unique(np.array([[math.floor(scale * c) for c in v] for v in vectors]), axis=0).astype(float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("rank, size", [(5, 5), (12, 12), (3, 9), (1, 2)])
def test_factor_and_rotation(rank, size):
    half = np.random.default_rng(rank).normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
    a = half @ half.T
    factor = pivoted_cholesky(a)
    assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, a, rtol=1e-12, atol=1e-13 * a.max())
    columns = orthogonal_columns(factor)
    products = columns.T @ columns
    lengths = np.sqrt(np.diag(products))
    assert np.abs(products / np.outer(lengths, lengths) - np.eye(len(lengths))).max() < 1e-13
    top = np.sort(lengths ** 2)[::-1][:3]
    assert np.allclose(top, np.linalg.eigvalsh(a)[::-1][:len(top)], rtol=1e-9)


def test_equals_standard_solver(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 10)) * np.linspace(2, 0.1, 10) + 100
    vectors[400:] = vectors[0]  # a fifth of all rows are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000, None, "x"), (1001, [float("nan")] * 10, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    x, values, axes = direct(vectors)
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    assert len(found) == 4 * 500 and set(found.n) == {len(x)} == {400}
    sums = x.sum(0).astype(int).tolist()
    for k in range(4):
        part = found[found.component == k + 1].sort_values("vec_id")
        want = (np.floor(256 * vectors) - x.mean(0)) @ axes[:, k] / math.sqrt(values[k])
        got = part.whitened.to_numpy()
        assert np.allclose(got * np.sign(got @ want), want, rtol=1e-9, atol=1e-9)
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-12)
        assert part.deviation.tolist() == [sum((400 * math.floor(256 * c) - s) ** 2 for c, s in zip(v, sums)) for v in vectors]
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], "a"), (1, [1.0, 2.0, 3.0], "a"), (None, [2.0, 4.0, 3.0], "b"), (2, [], "c"), (3, [None] * 3, "c"), (4, [1.0] * 4, "c")]
    found, model, error = whitened(spark.createDataFrame(rows, SCHEMA))
    rows = found.collect()
    # Two distinct vectors span one component, on which they lie at -1 and 1.
    assert model.n == 2 and model.eigenvalues == pytest.approx([256 ** 2 * 5 / 4]) and error < 1e-12
    assert sorted((r.row.whitened, round(abs(r.whitened[0]), 9), len(r.whitened)) for r in rows) == [("a", 1, 1), ("a", 1, 1), ("b", 1, 1)]
    for few in ([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")], [(1, None, "a")]):
        found, model, error = whitened(spark.createDataFrame(few, SCHEMA))
        assert found.columns == ["row", "whitened", "deviation"] and not found.count() and model is None and error is None
