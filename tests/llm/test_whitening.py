"""Whitened vectors against numpy's eigenvectors."""

import numpy as np
import pytest

from adtally.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_are_eigenvectors(size):
    draw = np.random.default_rng(size)
    root = draw.standard_normal((size, max(size - 2, 1))) * 10.0 ** draw.integers(-3, 3, max(size - 2, 1))
    matrix = root @ root.T
    values, vectors = principal_components(matrix)
    assert len(values) == root.shape[1] and (np.diff(values) <= 0).all()
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    table = 1_000_000 + np.rint(draw.standard_normal((500, 6)) @ draw.standard_normal((6, 6)) * 50).astype(int)
    rows = [(i % 490, v.tolist(), "x") for i, v in enumerate(table)]
    found = whiten(spark.createDataFrame(rows, "key int, own array<long>, n string").repartition(7), "key", "own", 4).collect()
    away = table - table.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / 500)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = away @ vectors / np.sqrt(values)
    deviation = ((500 * table - table.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted((r.key, r.n, r.deviation) for r in found) == sorted((r[0], 500, d) for r, d in zip(rows, deviation))
    own = {r.deviation: np.array(r.whitened) for r in found}
    got = np.array([own[d] for d in deviation])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9) and max(r.identity_error for r in found) < 1e-12
    assert np.allclose(found[0].explained, values / np.trace(away.T @ away / 500))


def test_odd_vectors(spark):
    schema = "vec_id int, embedding array<long>"
    same = [(1, [5, 5]), (2, [5, 5]), (3, None), (4, []), (5, [None, 1]), (6, [7, 8, 9]), (None, [5, 5])]
    found = whiten(spark.createDataFrame(same, schema), "vec_id", "embedding").collect()
    assert sorted((r.vec_id or 0, r.n, r.deviation, r.whitened) for r in found) == [(0, 3, 0, []), (1, 3, 0, []), (2, 3, 0, []), (6, 1, 0, [])]
    far = whiten(spark.createDataFrame([(1, [0]), (2, [2_000_000_000])], schema), "vec_id", "embedding").collect()
    assert [(r.deviation, abs(r.whitened[0])) for r in far] == [(4 * 10**18, 1.0)] * 2
    assert whiten(spark.createDataFrame([], schema), "vec_id", "embedding").collect() == []
