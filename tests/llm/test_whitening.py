"""Whitened vectors against numpy and exact sums, on vectors made up for the tests."""

import numpy as np
import pytest

from tidemark.llm.spectrum import eigenvectors, largest_roots
from tidemark.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string, component string"


def _vectors(n, d, seed=3):
    draws = np.random.default_rng(seed)
    return (draws.normal(size=(n, d)) * np.linspace(2, 0.1, d)).astype(np.float32)


def test_matches_the_covariance(spark):
    vectors = _vectors(300, 12)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [0.5] * 11), (903, [float("-inf")] * 12)]
    rows = [(i, v.tolist(), "own", "own") for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = whiten(frame, fit_whitening(frame)).collect()
    assert len(out) == 300 * 8 and {r.n for r in out} == {300} and {r.component for r in out} == set(range(1, 9))

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100000
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == int(deviation[r.vec_id]) for r in out)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    found = np.zeros((300, 8))
    for r in out:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-10
    wanted = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-8)
    assert np.allclose(found.T @ found / 300, np.eye(8), atol=1e-10)


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 4, 0), ([[0.0, 5.0], [1.0, 5.0], [3.0, 5.0]], 1),
    ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2), ([[1.0], [1.0, 2.0], []], 2), ([[1e30, 0.0], [0.0, 1.0]], 1)])
def test_as_many_components_as_directions_of_spread(spark, rows, components):
    frame = spark.createDataFrame([(i, v, None, None) for i, v in enumerate(rows)], SCHEMA)
    model = fit_whitening(frame)
    assert len(model.components) == components and model.identity_error < 1e-9
    assert whiten(frame, model, ["vec_id"]).count() == components * len(rows)


def test_repeated_and_zero_eigenvalues():
    roots = largest_roots([0, 250, -275, 105, -17, 1], 8)
    assert [z / 2 ** s for z, s in roots] == [5, 5, 5, 2]
    vectors = eigenvectors(np.diag([5, 2, 5, 0, 5]).astype(object), roots)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15) and np.allclose(np.abs(vectors[3]), [0, 1, 0, 0, 0])
