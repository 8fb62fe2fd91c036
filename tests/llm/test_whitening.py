"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from barsmith.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<double>, component int"


def table(spark, rows):
    # The last column has the name of a result column, which must not matter.
    return spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], SCHEMA)


def expected(rows, count):
    x = [[int(np.floor(1024 * c)) + 100_000 for c in r] for r in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(r, sums)) for r in x]
    centred = np.array(x, float) - np.array([s / n for s in sums])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return n, deviation, values / np.trace(covariance), centred @ axes / np.sqrt(values)


@pytest.mark.parametrize("dimensions, decay", [(64, 0.01), (200, 0.05), (9, 1.0), (64, 0.0)])
def test_eigenpairs_reach_double_precision(dimensions, decay):
    rng = np.random.default_rng(dimensions)
    q = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    matrix = q * np.exp(-decay * np.arange(dimensions)) @ q.T
    values, axes = leading_eigenpairs(lambda block: matrix @ block, dimensions, 8)
    assert np.allclose(values, np.exp(-decay * np.arange(8)), rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13
    assert np.abs(axes.T @ axes - np.eye(8)).max() < 1e-13


def test_coordinates_equal_dense_decomposition(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).tolist()
    good += [good[0]] * 40
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12, [1.0, 2.0]]
    out = whiten(table(spark, good + odd).repartition(5)).collect()
    n, deviation, share, whitened = expected(good, 8)
    assert len(out) == 8 * len(good)
    signs = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in out if r.vec_id == 0}
    for r in out:
        k = r.component - 1
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert np.isclose(r.whitened * signs[r.component], whitened[r.vec_id, k], atol=1e-9)
        assert np.isclose(r.explained, share[k], rtol=1e-10) and r.identity_error < 1e-10


def test_vectors_in_few_directions_give_few_components(spark):
    rng = np.random.default_rng(3)
    flat = [[float(a), float(b), 0.0, 0.0] for a, b in rng.integers(0, 9, (50, 2))]
    assert {r.component for r in whiten(table(spark, flat)).collect()} == {1, 2}


@pytest.mark.parametrize("rows", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, rows):
    assert whiten(table(spark, rows)).collect() == []
