"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from regilake.llm.whitening import fit_whitening, largest_eigenpairs, whitened_vectors


def _table(spark, vectors):
    rows = [(i, v, "same") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string")


def test_equals_a_dense_decomposition_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((400, 40)) * np.linspace(0.3, 0.1, 40)).astype(np.float32).tolist()
    odd = [None, [], [0.5] * 3, [math.nan] + [0.0] * 39, [math.inf] + [0.0] * 39, [None] + [0.0] * 39, [3e38] * 40]
    vectors = [*odd, *good, *[good[0]] * 300]
    table = _table(spark, vectors)
    fit = fit_whitening(table)
    rows = {r.vec_id: r for r in whitened_vectors(table, fit).collect()}
    assert sorted(rows) == list(range(len(odd), len(vectors)))

    x = np.floor(256 * np.array(vectors[len(odd):], float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert (fit.count, fit.sums.tolist()) == (n, sums.tolist())
    assert fit.variances == pytest.approx(values[:4], rel=1e-12)
    assert fit.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert fit.identity_error < 1e-11
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([rows[i].whitened for i in sorted(rows)])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    for i, row in enumerate(x.tolist()):
        assert rows[i + len(odd)].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(row, sums))


def test_directions_without_variance_are_left_out(spark):
    line = _table(spark, [[k / 16, 1.0, 0.0] for k in range(9)])
    fit = fit_whitening(line)
    assert len(fit.variances) == 1 and fit.variances[0] == pytest.approx(fit.total_variance)
    same = _table(spark, [[0.5, 0.25]] * 3)
    assert [r.whitened for r in whitened_vectors(same, fit_whitening(same)).collect()] == [[]] * 3
    for empty in (_table(spark, []), _table(spark, [None, []])):
        assert whitened_vectors(empty, fit_whitening(empty)).count() == 0


def test_sums_too_large_for_64_bits_are_null(spark):
    table = _table(spark, [[1e15, 0.0], [-1e15, 0.0], [0.0, 1.0]])
    rows = whitened_vectors(table, fit_whitening(table)).collect()
    assert [r.deviation is None for r in rows] == [True, True, False]


@pytest.mark.parametrize("close", [0.5, 0.99, 1.0])
def test_close_and_equal_eigenvalues_are_certified(close):
    rng = np.random.default_rng(1)
    values = np.concatenate([[3, 2, 2, 1], close ** np.arange(1, 197) if close < 1 else np.ones(196)])
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    matrix = turn * values @ turn.T
    found = largest_eigenpairs(lambda block: matrix @ block, 200, 4)
    assert found.values == pytest.approx(values[:4], rel=1e-12)
    assert np.abs(matrix @ found.vectors - found.vectors * found.values).max() < 1e-12
