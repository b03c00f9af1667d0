"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm import whitening
from tickwise.llm.whitening import Spectrum

KINDS = {
    "spread": lambda rng, n, d: rng.normal(size=(n, d)) * 100,
    "whole numbers": lambda rng, n, d: np.floor(rng.normal(size=(n, d)) * 3),
    "copies": lambda rng, n, d: np.repeat(rng.normal(size=(-(-n // 40), d)) * 100, 40, axis=0)[:n],
    "few directions": lambda rng, n, d: rng.normal(size=(n, 2)) @ rng.normal(size=(2, d)),
    "one vector": lambda rng, n, d: np.full((n, d), 7.25),
    "far from zero": lambda rng, n, d: rng.normal(size=(n, d)) + 1e5,
}


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("size", [1, 2, 5, 24])
def test_updates_follow_the_scatter(kind, size):
    rows = KINDS[kind](np.random.default_rng(size), 150, size)
    expected = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    one, other = Spectrum.empty(size), Spectrum.empty(size)
    for row in rows[:30]:
        one.add(row[None])
    one.add(rows[30:60])
    other.add(rows[60:])
    one.combine(other)
    assert one.n == 150
    assert np.all(np.diff(one.values) >= 0)
    np.testing.assert_allclose(one.vectors.T @ one.vectors, np.eye(size), atol=1e-12)
    np.testing.assert_allclose((one.vectors * one.values) @ one.vectors.T, expected,
                               atol=1e-11 * max(1.0, abs(rows).max() ** 2))


def test_whitened_rows_equal_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 50
    odd = [(1000, None), (1001, []), (1002, [1.0, None, 3.0, 4.0, 5.0, 6.0]), (1003, [float("nan")] * 6),
           (1004, [float("inf")] + [1.0] * 5), (1005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(i, r, "x") for i, r in odd],
                                  "vec_id long, v array<double>, whitened string").repartition(40)
    got, found = whitening.whiten(table, "v", components=4)
    got_rows = {r["vec_id"]: r["whitened"] for r in got.collect()}
    assert set(got_rows) == set(range(500))
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    np.testing.assert_allclose(found.values / found.n, values, rtol=1e-11)
    expected = (rows - rows.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    result = np.array([got_rows[i] for i in range(500)])
    np.testing.assert_allclose(result * np.sign((result * expected).sum(axis=0)), expected, atol=1e-9)
    assert whitening.identity_error(got, 4) < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, v array<float>"
    got, found = whitening.whiten(spark.createDataFrame([], schema), "v")
    assert found is None and got.count() == 0
    got, _ = whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(9)], schema), "v")
    assert [r["whitened"] for r in got.collect()] == [[]] * 9
