"""Whitened components against NumPy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from flickpick.llm.whitening import whiten

SCHEMA = "id long, vector array<double>, n long, whitened string"  # the last two clash with columns of the result


def plain(vectors: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct whole-numbered rows, and the variances and axes of their covariance."""
    x = np.unique(np.floor(256 * np.array(vectors)).astype(int), axis=0)
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    return x, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("dependent", [True, False])
def test_components_match_numpy(spark, dependent):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((500, 12)) * np.linspace(40, 1, 12) + np.array([3e3] + [0] * 11)
    if dependent:
        vectors[:, 11] = vectors[:, 10] = np.floor(vectors[:, 0])
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), 0, "x") for i in range(900, 1000)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    x, values, axes = plain(vectors)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {len(x)} and max(r.identity_error for r in got) < 1e-9
    by_key = {(r.id, r.component): r for r in got}
    for c in range(4):
        mine = np.array([by_key[i, c + 1].whitened for i in range(500)])
        whole = np.floor(256 * vectors)
        true = (whole - x.mean(axis=0)) @ axes[:, c] / np.sqrt(values[c])
        assert min(np.abs(mine - true).max(), np.abs(mine + true).max()) < 1e-7
        assert abs(by_key[0, c + 1].explained - values[c] / values.sum()) < 1e-9
    exact = [int(sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(np.floor(256 * v), x.sum(axis=0)))) for v in vectors[:50]]
    assert [by_key[i, 1].deviation for i in range(50)] == [e if e < 2 ** 63 else None for e in exact]


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, []), (6, [0.5]), (None, [0.5, 0.0]), (8, [-0.001, 2.0])]
    got = whiten(spark.createDataFrame([(*r, None, None) for r in odd], SCHEMA)).collect()
    assert sorted({(r.id or 0, r.component) for r in got}) == [(i, c) for i in (0, 5, 6, 8) for c in (1, 2)]
    assert {r.n for r in got} == {3} and abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-12


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(i, [1.5, 2.0], None, None) for i in range(5)], SCHEMA)
    assert whiten(same).collect() == [] and whiten(same.where("false")).collect() == []
