"""Approximate neighbours against brute force."""

from __future__ import annotations

import math

import numpy as np

from flickpick.llm import neighbours
from flickpick.llm.neighbours import nearest, reach

SCHEMA = "id long, vector array<float>, score double, cell string"  # the last two clash with inner names


def plain(rows: dict[int, list], queries: list[int], k: int) -> dict:
    ids = np.array(list(rows))
    width = max(map(len, rows.values()))
    table = np.array([v + [0.0] * (width - len(v)) for v in rows.values()], np.float32).astype(float)
    found = {}
    for q in queries:
        scores = np.sqrt(((table - table[np.flatnonzero(ids == q)[0]]) ** 2).sum(axis=1))
        found[q] = [(int(i), s) for s, i in sorted(zip(scores, ids)) if i != q][:k]
    return found


def recall(got: list, expected: dict) -> float:
    listed = {(r.query_id, r.id) for r in got}
    return np.mean([(q, i) in listed for q, near in expected.items() for i, _ in near])


def test_recall_and_scores_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE_VALUES", 1 << 13)
    monkeypatch.setattr(neighbours, "MAX_DEPTH", 3)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((12, 32))
    rows = {i: (centres[i % 12] + 0.4 * draw.standard_normal(32)).tolist() for i in range(4000)}
    table = spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows.items()], SCHEMA)
    expected = plain(rows, list(range(0, 4000, 50)), 10)
    got = nearest(table, table.where("id % 50 = 0")).collect()
    assert len(got) == 800 and recall(got, expected) >= 0.9
    exact = {(q, i): s for q, near in plain(rows, list(expected), 4000).items() for i, s in near}
    assert all(math.isclose(r.score, exact[r.query_id, r.id], rel_tol=1e-12) for r in got)


def test_copies_ties_and_odd_vectors(spark):
    same = [1.0, 2.0, 0.5]
    rows = {i: same for i in range(200)} | {1000: [1.0, 2.0], 1001: [1.0, 2.0, 1.0], 1002: [-9.0, 0.0, 0.0]}
    odd = [(300, None), (301, []), (302, [0.0, 0.0, 0.0]), (303, [1.0, None, 2.0]), (304, [float("nan"), 1.0, 1.0]), (305, [float("inf"), 1.0, 1.0]), (None, same)]
    table = spark.createDataFrame([(i, v, None, None) for i, v in [*rows.items(), *odd, (5, same), (5, same)]], SCHEMA)
    got = sorted((r.query_id, r.rank, r.id, r.score) for r in nearest(table, table.where("id in (0, 5, 150, 1000, 300, 302)")).collect())
    assert got == [(q, k + 1, i, s) for q, near in plain(rows, [0, 5, 150, 1000], 10).items() for k, (i, s) in enumerate(near)]


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], None, None), (2, [0.0, 1.0], None, None)], SCHEMA)
    assert [(r.query_id, r.rank, r.id) for r in nearest(table, table.where("id = 1")).collect()] == [(1, 1, 2)]
    assert nearest(table.where("id = 1"), table.where("id = 1")).collect() == []
    assert nearest(table.where("false"), table.where("false")).collect() == []


def test_stopping_test_is_the_chi_square_quantile():
    draws = (np.random.default_rng(3).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    assert abs((draws < reach(0.97)).mean() - 0.97) < 0.002
