"""The best scores of each row against a plain sort."""

from __future__ import annotations

import numpy as np
import pytest

from flickpick.operators import collaborative
from flickpick.operators.collaborative import best_unrated, top_scores


@pytest.mark.parametrize("width", [0, 1, 9, 10, 11, 41, 333, 3000])
def test_top_scores_match_a_full_sort(width):
    random = np.random.default_rng(width)
    scores = np.round(random.standard_normal((60, width)), 1) + 1e-12 * random.standard_normal((60, width))
    scores[random.random(scores.shape) < 0.3] = -np.inf
    scores[:3] = -np.inf
    scores[3:6] = 0
    row, column, rank = top_scores(scores, 10)
    for k in range(len(scores)):
        order = np.lexsort((np.arange(width), -np.round(scores[k], 9)))[:10]
        assert column[row == k].tolist() == order[np.isfinite(scores[k, order])].tolist()
        assert rank[row == k].tolist() == list(range(1, (row == k).sum() + 1))


def test_lists_score_few_items_and_miss_none():
    random = np.random.default_rng(3)
    v = random.standard_normal((9000, 6)) * (np.arange(1, 9001)[::-1, None] ** -1.0)
    f = random.standard_normal((50, 6))
    f[7] = 0
    bounds = np.arange(0, 51 * 40, 40)
    rated = np.concatenate([random.choice(np.r_[:200, 8500:9000], 40, replace=False) for _ in f])
    steps = collaborative._scoring_steps(v)
    row, item, rank, score = best_unrated(f, steps, bounds, rated, 10)
    exact = f @ v.T
    exact[np.repeat(np.arange(50), 40), rated] = -np.inf
    for k in range(50):
        best = np.lexsort((np.arange(9000), -np.round(exact[k], 9)))[:10]
        assert item[row == k].tolist() == best.tolist()
        assert np.allclose(score[row == k], exact[k, best], atol=1e-12)
    # All rows but that of zeros are done after the first step.
    others = np.arange(50) != 7
    first = best_unrated(f[others], steps[:1], np.arange(0, 50 * 40, 40), rated.reshape(50, 40)[others].ravel(), 10)
    assert len(first[0]) == 490
