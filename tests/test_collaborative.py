"""The distributed SVD and CF scoring against exact NumPy results."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from flickpick.operators import collaborative
from flickpick.operators.collaborative import fit_svd
from flickpick.plans import collaborative as cf
from flickpick.sources.tables import read_valid_ratings


def dense_matrix(data_dir: str):
    cells = duckdb.connect().execute(
        f"SELECT user_id, item_id, avg(rating) AS r FROM '{data_dir}/ratings.parquet' "
        "WHERE rating BETWEEN 1 AND 5 GROUP BY ALL").df()
    users, ui = np.unique(cells.user_id, return_inverse=True)
    items, ii = np.unique(cells.item_id, return_inverse=True)
    a = np.zeros((len(users), len(items)))
    a[ui, ii] = cells.r.to_numpy()
    return users, items, a


def exact_scores(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    lam, w = np.linalg.eigh(a @ a.T)
    w = w[:, ::-1][:, :k]
    return np.sqrt(np.clip(lam[::-1][:k], 0, None)), w @ (w.T @ a)


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    return cf.fit_cf(read_valid_ratings(spark, sf0001), 10)


def test_singular_values_match_numpy(fitted, sf0001):
    _, _, a = dense_matrix(sf0001)
    sigma, _ = exact_scores(a, 10)
    assert np.allclose(fitted.singular_values, sigma, rtol=1e-6)


def test_predicted_scores_match_numpy(fitted, sf0001):
    users, items, a = dense_matrix(sf0001)
    _, scores = exact_scores(a, 10)
    got = fitted.predicted_scores().toPandas()
    assert len(got) == int((a > 0).sum())
    exact = scores[np.searchsorted(users, got.user_id), np.searchsorted(items, got.item_id)]
    assert np.all(np.abs(exact - got.score) <= np.maximum(1e-6, 1e-4 * np.abs(exact)))


def test_cf_lists_are_exact_top_unseen(fitted, sf0001):
    users, items, a = dense_matrix(sf0001)
    _, scores = exact_scores(a, 10)
    masked = np.round(scores, 9)
    masked[a > 0] = -np.inf
    recs = fitted.recommend(10).toPandas()
    assert recs.user_id.nunique() == len(users)
    for user, group in recs.groupby("user_id"):
        row = np.searchsorted(users, user)
        order = np.lexsort((items, -masked[row]))[:10]
        assert group.sort_values("rank").item_id.tolist() == items[order].tolist()
        assert not set(group.item_id) & set(items[a[row] > 0])


def test_fit_is_independent_of_partitioning(spark, sf0001):
    cells = read_valid_ratings(spark, sf0001).groupBy("user_id", "item_id").avg("rating") \
        .withColumnRenamed("avg(rating)", "rating")
    one = fit_svd(cells.coalesce(1), 5)
    many = fit_svd(cells.repartition(7), 5)
    assert np.allclose(one.singular_values, many.singular_values, rtol=1e-9)


def test_a_fit_passes_over_few_columns_and_packs_small_pieces(spark, sf0001, monkeypatch):
    widths, image = [], collaborative._image

    def counted(cells, item_ids, n_tasks, q):
        widths.append(q.shape[1])
        return image(cells, item_ids, n_tasks, q)

    monkeypatch.setattr(collaborative, "_image", counted)
    model = cf.fit_cf(read_valid_ratings(spark, sf0001), 10)
    _, _, a = dense_matrix(sf0001)
    assert np.allclose(model.singular_values, exact_scores(a, 10)[0], rtol=1e-6)
    assert sum(widths) <= 500


def test_packed_pieces_keep_users_whole(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collaborative, "PACKED_CELLS", 7)
    users = [5] * 3 + [2] * 9 + [8, 1, 1, 1, 4, 4]
    items = list(range(100, 100 + len(users)))
    batches = [pa.RecordBatch.from_arrays([pa.array(users[k:k + 2]), pa.array(items[k:k + 2]), pa.array([1.0] * len(users[k:k + 2]))],
                                          names=["user_id", "item_id", "rating"]) for k in range(0, len(users), 2)]
    pieces = list(collaborative._user_rows(collaborative._pack(iter(batches))))
    assert len(pieces) > 1
    assert [u for p in pieces for u in p.users] == [5, 2, 8, 1, 4]
    assert [i for p in pieces for i in p.items[p.codes]] == items
