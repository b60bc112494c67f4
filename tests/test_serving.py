"""Stored models: streamed answers, lists updated from a feed, and explanations, against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flickpick.operators.lists import read_lists
from flickpick.plans import collaborative, serving
from flickpick.sources.tables import read_genres, read_movies, read_valid_ratings


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("models")) + "/m"
    serving.store_cf_model(read_valid_ratings(spark, sf0001), folder)
    serving.store_content_lists(read_movies(spark, sf0001), read_genres(spark, sf0001), folder)
    return folder


@pytest.fixture(scope="module")
def plain(spark, sf0001) -> tuple[pd.DataFrame, np.ndarray]:
    """The zero-filled rating matrix and the projection V V' on its ten first right singular vectors."""
    ratings = read_valid_ratings(spark, sf0001).toPandas()
    matrix = ratings.pivot_table(index="user_id", columns="item_id", values="rating", aggfunc="mean").fillna(0.0)
    _, v = np.linalg.eigh(matrix.to_numpy().T @ matrix.to_numpy())
    return matrix, v[:, -10:] @ v[:, -10:].T


def test_feed_updates_only_its_users(spark, stored, plain):
    matrix, projection = plain
    user, other = int(matrix.index[5]), int(matrix.index[6])
    items = [int(i) for i in matrix.columns]
    unseen = next(i for i in items if matrix.loc[user, i] == 0)
    lines = [f"{user}\t{unseen}\t5\t1000\r", f" {user}\t{unseen}\t2\t1001 ", f"{user}\t999999999\t5\t1000",  # made-up feed lines
             f"88888888\t{items[3]}\t4\t1000", "88888889\t999999999\t4\t1000", f"{other}\t{items[0]}\t6\t1000", "junk", ""]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    before = {(r.user_id, r["rank"]): r.item_id for r in read_lists(spark, f"{stored}/lists").collect()}
    serving.update_lists(spark, stored, table, 1)
    after = read_lists(spark, f"{stored}/lists").toPandas()
    rows = {user: matrix.loc[user].to_numpy().copy(), 88888888: np.zeros(len(items))}
    rows[user][items.index(unseen)] = 3.5
    rows[88888888][3] = 4
    for u, row in rows.items():
        scores = np.where(row > 0, -np.inf, row @ projection)
        mine = after[after.user_id == u].sort_values("rank")
        assert np.allclose(mine.score, np.sort(scores)[::-1][:10], atol=1e-6)
        assert np.allclose(mine.score, scores[[items.index(i) for i in mine.item_id]], atol=1e-6)
    kept = after[~after.user_id.isin(rows)]
    assert {(u, k): i for u, k, i in zip(kept.user_id, kept["rank"], kept.item_id)} == {key: i for key, i in before.items() if key[0] != user}
    assert set(read_lists(spark, f"{stored}/lists", update=1).toPandas().user_id) == set(rows)


def test_explanations_are_the_largest_parts(spark, sf0001, plain):
    matrix, projection = plain
    place = {int(i): k for k, i in enumerate(matrix.columns)}
    got = collaborative.explain_recommendations(spark, sf0001).toPandas()
    assert len(got) == 10 * len(matrix)
    for r in got.sample(300, random_state=1).itertuples():
        parts = matrix.loc[r.user_id].to_numpy() * projection[place[r.item_id]]
        rated = matrix.loc[r.user_id].to_numpy() > 0
        assert abs(parts.sum() - r.score) < 1e-6 and abs(parts[rated].max() - r.contribution) < 1e-6
        assert abs(parts[place[r.because_item_id]] - r.contribution) < 1e-6


def _singular_values(matrix: pd.DataFrame) -> np.ndarray:
    return np.linalg.svd(matrix.to_numpy(), compute_uv=False)


def _matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings.pivot_table(index="user_id", columns="item_id", values="rating", aggfunc="mean").fillna(0.0)


def test_updated_model_matches_a_full_fit(spark, sf0001, stored, tmp_path):
    ratings = read_valid_ratings(spark, sf0001).select("user_id", "item_id", "rating").toPandas()
    pick = np.random.default_rng(5)
    # Made-up ratings: known and new users, on known and new movies.
    users = np.append(pick.choice(ratings.user_id, 300), np.full(40, 77777777))
    items = np.append(pick.choice(ratings.item_id, 320), 900000000 + np.arange(20))
    fresh = pd.DataFrame({"user_id": users, "item_id": items, "rating": pick.integers(1, 6, 340)})
    lines = [("f", k, f"{r.user_id}\t{r.item_id}\t{r.rating}\t1000") for k, r in enumerate(fresh.itertuples())] + [("f", 999, "junk")]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    serving.update_cf_model(spark, stored, table, f"{tmp_path}/new")
    matrix = _matrix(pd.concat([ratings, fresh]))
    got = spark.read.parquet(f"{tmp_path}/new/singular_values").orderBy("dim").toPandas().singular_value
    assert np.allclose(got, _singular_values(matrix)[:10], rtol=1e-4)
    for side, ids in (("user", matrix.index), ("item", matrix.columns)):
        assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/new/{side}_factors").select(f"{side}_id").collect()) == sorted(ids)
    nothing = table.where("line = 'junk'")
    serving.update_cf_model(spark, f"{tmp_path}/new", nothing, f"{tmp_path}/same")
    same = spark.read.parquet(f"{tmp_path}/same/singular_values").orderBy("dim").toPandas().singular_value
    assert np.allclose(same, got, rtol=1e-4)


def test_update_finds_directions_that_a_small_model_lacks(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 2, 4)], "user_id long, item_id long, rating int")
    serving.store_cf_model(ratings, f"{tmp_path}/old")
    lines = [("f", k, f"{u}\t{i}\t{1 + (u * i) % 5}\t1000") for k, (u, i) in enumerate((u, i) for u in range(2, 8) for i in range(2, 9))]
    serving.update_cf_model(spark, f"{tmp_path}/old", spark.createDataFrame(lines, "file_name string, line_no long, line string"), f"{tmp_path}/new")
    both = pd.concat([ratings.toPandas(), pd.DataFrame([line.split("\t")[:3] for _, _, line in lines], columns=["user_id", "item_id", "rating"]).astype(int)])
    expected = _singular_values(_matrix(both))
    got = spark.read.parquet(f"{tmp_path}/new/singular_values").orderBy("dim").toPandas().singular_value
    assert np.allclose(got, expected[:len(got)], atol=1e-3) and np.allclose(expected[len(got):], 0, atol=1e-9)
