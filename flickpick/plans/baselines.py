"""Baseline recommender jobs: popularity lists (with titles) and random lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flickpick.operators.baselines import recommend_popular, recommend_random
from flickpick.operators.ranking import attach_titles as attach
from flickpick.sources.tables import read_movies, read_valid_ratings

POPULARITY_RECOMMENDATIONS_SQL = """
WITH v AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5),
pop AS (SELECT item_id, count(*) AS n_ratings FROM v GROUP BY item_id),
users AS (SELECT DISTINCT user_id FROM v),
seen AS (SELECT DISTINCT user_id, item_id FROM v),
cand AS (
  SELECT u.user_id, p.item_id, p.n_ratings,
         row_number() OVER (PARTITION BY u.user_id ORDER BY p.n_ratings DESC, p.item_id) AS rank
  FROM users u JOIN pop p ON TRUE
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = p.item_id))
SELECT user_id, rank, item_id, n_ratings FROM cand WHERE rank <= 10
"""


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating user's ten most-rated items that they have not rated."""
    return recommend_popular(read_valid_ratings(spark, data_dir), n=10)


ATTACH_TITLES_SQL = f"""
WITH lists AS ({POPULARITY_RECOMMENDATIONS_SQL})
SELECT l.user_id, l.rank, l.item_id, m.title
FROM lists l LEFT JOIN movies m ON l.item_id = m.item_id
"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity lists with catalogue titles, ranks kept; unknown items keep a null title."""
    lists = recommend_popular(read_valid_ratings(spark, data_dir), n=10)
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    return attach(lists, movies, order="score").select("user_id", "rank", "item_id", "title")


def random_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating user's ten unseen items drawn uniformly at random (seed 42)."""
    return recommend_random(read_valid_ratings(spark, data_dir), n=10, seed=42)
