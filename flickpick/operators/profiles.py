"""Movies for users without ratings, by the taste of others in the same occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickpick.functions.columns import SCORE_DECIMALS
from flickpick.operators.content import genre_text, term_counts, tfidf
from flickpick.operators.ranking import top_n

LIKED = 4


def known_occupations(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """(user_id, occupation) of users whose occupation, trimmed and in lower case, is a known code."""
    code = F.lower(F.regexp_replace("occupation", r"(?U)^\s+|\s+\z", ""))
    return users.select("user_id", code.alias("occupation")).join(F.broadcast(occupations.select("occupation").distinct()), "occupation", "left_semi")


def taste_lists(ratings: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame, genres: DataFrame, n: int = 10) -> DataFrame:
    """(occupation, rank, item_id, title, score): the ``n`` movies nearest to each occupation's taste.

    Taste counts the genre terms of every movie that a user of the occupation rated 4 or 5, once per
    user and movie, and is weighted like the movies' own terms; the score is the cosine of both.
    Occupations that liked no movie with a genre have no list.
    """
    counts = term_counts(genre_text(movies, genres), stop_words=[]).persist()
    n_movies = movies.count()
    liked = ratings.where(F.col("rating").between(LIKED, 5)).select("user_id", "item_id").distinct()
    # Likes are counted per movie before its terms are joined: a row per occupation and movie.
    by_movie = liked.join(known_occupations(users, occupations), "user_id").groupBy("occupation", "item_id").agg(F.count(F.lit(1)).alias("likes"))
    rarity = counts.groupBy("term").agg((F.log((1.0 + n_movies) / (1.0 + F.count(F.lit(1)))) + 1.0).alias("idf"))
    taste = (by_movie.join(counts, "item_id").groupBy("occupation", "term").agg(F.sum(F.col("likes") * F.col("n")).alias("n"))
             .join(F.broadcast(rarity), "term").withColumn("weight", F.col("n") * F.col("idf")))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("occupation")))
    taste = taste.select("occupation", "term", (F.col("weight") / length).alias("taste"))
    # One row per allowed occupation and genre term, so small enough to send to every task.
    scored = (tfidf(counts, n_movies).join(F.broadcast(taste), "term").groupBy("occupation", "item_id")
              .agg(F.sum(F.col("taste") * F.col("weight")).alias("score")))
    # Movies that share no term score 0 and fill short lists; only the first n by id ever can.
    first = movies.select("item_id").orderBy("item_id").limit(n).agg(F.collect_list("item_id").alias("ids"))
    rest = taste.select("occupation").distinct().join(F.broadcast(first), F.lit(True)).select(
        "occupation", F.explode("ids").alias("item_id"), F.lit(0.0).alias("score"))
    every = scored.unionByName(rest).groupBy("occupation", "item_id").agg(F.max("score").alias("score"))
    lists = top_n(every, ["occupation"], [F.round("score", SCORE_DECIMALS).desc(), F.col("item_id")], n)
    return lists.join(movies.select("item_id", "title"), "item_id").select("occupation", "rank", "item_id", "title", "score")
