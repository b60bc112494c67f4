"""Stored recommendation lists, one row per user, and answers to requests from them.

An update writes the lists of the users it touches to a folder of its own, and readers take
each user's newest list, so no other list is read or written again. Answers are plain
expressions over two joined lists, without a window, so that the same code serves a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lists(recommendations: DataFrame, folder: str, update: int) -> None:
    """Store (user_id, rank, item_id, score) as the lists of update number ``update``."""
    entry = F.struct("rank", "item_id", "score")
    (recommendations.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
     .write.parquet(f"{folder}/update={update}"))


def read_lists(spark: SparkSession, folder: str, update: int | None = None) -> DataFrame:
    """Each user's newest list as (user_id, rank, item_id, score); those of one update if it is given."""
    stored = spark.read.parquet(folder)
    if update is not None:
        stored = stored.where(F.col("update") == update)
    return stored.groupBy("user_id").agg(F.max_by("entries", "update").alias("entries")).selectExpr("user_id", "inline(entries)")


def as_arrays(lists: DataFrame, key: str, name: str) -> DataFrame:
    """(key, rank, item_id, title) lists as one array of (rank, item_id, title) per key."""
    return lists.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "title"))).alias(name))


def answer(requests: DataFrame, user_lists: DataFrame, title_lists: DataFrame,
           take: tuple[int, int] = (7, 5), n: int = 10) -> DataFrame:
    """(request_id, rank, item_id, title, source) for each of requests (request_id, user_id, title).

    user_lists: (user_id, cf), title_lists: (title, content), as :func:`as_arrays` makes them. The rules are
    those of :func:`flickpick.operators.hybrid.recommend_hybrid`: the first of both lists with each title
    once, the user's own alone for unknown titles, and the title's for unknown users.
    """
    joined = requests.join(user_lists, "user_id", "left").join(title_lists, "title", "left")
    own = _entries(F.slice("cf", 1, take[0]), "cf")
    blended = joined.select("request_id", F.when(F.col("cf").isNull(), _entries(F.slice("content", 1, n), "content"))
                            .when(F.col("content").isNull(), own).alias("single"),
                            F.concat(own, _entries(F.slice("content", 1, take[1]), "content")).alias("both"))
    entries = F.coalesce("single", F.slice(first_of_titles(F.col("both")), 1, n))
    return (blended.select("request_id", F.posexplode(entries).alias("place", "entry"))
            .select("request_id", (F.col("place") + 1).cast("bigint").alias("rank"), "entry.*"))


def first_of_titles(entries: Column) -> Column:
    """Entries without those whose title came before; null titles all stay."""
    titles = F.transform(entries, lambda e: e["title"])
    return F.filter(entries, lambda e, i: e["title"].isNull() | (F.array_position(titles, e["title"]) == i + 1))


def _entries(items: Column, source: str) -> Column:
    return F.transform(items, lambda e: F.struct(e["item_id"].alias("item_id"), e["title"].alias("title"), F.lit(source).alias("source")))
