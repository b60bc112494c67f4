"""Popularity and random recommenders for every user in one job.

Popularity: a user's list is the first ``n`` items of the global popularity order
that the user has not rated. A user with ``m`` rated items needs only the top
``m + n`` popularity ranks (linear in the data, no cross join). The ranks of the rated
items are gathered once per user, and the first ``n`` others are kept.

Random: a seeded hash draws item positions in the candidate universe; rated and
repeated draws are rejected, which samples uniformly without replacement. Users
left short after the draws (those who rated nearly everything) are completed from
their remaining unseen items in hash order, which keeps the sample uniform.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickpick.operators.interactions import item_popularity, item_universe, seen_items
from flickpick.operators.ordinals import with_ordinal
from flickpick.operators.ranking import top_n
from flickpick.session import spread


def recommend_popular(train: DataFrame, n: int = 10, users: DataFrame | None = None,
                      popularity: DataFrame | None = None) -> DataFrame:
    """Per user: the ``n`` most-rated items (ties by item_id) the user has not rated.

    Returns (user_id, rank, item_id, n_ratings). ``users`` defaults to every user
    of ``train``; users without any rated item get the plain top ``n``.
    """
    pop = popularity if popularity is not None else item_popularity(train)
    return recommend_from_ranks(pop, train, n, users)


def recommend_from_counts(counts: DataFrame, seen: DataFrame, n: int = 10,
                          users: DataFrame | None = None) -> DataFrame:
    """Popularity lists from per-item counts (item_id, n_ratings) and seen pairs."""
    ranked = with_ordinal(counts.select("item_id", "n_ratings"),
                          [F.col("n_ratings").desc(), F.col("item_id").asc()], name="rank", unique=True)
    return recommend_from_ranks(ranked, seen, n, users)


def recommend_from_ranks(pop: DataFrame, seen: DataFrame, n: int = 10,
                         users: DataFrame | None = None) -> DataFrame:
    """Popularity lists from ranked items (item_id, n_ratings, rank) and seen pairs, which may repeat.

    Repeats fall away where a user's ranks are gathered, so pairs are moved once.
    """
    pop = pop.select("item_id", "n_ratings", F.col("rank").alias("pop_rank"))
    # Ranks are two numbers per item, so they go to the pairs, which only move to be gathered.
    ranked = seen.select("user_id", "item_id").join(F.broadcast(pop.select("item_id", "pop_rank")), "item_id", "left")
    # There are at most as many pairs as ratings, which the popularity table has the number of.
    n_pairs = pop.agg(F.sum("n_ratings")).first()[0] or 0
    per_user = (spread(ranked.select("user_id", "pop_rank"), n_pairs, "user_id").groupBy("user_id")
                .agg(F.collect_set("pop_rank").alias("_seen")).select("user_id", F.size("_seen").alias("_m"), "_seen"))
    if users is not None:
        per_user = (users.select("user_id").distinct()
                    .join(per_user, "user_id", "left")
                    .select("user_id", F.coalesce("_m", F.lit(0)).alias("_m"), F.coalesce("_seen", F.array().cast("array<bigint>")).alias("_seen")))
    candidates = F.sequence(F.lit(1).cast("bigint"), (F.col("_m") + n).cast("bigint"))
    first = per_user.select("user_id", F.posexplode(F.slice(F.array_except(candidates, "_seen"), 1, n)).alias("_place", "pop_rank"))
    return (first.join(pop, "pop_rank")
            .select("user_id", (F.col("_place") + 1).cast("bigint").alias("rank"), "item_id", "n_ratings"))


def recommend_random(train: DataFrame, n: int = 10, seed: int = 42,
                     users: DataFrame | None = None, confidence_sigmas: float = 8.0) -> DataFrame:
    """Per user: ``n`` distinct unrated items drawn uniformly from the rated universe.

    Deterministic for a given input and seed on any partitioning. Returns
    (user_id, rank, item_id); fewer than ``n`` rows only when fewer items remain.
    """
    universe = with_ordinal(item_universe(train), [F.col("item_id").asc()], name="pos", unique=True)
    # One number reaches the driver: the size of the universe the draws index.
    size = universe.count()
    seen = seen_items(train)
    per_user = (seen.join(universe, "item_id").select("user_id", "pos").repartition("user_id").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_m"), F.collect_list("pos").alias("_seen")))
    if users is not None:
        per_user = (users.select("user_id").distinct().join(per_user, "user_id", "left")
                    .select("user_id", F.coalesce("_m", F.lit(0)).alias("_m"),
                            F.coalesce("_seen", F.array().cast("array<bigint>")).alias("_seen")))
    n_items = F.lit(size).cast("bigint")
    avail = n_items - F.col("_m")
    # Enough draws that falling short is vanishingly rare: the expected number of
    # draws for n accepts, plus a wide margin; capped so a user who has seen
    # almost everything is handled by enumeration instead.
    want = F.least(F.lit(n), avail)
    expected = want * n_items / F.greatest(avail, F.lit(1))
    draws = F.ceil(expected + confidence_sigmas * F.sqrt(expected) + 2 * n).cast("bigint")
    drawn = F.transform(F.sequence(F.lit(1).cast("bigint"), draws),
                        lambda j: F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), j), n_items) + 1)
    # The first draws that are neither rated nor repeated, in order.
    accepted = F.when(avail > 0, F.slice(F.array_except(drawn, "_seen"), 1, n)).otherwise(F.array().cast("array<bigint>"))
    lists = per_user.select("user_id", want.alias("_want"), accepted.alias("_list")).persist()
    picked = (lists.select("user_id", F.posexplode("_list").alias("_place", "pos")).join(universe, "pos")
              .select("user_id", (F.col("_place") + 1).cast("bigint").alias("rank"), "item_id"))

    # Users still short: fill from the rest of their unseen items in hash order.
    short = lists.where(F.size("_list") < F.col("_want"))
    rest = (short.select("user_id", F.size("_list").alias("_got"),
                         F.explode(F.array_except(F.sequence(F.lit(1).cast("bigint"), n_items), "_list")).alias("pos"))
            .join(universe, "pos")
            .join(seen, ["user_id", "item_id"], "left_anti")
            .withColumn("_h", F.xxhash64(F.lit(seed), F.lit("fill"), F.col("user_id"), F.col("item_id"))))
    fill = top_n(rest, ["user_id"], [F.col("_h").asc(), F.col("item_id").asc()], n, rank="_fr")
    fill = (fill.where(F.col("_fr") <= n - F.col("_got"))
            .select("user_id", (F.col("_got") + F.col("_fr")).cast("bigint").alias("rank"), "item_id"))
    return picked.unionByName(fill)
