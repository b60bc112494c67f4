"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flickpick.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of edges (a, b) can reach, as (node, root).

    Each round ties every node's larger neighbours to the smallest node around it,
    then its smaller ones, until only stars are left: about log(n) rounds, whatever the
    shape. Only counts reach the driver. Without edges the result is empty.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while before != (now := _signature(links)):
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, each linked to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
