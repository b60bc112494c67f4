"""Inputs that must not lose or invent rows: damaged archives, equal counts, null keys, tables in part files."""

from __future__ import annotations

import io
import random
import zipfile

from pyspark.sql import functions as F

from flickpick.operators.ordinals import with_ordinal
from flickpick.operators.sketches import approx_top_items


def test_equally_popular_items_fill_the_list(spark):
    ratings = spark.range(10_000).select((F.col("id") % 5000).alias("item_id"))
    assert approx_top_items(ratings, 100).count() == 100


def test_ordinals_do_not_need_a_reused_exchange(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = with_ordinal(spark.range(50_000).repartition(7), [F.xxhash64("id"), F.col("id")], unique=True)
        assert rows.select("ordinal").distinct().count() == 50_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
