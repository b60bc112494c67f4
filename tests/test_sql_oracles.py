"""Each job with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from flickpick.plans import content
from oracle import assert_frames_match, run_sql


def test_item_similarity_matches_sql(spark, sf0001):
    actual = content.item_similarity(spark, sf0001).toPandas()
    expected = run_sql(sf0001, content.ITEM_SIMILARITY_SQL)
    assert_frames_match(actual, expected, tol=1e-9)
