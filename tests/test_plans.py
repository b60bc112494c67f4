"""Physical plans: JVM-side jobs run no Python, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest

from flickpick.operators.interactions import item_counts
from flickpick.plans import baselines
from flickpick.sources.tables import  read_valid_ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [baselines.popularity_recommendations
                                 
                                 ])
def test_relational_jobs_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_popularity_lists_move_rated_pairs_once(spark, sf0001):
    plan = _plan(baselines.popularity_recommendations(spark, sf0001))
    moves = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("user_id" in m for m in moves) and not any("item_id" in m for m in moves)


def test_popularity_scan_is_pruned_and_filtered(spark, sf0001):
    text = _plan(item_counts(read_valid_ratings(spark, sf0001)))  # ranks are taken from a checkpoint of these counts
    assert "ReadSchema: struct<item_id:bigint,rating:int>" in text
    assert "PushedFilters: [IsNotNull(rating)" in text
