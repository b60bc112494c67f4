"""Per-user holdouts under a cap, and split files of many parts."""

from __future__ import annotations

import random

import pytest

from flickpick.operators import splits

COLUMNS = "user_id long, item_id long, rating int, unix_timestamp long"


@pytest.fixture(scope="module")
def ratings(spark):
    # Invented ratings: one busy user, copies of rows and missing times.
    pick = random.Random(5)
    rows = [(pick.choice([1, 1, *range(2, 60)]), pick.randrange(40), pick.randint(1, 5), pick.choice([None, *range(0, 86400 * 300, 86400 * 7)]))
            for _ in range(3000)]
    return spark.createDataFrame(rows + rows[:200], COLUMNS).repartition(5).persist()


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[3] is not None, r[3] or 0, *r[:3]))


@pytest.mark.parametrize("start, stop, cap", [(1, 10, 40), (11, 20, 150), (1, 10, 100_000), (3, 5, 0)])
def test_user_holdout_takes_the_first_candidates_of_file_order(ratings, start, stop, cap):
    seen, wanted = {}, []
    for row in ordered(ratings.collect()):
        seen[row[0]] = seen.get(row[0], 0) + 1
        if start <= seen[row[0]] <= stop:
            wanted.append(row)
    split = splits.user_holdout(ratings, start, stop, cap)
    assert ordered(r[:4] for r in split.where("split = 'test'").collect()) == (wanted[:cap] if cap else wanted)
    assert split.drop("split").exceptAll(ratings).isEmpty() and split.count() == ratings.count()


def test_user_holdout_leaves_most_rows_in_place(ratings):
    rest = splits.user_holdout(ratings, 1, 10, 40).where("split = 'train'")
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan and "Sort" not in plan
