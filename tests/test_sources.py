"""Archive, catalogue-drop and approximate readers checked against plain Python readings."""

from __future__ import annotations

import io
import zipfile

import duckdb

from flickpick.operators.sketches import approx_top_items
from flickpick.sources.tables import read_valid_ratings


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_heavy_hitters_within_bounds(spark, sf001):
    ratings = read_valid_ratings(spark, sf001)
    got = approx_top_items(ratings, 100).toPandas()
    exact = ratings.groupBy("item_id").count().toPandas()
    n = exact["count"].sum()
    truth = dict(zip(exact.item_id, exact["count"]))
    c100 = exact["count"].nlargest(100).iloc[-1]
    assert len(got) == 100
    assert max(abs(truth[i] - c) for i, c in zip(got.item_id, got.n_ratings)) <= 0.001 * n
    assert set(exact[exact["count"] > c100 + 0.002 * n].item_id) <= set(got.item_id)
