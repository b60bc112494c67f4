"""Jobs that feed the report and serving leave their tables behind, with the rows that they return."""

from __future__ import annotations

import numpy as np
import pytest

from flickpick.plans import collaborative, content


@pytest.mark.parametrize("job, name", [(content.tfidf_weights, "tfidf_weights"),
                                       (content.catalog_similar_items, "similar_items")])
def test_result_is_published(spark, sf0001, scratch_dir, job, name):
    returned = job(spark, sf0001, scratch_dir)
    published = spark.read.parquet(f"{scratch_dir}/{name}")
    assert published.count() > 0
    assert returned.exceptAll(published).isEmpty() and published.exceptAll(returned).isEmpty()


def test_published_factors_reproduce_the_singular_values(spark, sf0001, scratch_dir):
    values = collaborative.truncated_svd(spark, sf0001, scratch_dir).orderBy("dim").toPandas().singular_value.to_numpy()
    items, users = (spark.read.parquet(f"{scratch_dir}/{t}").toPandas().drop(columns=key)
                    for t, key in (("item_factors", "item_id"), ("user_factors", "user_id")))
    items, users = (np.stack(f.iloc[:, 0]) if f.shape[1] == 1 else f.to_numpy() for f in (items, users))
    np.testing.assert_allclose(items.T @ items, np.eye(10), atol=1e-8)
    np.testing.assert_allclose(np.linalg.norm(users, axis=0), values, rtol=1e-6)
