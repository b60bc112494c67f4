"""Removal of repeated passages against a version that compares all windows."""

from __future__ import annotations

import re
from collections import Counter

from flickpick.llm.repeated_passages import without_repeats

from .conftest import prose


def plain(rows: list[tuple], size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("inf") if k is None else k for k, _ in rows]
    least: dict = {}
    for k, w in zip(order, words):
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            least[key] = min(least.get(key, k), k)
    out = []
    for (k, _), rank, w in zip(rows, order, words):
        gone = {j for i in range(len(w) - size + 1) if least[tuple(w[i:i + size])] < rank for j in range(i, i + size)}
        out.append((k, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_matches_all_windows(spark, odd_texts):
    shared, other = prose(7, 60), prose(8, 13)
    rows = [(9, f"{prose(10, 30)} {shared} {prose(11, 9)}"), (4, f"{shared}  {other}"), (6, f"{other}\n{shared[:200]}"),
            (7, f"{prose(12, 5)}\t{other} {other} end"), (7, f"{prose(13, 5)} {other}"), (None, shared), (None, other),
            (4, f"{shared}  {other}"), (12, "be " * 40), (2, "be " * 13), (-3, shared.upper())]
    rows += [(20 + i, t) for i, t in enumerate(odd_texts)]
    rows += [(100 + i, f"{shared} tail{i}") for i in range(30)]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, mark int").repartition(5)
    for size in (13, 5):
        got = Counter(map(tuple, without_repeats(table, window_words=size).collect()))
        assert got == Counter(plain(rows, size))


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
