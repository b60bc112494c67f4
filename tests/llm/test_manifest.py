"""The manifest against one built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flickpick.llm.manifest import leaf_digest, versions

SCHEMA = "id long, tree string, leaf string, changed string, digest string, place int"  # the last two clash with inner names


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_path(nodes: list[str], place: int) -> tuple[str, list[tuple[str, str]]]:
    """The root of nodes, and what stands before and after each node on the way to it."""
    path = []
    while len(nodes) > 1:
        run = place // 8 * 8
        path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 8])))
        nodes, place = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], place // 8
    return nodes[0], path


def plain_versions(rows: list[tuple]) -> dict:
    trees = defaultdict(list)
    for i, tree, leaf, changed in rows:
        trees[tree].append((i is not None, i or 0, leaf, changed))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    leaves = {t: [r[2] for r in sorted(trees[t])] for t in names}
    subroots = [plain_path(leaves[t], 0)[0] for t in names]
    found = {}
    for t in names:
        for place, (known, i, leaf, changed) in enumerate(sorted(trees[t])):
            subroot, low = plain_path(leaves[t], place)
            root, high = plain_path(subroots, names.index(t))
            folded = changed or leaf
            for before, after in low + high:
                folded = h(before, folded, after)
            found[t, i if known else None, leaf] = (subroot, root, h(*[x for pair in low + high for x in pair]), folded)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"de": 700, "en": 9, None: 64, "": 1, "é": 513, "Z": 8},
                                   {f"t{k}": 1 + k % 3 for k in range(600)}])
def test_versions_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009 - 5, tree, h(str(i)), h(str(i), "x") if i % 3 else None) for tree, n in sizes.items() for i in range(n)]
    rows += [(None, next(iter(sizes)), h("odd"), None)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = versions(table).collect()
    assert len(got) == len(rows)
    assert {(r.subroot, r.root, r.proof, r.folded_root) for r in got} == set(plain_versions(rows).values())
    assert all((r.copied is None) == (r.folded_root == r.root) and (r.copied or [r.root])[-1] == r.folded_root for r in got)


def test_repeated_rows_and_no_rows(spark):
    rows = [(3, "a", h("s"), None)] * 20 + [(None, None, h("t"), h("t"))] * 9
    got = versions(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()
    assert len(got) == 29 and {r.folded_root for r in got} == {r.root for r in got} and len({r.root for r in got}) == 1
    assert versions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_leaf_digest_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a int, b string, c string").select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == h("1:7", "-", "3:é:")
