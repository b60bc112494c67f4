"""A Merkle manifest of a dataset, with a version of it for every changed row.

Each row is a leaf, each tree (say, a language) has the root of its ordered leaves, and the
ordered tree roots have one root in turn. Eight consecutive nodes have one parent. The tree is
persistent: a changed leaf makes a version that copies only the leaf's ancestors and shares
every other node with the original.

Leaves are hashed in aligned blocks of 512, one group each, and the roots of the blocks are
the leaves of the next, much smaller table. The way down hands every block the siblings above
it, so each version copies its ancestors within its own block and goes on above it there. No
task holds more than a block, however many rows a tree has or however many of them change.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flickpick.llm.tables import stored
from flickpick.operators.ordinals import with_ordinal
from flickpick.session import ship_package

ARITY = 8
BLOCK_LEVELS = 3
BLOCK = ARITY ** BLOCK_LEVELS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in UTF-8 bytes, a colon and its text, or - for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in sized]), 256)


def versions(leaves: DataFrame) -> DataFrame:
    """The place in the manifest of each row of leaves (id, tree, leaf, changed), as

    id, leaf, subroot (the root of its tree), root, proof (SHA-256 of all siblings from the leaf
    to the root), folded_root (the root of the version in which changed replaces leaf; the root
    computed again where changed is null) and copied (the nodes that this version doesn't share
    with the manifest, from the leaf's parent to the root; null where changed is null).

    Trees are in the order of their names as UTF-8 bytes, null first; leaves in that of id, null
    first, then of their digests, so that only equal rows can swap places. Other columns are
    ignored. Without rows the result is empty.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    named = stored(leaves.select("id", tree.alias("tree"), "leaf", "changed"), "leaves")
    placed = with_ordinal(named, [F.col("id").asc_nulls_first(), F.col("leaf"), F.col("changed")], ["tree"], "place", total="total")
    floors = _climb(placed.withColumns({"place": F.col("place") - 1, "digest": F.col("leaf")}))
    trees = with_ordinal(floors[-1].select("tree", "digest"), [F.col("tree")], name="place", unique=True, total="total")
    forest = _climb(trees.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "total", "digest"))
    top = forest[-1].select("digest").first()
    nothing = F.array().cast("array<string>")
    above = forest[-1].select("tree", F.col("place").alias("block"), nothing.alias("before"), nothing.alias("after"))
    for floor in reversed(forest[:-1]):
        above = _descend(floor, above)
    above = (above.drop("tree").join(trees.select("tree", (F.col("place") - 1).alias("block")), "block")
             .withColumn("block", F.lit(0).cast("long")))
    for floor in reversed(floors[1:-1]):
        above = _descend(floor, above)
    kind = leaves.schema["id"].dataType.simpleString()
    return (floors[0].groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(_versions_of_block, f"id {kind}, leaf string, subroot string, proof string, folded_root string, copied array<string>")
            .select("id", "leaf", "subroot", F.lit(top and top[0]).cast("string").alias("root"), "proof", "folded_root", "copied"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """nodes (tree, place, total, digest) and the roots of their blocks, floor by floor, until each tree has one."""
    floors = [nodes.withColumn("block", F.floor(F.col("place") / BLOCK))]
    while len(floors) == 1 or floors[-1].where("total > 1").head(1):
        roots = floors[-1].groupBy("tree", "block").applyInArrow(_root_of_block, "tree string, place long, total long, digest string")
        floors.append(stored(roots, "nodes").withColumn("block", F.floor(F.col("place") / BLOCK)))
    return floors


def _descend(floor: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings above each node of floor, from those above each of its blocks; block is now the node's place."""
    return (floor.select("tree", "block", "place", "total", "digest").groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(_siblings_of_block, "tree string, block long, before array<string>, after array<string>"))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _depth(nodes: int) -> int:
    """Levels above this many nodes until one is left."""
    depth = 0
    while nodes > 1:
        nodes, depth = -(-nodes // ARITY), depth + 1
    return depth


def _levels(nodes: pa.Table) -> list[list[str]]:
    """The digests of a block, ordered by place, and those of each level above them."""
    levels = [nodes.column("digest").to_pylist()]
    for _ in range(min(BLOCK_LEVELS, _depth(nodes.column("total")[0].as_py()))):
        levels.append([_hash("".join(levels[-1][i:i + ARITY])) for i in range(0, len(levels[-1]), ARITY)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands before and after a node and each of its ancestors below the block's root."""
    found = []
    for level in levels[:-1]:
        run = place - place % ARITY
        found.append(("".join(level[run:place]), "".join(level[place + 1:run + ARITY])))
        place //= ARITY
    return found


def _root_of_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    total = nodes.column("total")[0].as_py()
    return pa.table({"tree": nodes.column("tree")[:1], "place": nodes.column("block")[:1],
                     "total": pa.array([-(-total // BLOCK)], pa.int64()), "digest": _levels(nodes)[-1]})


def _pairs(above: pa.Table) -> list[tuple[str, str]]:
    return list(zip(above.column("before")[0].as_py(), above.column("after")[0].as_py()))


def _siblings_of_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    levels, higher = _levels(nodes), _pairs(above)
    paths = [_siblings(levels, place) + higher for place in range(nodes.num_rows)]
    texts = [pa.array([[pair[side] for pair in path] for path in paths], pa.list_(pa.string())) for side in (0, 1)]
    return pa.table([nodes.column("tree"), nodes.column("place"), *texts], names=["tree", "block", "before", "after"])


def _versions_of_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    levels, higher = _levels(nodes), _pairs(above)
    trunk = _copies(levels[-1][0], higher)
    subroot = [levels[-1][0], *trunk][_depth(nodes.column("total")[0].as_py()) - len(levels) + 1]
    root, siblings_above = [levels[-1][0], *trunk][-1], "".join(before + after for before, after in higher)
    proofs, roots, copied = [], [], []
    for place, changed in enumerate(nodes.column("changed").to_pylist()):
        own = _siblings(levels, place)
        proofs.append(_hash("".join(before + after for before, after in own) + siblings_above))
        copied.append(None if changed is None else _copies(changed, own + higher))
        roots.append(root if changed is None else [changed, *copied[-1]][-1])
    return pa.table([nodes.column("id"), nodes.column("leaf"), pa.array([subroot] * len(proofs), pa.string()), pa.array(proofs, pa.string()),
                     pa.array(roots, pa.string()), pa.array(copied, pa.list_(pa.string()))],
                    names=["id", "leaf", "subroot", "proof", "folded_root", "copied"])


def _copies(digest: str, path: list[tuple[str, str]]) -> list[str]:
    """The ancestors of a node with this digest, given the siblings on its path."""
    copies = []
    for before, after in path:
        digest = _hash(before + digest + after)
        copies.append(digest)
    return copies
