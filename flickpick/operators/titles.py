"""The closest catalogue title to a mistyped one, by edit distance and without an upper limit.

Titles that differ in case and spacing only are joined. For the others, characters and pairs of
characters, counted in a fixed number of bins, bound the edit distance to any title from below. Titles are compared in the order of that bound until it
passes the best distance found, so few of them are compared in full and none is missed. Blocks of
titles meet blocks of requests, and each task holds one block of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickpick.session import ship_package

BLOCK_TITLES = 8192
BLOCK_ASKED = 512
SINGLES, PAIRS = 64, 128
LEVELS = 3
FIRST_BATCH = 16


def comparable(title: str | Column) -> Column:
    """Lower case, each run of white space one space, none at the ends."""
    text = F.regexp_replace(F.lower(title), r"(?U)\s+", " ")
    return F.regexp_replace(text, "^ | \\z", "")


def closest_titles(asked: DataFrame, movies: DataFrame) -> DataFrame:
    """The movie (item_id, title) with the closest title to each distinct title of ``asked``, as
    (title, item_id, suggestion, distance), ties by item_id. Null titles have no rows."""
    spark = asked.sparkSession
    ship_package(spark)
    wanted = asked.select("title").where(F.col("title").isNotNull()).distinct().withColumn("text", comparable("title"))
    known = (movies.where(F.col("title").isNotNull()).groupBy(comparable("title").alias("text"))
             .agg(F.min(F.struct("item_id", "title")).alias("movie"))).persist()
    same = wanted.join(known, "text").select("title", "movie.item_id", F.col("movie.title").alias("suggestion"), F.lit(0).alias("distance"))
    texts = wanted.select("text").distinct().join(known, "text", "left_anti").persist()
    title_blocks, asked_blocks = (max(1, -(-df.count() // size)) for df, size in ((known, BLOCK_TITLES), (texts, BLOCK_ASKED)))
    left = known.select("text", "movie.*", F.pmod(F.xxhash64("text"), F.lit(title_blocks)).alias("title_block"),
                        _each(asked_blocks).alias("asked_block"))
    right = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(asked_blocks)).alias("asked_block"),
                         _each(title_blocks).alias("title_block"))
    key = ["title_block", "asked_block"]
    # The blocks are small and slow to compare: without a number of their own, Spark would put many in one task.
    left, right = (side.repartition(title_blocks * asked_blocks, *key) for side in (left, right))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_closest, "text string, distance int, item_id long, suggestion string")
    best = found.groupBy("text").agg(F.min(F.struct("distance", "item_id", "suggestion")).alias("best"))
    return same.unionByName(wanted.join(best, "text").select("title", "best.item_id", "best.suggestion", "best.distance"))


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points, one row per text and -1 behind its end, and lengths."""
    lengths = np.array([len(t) for t in texts])
    codes = np.full((len(texts), max(1, lengths.max(initial=0))), -1, np.int32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    return codes, lengths


def _levels(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row has a bin's characters, or pairs, at least once, twice and so on up to LEVELS;
    and how many of its characters and pairs are beyond that."""
    counts = np.zeros((len(codes), SINGLES + PAIRS), np.int32)
    row, at = np.nonzero(codes >= 0)
    np.add.at(counts, (row, codes[row, at] % SINGLES), 1)
    row, at = np.nonzero(codes[:, 1:] >= 0)
    np.add.at(counts, (row, SINGLES + (codes[row, at] * 31 + codes[row, at + 1]) % PAIRS), 1)
    beyond = np.maximum(counts - LEVELS, 0)
    found = (counts[:, :, None] > np.arange(LEVELS)).astype(np.float32)
    return found, np.stack((beyond[:, :SINGLES].sum(axis=1), beyond[:, SINGLES:].sum(axis=1)))


def least_distances(asked: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Lower bounds of the edit distances between all rows of asked and codes.

    An edit takes away, and adds, at most one character and two pairs. What two texts have in common
    is at most what their levels share and what asked has beyond them.
    """
    own, beyond = _levels(asked)
    other, _ = _levels(codes)
    size, others = (asked >= 0).sum(axis=1)[:, None], (codes >= 0).sum(axis=1)[None, :]
    common = [own[:, part].reshape(len(own), -1) @ other[:, part].reshape(len(other), -1).T + more[:, None]
              for part, more in zip((slice(0, SINGLES), slice(SINGLES, None)), beyond)]
    longer = np.maximum(size, others)
    return np.maximum(longer - common[0], np.ceil((longer - 1 - common[1]) / 2)).astype(np.int16)


def edit_distances(text: np.ndarray, columns: np.ndarray, lengths: np.ndarray, some: np.ndarray,
                   n_letters: int) -> np.ndarray:
    """Insertions, deletions and replacements between text and ``some`` of the titles.

    Row k of ``columns`` holds the k-th character of each title. Characters are numbers below
    ``n_letters``, and -1 stands behind a title's end.
    Bit k of ``up`` and ``down`` says whether the distance rises or falls from the first k to the
    first k + 1 characters of text (Myers, 1999), for all titles at once, the longest ones first, so
    that each leaves at its end. Texts of more than 64 characters need Python's own integers.
    """
    if not len(text):
        return lengths[some]
    kind = np.uint64 if len(text) <= 64 else object
    number = (lambda n: np.uint64(n)) if kind is np.uint64 else int
    full, last, one = number((1 << len(text)) - 1), number(len(text) - 1), number(1)
    places = np.full(n_letters, number(0), dtype=kind)
    for k, letter in enumerate(text.tolist()):
        places[letter] |= number(1 << k)
    order = np.argsort(-lengths[some], kind="stable")
    titles = some[order]
    going = np.searchsorted(-lengths[titles], -np.arange(lengths[some].max(initial=0)))
    up, down = np.full(len(titles), full, dtype=kind), np.full(len(titles), number(0), dtype=kind)
    distance = np.full(len(titles), len(text))
    for column, n in zip(columns, going.tolist()):
        same, up, down = places[column[titles[:n]]], up[:n], down[:n]
        level = ((((same & up) + up) & full) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        distance[:n] += ((rise >> last) & one).astype(np.int64) - ((fall >> last) & one).astype(np.int64)
        rise, fall, both = ((rise << one) | one) & full, (fall << one) & full, same | down
        up, down = fall | (full & ~(both | rise)), rise & both
    out = np.empty_like(distance)
    out[order] = distance
    return out


def _closest(titles: pa.Table, asked: pa.Table) -> pa.Table:
    """For each asked text the smallest (distance, item_id) of the block's titles."""
    names = ["text", "distance", "item_id", "suggestion"]
    found = []
    if titles.num_rows and asked.num_rows:
        codes, lengths = _codes(titles.column("text").to_pylist())
        wanted, sizes = _codes(asked.column("text").to_pylist())
        letters = np.unique(np.concatenate([codes[codes >= 0], wanted[wanted >= 0]]))
        columns = np.where(codes >= 0, np.searchsorted(letters, codes), -1).T.astype(np.int32, order="C")
        ids, names_of = titles.column("item_id").to_numpy(), titles.column("title")
        for text, own, size, bounds in zip(asked.column("text").to_pylist(), wanted, sizes, least_distances(wanted, codes)):
            order = np.argsort(bounds, kind="stable")
            best, done, batch = (np.inf, 0, 0), 0, FIRST_BATCH
            while done < len(order) and bounds[order[done]] <= best[0]:
                some = order[done:done + batch]
                # At the same distance only a smaller id is better.
                some = some[(bounds[some] < best[0]) | ((bounds[some] == best[0]) & (ids[some] < best[1]))]
                done, batch = done + batch, 8 * batch
                if not len(some):
                    continue
                distances = edit_distances(np.searchsorted(letters, own[:size]), columns, lengths, some, len(letters))
                first = np.lexsort((ids[some], distances))[0]
                best = min(best, (int(distances[first]), int(ids[some[first]]), int(some[first])))
            found.append((text, best[0], best[1], names_of[best[2]].as_py()))
    columns = zip(*found) if found else ((),) * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.string()))], names=names)
