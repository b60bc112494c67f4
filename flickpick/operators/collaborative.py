"""Collaborative filtering by truncated SVD of the zero-filled rating matrix (PureSVD).

Scores are ``A V V^T``: A is the user x item matrix of cell means with zeros for
missing cells, V its top-k right singular vectors. There is no centring, bias,
regularisation or clipping, and only items of A are candidates.

Fitting is a randomised block Krylov iteration (Musco and Musco, 2015). The long
matrix is hash-partitioned by user once and kept; each pass is one Spark job in
which every partition computes its share of ``A^T (A Q)`` with NumPy over its
users. Large shares are summed per block of items on the executors, so only one
``items x l`` block reaches the driver. There it extends the basis of all blocks
so far, in which the singular vectors are sought. Ratings never leave the executors.

Serving multiplies each block of users' factors by the item factors inside the
task, removes rated items and keeps the top n before anything is emitted, so
the full users x items score matrix never exists anywhere. A score is at most the
product of both factors' lengths, so items with short factors are only scored for
users whose list they could still enter.

The item dimension is broadcast (Q and V): its size is checked against
``BROADCAST_LIMIT_BYTES`` before every broadcast.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickpick.functions.columns import SCORE_DECIMALS
from flickpick.session import ship_package

# Largest item block (bytes) broadcast to executors.
BROADCAST_LIMIT_BYTES = 1024 * 1024 * 1024
# Each pass emits one items x l share per task, so a task should hold
# many more cells than there are items for its compute to outweigh its share:
# at least this many cells, and at least CELLS_PER_ITEM per item.
MIN_CELLS_PER_TASK = 20_000
CELLS_PER_ITEM = 2
# Cells that are packed, passed over and scored at once, whatever the size of a partition.
PACKED_CELLS = 1_000_000
# A fit whose factors still move by more than this in its last pass is reported.
SETTLED = 1e-3
# The basis holds all of the matrix once what a pass adds to it is smaller than this, relative to the largest part.
EXHAUSTED = 1e-11
# Cap on the dense scores a task holds at once (doubles): small enough to stay in cache.
SCORE_BLOCK_DOUBLES = 1024 * 1024
# Users whose lists are made together.
LIST_USERS = 4096
# Items with the longest factors that are scored first; each further step takes GROWTH times as many.
FIRST_ITEMS, GROWTH = 512, 4
# Scores that share one maximum in the search for the best ones.
TOP_GROUP = 32
# Rows x columns of the rows that are gathered at once: small enough to stay in cache.
PASS_CHUNK_DOUBLES = 1024 * 1024
# Segments shorter than this on average are summed many at a time.
SHORT_SEGMENT = 40
# Cap on the bytes one reduce group receives when shares are summed; shares
# totalling less than DIRECT_COLLECT_BYTES go straight to the driver.
REDUCE_GROUP_BYTES = 64 * 1024 * 1024
DIRECT_COLLECT_BYTES = 256 * 1024 * 1024
# The basis of a fit is cut back to its best directions beyond this size, or three blocks if those are larger.
BASIS_BYTES = 256 * 1024 * 1024


def default_block_size(rank: int) -> int:
    """Columns of one block: a few more than the rank, so that equal singular values are all found."""
    return rank + 10


def default_iterations(rank: int) -> int:
    return 20 if rank <= 50 else 30


def _check_broadcast(n_rows: int, n_cols: int, what: str) -> None:
    size = n_rows * max(1, n_cols) * 8
    if size > BROADCAST_LIMIT_BYTES:
        raise ValueError(
            f"{what} of {n_rows} x {n_cols} doubles ({size} bytes) exceeds the broadcast limit "
            f"of {BROADCAST_LIMIT_BYTES} bytes")


@dataclass
class UserRows:
    """The matrix rows of some users, as arrays.

    ``bounds`` holds each user's first cell, plus the end; ``codes`` each cell's place in ``items``,
    which are sorted; ``by_item`` the order of the cells by item.
    """

    users: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    by_item: np.ndarray


USER_ROWS = {"users": np.int64, "bounds": np.int64, "items": np.int64, "codes": np.int32, "values": np.float64,
             "by_item": np.int32}


def prepare_cells(cells: DataFrame) -> DataFrame:
    """Matrix cells (user_id, item_id, rating) packed into :class:`UserRows`, one per table row, and kept.

    A user's cells stay together, which is what the pass and scoring kernels need. Cells
    are one row per (user, item), so they are bounded by the item count however many raw ratings
    the user posted. Each row of the result holds about PACKED_CELLS cells at most.
    """
    ship_package(cells.sparkSession)
    ordered = (cells.select(F.col("user_id").cast("long"), F.col("item_id").cast("long"), F.col("rating").cast("double"))
               .repartition("user_id").sortWithinPartitions("user_id"))
    schema = "n_users long, n_cells long, " + ", ".join(f"{name} binary" for name in USER_ROWS)
    return ordered.mapInArrow(_pack, schema).persist(StorageLevel.MEMORY_AND_DISK)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        size += batch.num_rows
        if size >= PACKED_CELLS:
            u, it, r = (np.concatenate(c) for c in zip(*held))
            # The last user may go on in the next batch.
            whole = int(_segments(u)[-2])
            if whole:
                yield _packed(u[:whole], it[:whole], r[:whole])
            held, size = [[u[whole:], it[whole:], r[whole:]]], len(u) - whole
    if size:
        yield _packed(*(np.concatenate(c) for c in zip(*held)))


def _packed(u: np.ndarray, it: np.ndarray, r: np.ndarray) -> pa.RecordBatch:
    bounds = _segments(u)
    items, codes = np.unique(it, return_inverse=True)
    arrays = u[bounds[:-1]], bounds, items, codes, r, np.argsort(codes, kind="stable")
    data = [pa.array([a.astype(kind).tobytes()], pa.binary()) for a, kind in zip(arrays, USER_ROWS.values())]
    return pa.RecordBatch.from_arrays([pa.array([len(bounds) - 1]), pa.array([len(u)]), *data],
                                      names=["n_users", "n_cells", *USER_ROWS])


def _user_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[UserRows]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield UserRows(*(np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in USER_ROWS.items()))


def _segments(sorted_keys: np.ndarray) -> np.ndarray:
    """Start offsets of each run of equal keys, plus the end."""
    if len(sorted_keys) == 0:
        return np.array([0], dtype=np.int64)
    starts = np.flatnonzero(np.diff(sorted_keys)) + 1
    return np.concatenate([[0], starts, [len(sorted_keys)]]).astype(np.int64)


def _weighted_sums(rows: np.ndarray, index: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each segment of ``index``, the sum of those rows times their weights.

    Long segments take one small product each; short ones are summed many at a time.
    """
    n = len(bounds) - 1
    out = np.zeros((n, rows.shape[1]))
    most = max(1, PASS_CHUNK_DOUBLES // max(1, rows.shape[1]))
    if len(index) < SHORT_SEGMENT * n:
        most = max(1, most // 8)
        k = 0
        while k < n:
            last = max(k + 1, int(np.searchsorted(bounds, bounds[k] + most, side="right")) - 1)
            some = slice(bounds[k], bounds[last])
            out[k:last] = np.add.reduceat(np.take(rows, index[some], axis=0) * weights[some, None], bounds[k:last] - bounds[k], axis=0)
            k = last
        return out
    for k, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for s in range(start, end, most):
            e = min(end, s + most)
            out[k] += weights[s:e] @ np.take(rows, index[s:e], axis=0)
    return out


def _pass_kernel(bc, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, q = bc.value
        z = None
        for rows in _user_rows(batches):
            places = np.searchsorted(item_ids, rows.items)
            # Y = A_p Q, one row per user.
            y = _weighted_sums(q, places[rows.codes], rows.values, rows.bounds)
            # Z_p = A_p^T Y: the same cells taken in item order.
            owner = np.repeat(np.arange(len(rows.users)), np.diff(rows.bounds))
            sums = _weighted_sums(y, owner[rows.by_item], rows.values[rows.by_item], _segments(rows.codes[rows.by_item]))
            z = np.zeros(q.shape) if z is None else z
            z[places] += sums
        if z is not None:
            for b0 in range(0, len(q), block):
                yield pa.RecordBatch.from_arrays([pa.array([b0 // block], pa.int64()), pa.array([z[b0:b0 + block].tobytes()], pa.binary())],
                                                 names=["block", "data"])
    return run


def orthonormalise(z: np.ndarray) -> np.ndarray:
    """An orthonormal basis of z's columns from two Gram passes (GEMM-bound).

    Each pass eigendecomposes the small Gram matrix ``z^T z = W L W^T`` and maps
    ``z -> z W L^(-1/2)``; the second pass removes the rounding left by the
    first. Directions with a negligible eigenvalue are dropped, so a block wider
    than the rank of z shrinks instead of failing.
    """
    q = z
    for _ in range(2):
        lam, w = np.linalg.eigh(q.T @ q)
        keep = lam > lam.max() * 1e-13
        q = q @ (w[:, keep] / np.sqrt(lam[keep]))
    return q


def _sum_shares(pdf: pd.DataFrame) -> pd.DataFrame:
    total = None
    for raw in pdf["data"]:
        arr = np.frombuffer(raw, dtype=np.float64)
        total = arr.copy() if total is None else total + arr
    return pd.DataFrame({"block": [pdf["block"].iloc[0]], "data": [total.tobytes()]})


@dataclass
class SvdModel:
    """A fitted truncated SVD: item ids (sorted), V (items x k), singular values, and A from :func:`prepare_cells`."""

    item_ids: np.ndarray
    components: np.ndarray
    singular_values: np.ndarray
    cells: DataFrame

    @property
    def rank(self) -> int:
        return int(self.components.shape[1])

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    def truncated(self, rank: int) -> SvdModel:
        """The model restricted to its first ``rank`` components."""
        return SvdModel(self.item_ids, self.components[:, :rank], self.singular_values[:rank], self.cells)

    def over(self, cells: DataFrame) -> SvdModel:
        """These factors with other users' ratings; items that the model doesn't know are left out."""
        known = self.item_factors().select("item_id")
        return SvdModel(self.item_ids, self.components, self.singular_values,
                        prepare_cells(cells.join(known, "item_id", "left_semi")))

    def save(self, folder: str) -> None:
        """Write the tables item_factors and singular_values under ``folder``."""
        self.item_factors().write.parquet(f"{folder}/item_factors")
        self.singular_values_df().write.parquet(f"{folder}/singular_values")

    def singular_values_df(self) -> DataFrame:
        rows = [(i + 1, float(s)) for i, s in enumerate(self.singular_values)]
        return self.spark.createDataFrame(rows, "dim int, singular_value double")

    def item_factors(self) -> DataFrame:
        """(item_id, factors): the rows of V, one per item of the fitted matrix."""
        table = pa.table({"item_id": pa.array(self.item_ids, pa.int64()),
                          "factors": pa.FixedSizeListArray.from_arrays(
                              pa.array(self.components.reshape(-1)), self.rank).cast(
                              pa.list_(pa.float64()))})
        return self.spark.createDataFrame(table)

    def _broadcast(self, rank: int | None = None):
        v = self.components if rank is None else self.components[:, :rank]
        _check_broadcast(len(self.item_ids), v.shape[1], "item factor block")
        ship_package(self.spark)
        return self.spark.sparkContext.broadcast((self.item_ids, np.ascontiguousarray(v)))

    def user_factors(self) -> DataFrame:
        """(user_id, factors): each user's row of A times V."""
        bc = self._broadcast()
        k = self.rank

        def run(batches):
            item_ids, v = bc.value
            for rows in _user_rows(batches):
                f = _weighted_sums(v, np.searchsorted(item_ids, rows.items)[rows.codes], rows.values, rows.bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.users),
                     pa.FixedSizeListArray.from_arrays(pa.array(f.reshape(-1)), k).cast(pa.list_(pa.float64()))],
                    names=["user_id", "factors"])

        return self.cells.mapInArrow(run, "user_id long, factors array<double>")

    def predicted_scores(self) -> DataFrame:
        """(user_id, item_id, score) of A V V^T for every cell of A."""
        bc = self._broadcast()

        def run(batches):
            item_ids, v = bc.value
            for rows in _user_rows(batches):
                places = np.searchsorted(item_ids, rows.items)[rows.codes]
                f = _weighted_sums(v, places, rows.values, rows.bounds)
                owner = np.repeat(np.arange(len(rows.users)), np.diff(rows.bounds))
                step = max(1, PASS_CHUNK_DOUBLES // v.shape[1])
                for s in range(0, len(owner), step):
                    some = slice(s, s + step)
                    score = np.einsum("ij,ij->i", f[owner[some]], v[places[some]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows.users[owner[some]]), pa.array(item_ids[places[some]]), pa.array(score)],
                        names=["user_id", "item_id", "score"])

        return self.cells.mapInArrow(run, "user_id long, item_id long, score double")

    def recommend(self, n: int = 10, ranks: Sequence[int] | None = None,
                  users: DataFrame | None = None, explain: bool = False) -> DataFrame:
        """Top ``n`` unrated items per user of A by score, ties by item_id.

        Returns (user_id, rank, item_id, score). With ``ranks`` (prefix sizes of
        the components, ascending) every user gets one list per prefix and a
        ``model_rank`` column.
        ``users`` restricts the lists to those users.
        A score is a sum over the user's rated items, of each rating times the dot product
        of both items' factors. ``explain`` adds the item with the largest part as
        ``because_item_id``, ties by item_id, and that part as ``contribution``.
        """
        prefixes = sorted(set(int(r) for r in ranks)) if ranks else [self.rank]
        if prefixes[-1] > self.rank:
            raise ValueError(f"rank {prefixes[-1]} exceeds the fitted rank {self.rank}")
        bc = self._broadcast(prefixes[-1])
        with_rank = ranks is not None
        if explain and with_rank:
            raise ValueError("explain works on the lists of one rank")

        def run(batches):
            item_ids, v = bc.value
            steps = [_scoring_steps(np.ascontiguousarray(v[:, :p])) for p in prefixes]
            for rows, first in ((rows, first) for rows in _user_rows(batches) for first in range(0, len(rows.users), LIST_USERS)):
                users = rows.users[first:first + LIST_USERS]
                s, e = rows.bounds[first], rows.bounds[first + len(users)]
                local = rows.bounds[first:first + len(users) + 1] - s
                rated, ratings = np.searchsorted(item_ids, rows.items)[rows.codes[s:e]], rows.values[s:e]
                f = _weighted_sums(v, rated, ratings, local)
                found = []
                for p, own in zip(prefixes, steps):
                    row, item, rank, score = best_unrated(f[:, :p], own, local, rated, n)
                    found.append((np.full(len(row), p, np.int32), users[row], rank, item_ids[item], score))
                arrays = [pa.array(np.concatenate(c)) for c in zip(*found)]
                names = ["model_rank", "user_id", "rank", "item_id", "score"]
                if not with_rank:
                    arrays, names = arrays[1:], names[1:]
                if explain:
                    listed = np.split(item, np.searchsorted(row, np.arange(1, len(users))))
                    because, parts = _largest_parts(v, rated, ratings, local, listed)
                    arrays += [pa.array(item_ids[because]), pa.array(parts)]
                    names += ["because_item_id", "contribution"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        schema = "user_id long, rank long, item_id long, score double"
        if with_rank:
            schema = "model_rank int, " + schema
        if explain:
            schema += ", because_item_id long, contribution double"
        lists = self.cells.mapInArrow(run, schema)
        return lists if users is None else lists.join(users.select("user_id").distinct(), "user_id", "left_semi")


def _scoring_steps(v: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Growing sets of the items with the longest factors, the last one complete.

    Each is (items in order, their factors, each item's place among them or -1, the longest
    factors' length among all other items).
    """
    length = np.linalg.norm(v, axis=1)
    order = np.argsort(-length, kind="stable")
    steps, size = [], FIRST_ITEMS
    while True:
        items = np.sort(order[:size])
        place = np.full(len(v), -1)
        place[items] = np.arange(len(items))
        complete = size >= len(v)
        steps.append((items, v if complete else v[items], place, 0.0 if complete else length[order[size]]))
        if complete:
            return steps
        size *= GROWTH


def best_unrated(f: np.ndarray, steps: list, bounds: np.ndarray, rated: np.ndarray,
                 n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, rank, score) of the ``n`` best items of each row of ``f`` outside its own segment of ``rated``.

    A row is done once no item outside the step's set can reach its n-th best score.
    """
    length = np.linalg.norm(f, axis=1)
    waiting, found = np.arange(len(f)), []
    for items, v, place, others in steps:
        left = []
        for start in range(0, len(waiting), max(1, SCORE_BLOCK_DOUBLES // len(items))):
            rows = waiting[start:start + max(1, SCORE_BLOCK_DOUBLES // len(items))]
            scores = f[rows] @ v.T
            sizes = bounds[rows + 1] - bounds[rows]
            cells = np.arange(sizes.sum()) + np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes)
            column, owner = place[rated[cells]], np.repeat(np.arange(len(rows)), sizes)
            scores[owner[column >= 0], column[column >= 0]] = -np.inf
            row, column, rank = top_scores(scores, n)
            score = scores[row, column]
            done = np.full(len(rows), len(items) == len(place))
            last = rank == n
            # Twice the rounding of the tie rule, and a margin for the rounding of the product.
            done[row[last]] |= length[rows[row[last]]] * others * (1 + 1e-9) < score[last] - 2 * 10.0 ** -SCORE_DECIMALS
            keep = done[row]
            found.append((rows[row[keep]], items[column[keep]], rank[keep], score[keep]))
            left.append(rows[~done])
        waiting = np.concatenate(left) if left else waiting
    row, item, rank, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((rank, row))
    return row[order], item[order], rank[order], score[order]


def _largest_parts(v: np.ndarray, rated: np.ndarray, ratings: np.ndarray, bounds: np.ndarray,
                   listed: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each listed item of each user, the rated item with the largest part in its score, and that part."""
    because, parts = [np.zeros(0, np.int64)], [np.zeros(0)]
    for user, items in enumerate(listed):
        own = slice(bounds[user], bounds[user + 1])
        order = np.argsort(rated[own])
        share = (v[rated[own]] * ratings[own, None])[order] @ v[items].T
        best = np.round(share, SCORE_DECIMALS).argmax(axis=0)
        because.append(rated[own][order][best])
        parts.append(share[best, np.arange(len(items))])
    return np.concatenate(because), np.concatenate(parts)


def top_scores(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, rank) of each row's ``n`` best finite scores, best first.

    Ordering uses scores rounded to 9 decimals, so float noise around equal scores
    (exact zeros included) falls to the smaller column. Columns are dealt to groups:
    the n-th best of the groups' maxima bounds the n-th best score from below, so only
    groups that reach it are looked into.
    """
    width = scores.shape[1]
    groups = max(width // TOP_GROUP, min(width, 4 * n))
    starts = np.arange(0, width, max(1, groups))
    most = scores[:, :groups].copy()
    for s in starts[1:]:
        part = scores[:, s:s + groups]
        np.maximum(most[:, :part.shape[1]], part, out=most[:, :part.shape[1]])
    least = np.partition(most, groups - n, axis=1)[:, groups - n] if groups > n else np.full(len(scores), -np.inf)
    least = least - 10.0 ** -SCORE_DECIMALS
    row, group = np.nonzero((most >= least[:, None]) & (most > -np.inf))
    column = (group[:, None] + starts).ravel()
    row = np.repeat(row, len(starts))
    row, column = row[column < width], column[column < width]
    value = scores[row, column]
    keep = (value >= least[row]) & (value > -np.inf)
    row, column, value = row[keep], column[keep], value[keep]
    order = np.lexsort((column, -np.round(value, SCORE_DECIMALS), row))
    row, column = row[order], column[order]
    rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
    return row[rank <= n], column[rank <= n], rank[rank <= n]


def load_svd(spark: SparkSession, folder: str, cells: DataFrame) -> SvdModel:
    """The model saved under ``folder``, over the ratings in ``cells``."""
    factors = spark.read.parquet(f"{folder}/item_factors").orderBy("item_id").toArrow()
    values = spark.read.parquet(f"{folder}/singular_values").orderBy("dim").toPandas()["singular_value"].to_numpy()
    components = factors.column("factors").combine_chunks().flatten().to_numpy().reshape(-1, len(values))
    return SvdModel(factors.column("item_id").to_numpy(), components, values, cells).over(cells)


def _image(cells: DataFrame, item_ids: np.ndarray, n_tasks: int, q: np.ndarray) -> np.ndarray:
    """``A^T A Q`` for the matrix A of prepared ``cells``, in one Spark job."""
    spark = cells.sparkSession
    n_items, width = q.shape
    # Small shares go straight to the driver; large ones are summed per item
    # block on the executors first, so the driver receives one block of Q.
    reduce_on_executors = n_tasks * n_items * width * 8 > DIRECT_COLLECT_BYTES
    block = max(1, REDUCE_GROUP_BYTES // max(1, n_tasks * width * 8)) if reduce_on_executors else n_items
    bc = spark.sparkContext.broadcast((item_ids, q))
    shares = cells.coalesce(n_tasks).mapInArrow(_pass_kernel(bc, block), "block long, data binary")
    if reduce_on_executors:
        shares = shares.groupBy("block").applyInPandas(_sum_shares, "block long, data binary")
    table = shares.toArrow()
    bc.destroy()
    z = np.zeros((n_items, width))
    for blk, raw in zip(table.column("block").to_pylist(), table.column("data")):
        rows = np.frombuffer(raw.as_buffer(), dtype=np.float64).reshape(-1, width)
        z[blk * block: blk * block + len(rows)] += rows
    return z


def _sized_tasks(spark: SparkSession, n_cells: int, n_items: int) -> int:
    """Tasks of a pass over that many cells: one for each core, or few enough to outweigh their shares."""
    return max(1, min(spark.sparkContext.defaultParallelism, -(-n_cells // max(MIN_CELLS_PER_TASK, CELLS_PER_ITEM * n_items))))


def _items_of(cells: DataFrame) -> np.ndarray:
    """The sorted ids of all items with a cell."""
    def items(batches):
        for rows in _user_rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array(rows.items)], names=["item_id"])

    return np.sort(cells.mapInArrow(items, "item_id long").distinct().toArrow().column("item_id").to_numpy())


def fit_svd(cells: DataFrame, rank: int, seed: int = 42, block_size: int | None = None,
            iterations: int | None = None, tol: float = 1e-8,
            start: tuple[np.ndarray, np.ndarray] | None = None) -> SvdModel:
    """Top-``rank`` right singular vectors of the zero-filled matrix of ``cells``.

    ``cells`` holds one row per (user_id, item_id) with the cell value in
    ``rating``.
    Iteration stops early once the subspace of the best ``rank`` directions moves by less
    than ``tol`` between passes, and after ``iterations`` passes at most. It begins at
    random, or with ``start``: sorted item ids and directions close to the answer, one
    row per item. Items that ``start`` lacks begin at zero.
    """
    spark = cells.sparkSession
    cells = prepare_cells(cells)
    n_users, n_cells = (int(n or 0) for n in cells.agg(F.sum("n_users"), F.sum("n_cells")).first())
    item_ids = _items_of(cells)
    n_items = len(item_ids)
    rank = int(min(rank, n_items, n_users))
    rng = np.random.default_rng(seed)
    if start is None:
        width = max(int(min(block_size or default_block_size(rank), n_items, n_users)), rank)
        first = rng.standard_normal((n_items, width))
    else:
        # Random columns next to the given ones, for directions that those lack.
        first = np.hstack([_on_items(item_ids, *start), rng.standard_normal((n_items, rank)) / np.sqrt(n_items)])
        width = first.shape[1]
    passes = iterations if iterations is not None else default_iterations(rank)
    _check_broadcast(n_items, width, "iterated block")
    n_tasks = _sized_tasks(spark, n_cells, n_items)
    block = orthonormalise(first)
    most_columns = max(3 * width, BASIS_BYTES // (8 * n_items))
    # The columns of q are orthonormal, and inner = q^T A^T A q.
    q, inner = np.zeros((n_items, 0)), np.zeros((0, 0))
    previous = None
    for step in range(passes + 1):
        z = _image(cells, item_ids, n_tasks, block)
        held = q.shape[1]
        q = np.hstack([q, block])
        part = q.T @ z
        inner = np.block([[inner, part[:held]], [part[:held].T, (part[held:] + part[held:].T) / 2]])
        lam, w = np.linalg.eigh(inner)
        lam, w = lam[::-1], w[:, ::-1]
        v = q @ w[:, :rank]
        sigma = np.sqrt(np.clip(lam[:rank], 0, None))
        moved = np.inf if previous is None else np.linalg.norm(v - previous @ (previous.T @ v))
        previous = v
        z -= q @ part
        if np.linalg.norm(z) <= EXHAUSTED * lam[0]:
            moved = 0.0
        if step == passes or moved < tol:
            break
        block = z
        for _ in range(2):
            block = orthonormalise(block - q @ (q.T @ block))
        if q.shape[1] + block.shape[1] > most_columns:
            q, inner = q @ w[:, :2 * width], np.diag(lam[:2 * width])
    if np.isfinite(moved) and moved > SETTLED:
        warnings.warn(f"the rank-{rank} factors still moved by {moved:.1e} in the last of {passes + 1} passes", stacklevel=2)
    return SvdModel(item_ids, v, sigma, cells)


def _on_items(item_ids: np.ndarray, known: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` of the sorted ids ``known``, laid out for ``item_ids``; zeros for items without a row."""
    out = np.zeros((len(item_ids), rows.shape[1]))
    place = np.searchsorted(item_ids, known)
    held = item_ids[np.minimum(place, len(item_ids) - 1)] == known
    out[place[held]] = rows[held]
    return out


def update_svd(model: SvdModel, before: DataFrame, after: DataFrame, cells: DataFrame, rank: int) -> SvdModel:
    """``model`` brought up to date with changed ratings, from its factors instead of a new fit.

    ``before`` and ``after`` hold all old and new cells of the users whose ratings changed;
    ``cells`` those of everybody after the change. As ``A^T A V = V S^2``, the new matrix's image
    of V is known from the old factors and the changed users alone. The old factors and
    that image already span the new ones to about 0.1%; a few passes over ``cells`` settle them.
    """
    spark = cells.sparkSession
    sides = [side.select("user_id", "item_id", "rating") for side in (before, after)]
    items = sides[1].select("item_id").distinct().toPandas()["item_id"].to_numpy()
    item_ids = np.union1d(model.item_ids, items.astype(np.int64))
    v = _on_items(item_ids, model.item_ids, model.components)
    _check_broadcast(len(item_ids), 3 * v.shape[1], "updated block")
    image = v * model.singular_values ** 2
    for sign, side in zip((-1, 1), sides):
        kept = prepare_cells(side)
        n_cells = kept.agg(F.sum("n_cells")).first()[0] or 0
        image += sign * _image(kept, item_ids, _sized_tasks(spark, n_cells, len(item_ids)), v)
        kept.unpersist()
    scale = np.maximum(np.linalg.norm(image, axis=0), np.finfo(float).tiny)
    return fit_svd(cells, rank, start=(item_ids, np.hstack([v, image / scale])), tol=SETTLED)
