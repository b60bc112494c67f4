"""Near copies by SimHash: fingerprints, links within a few bits, and groups.

A fingerprint's 64 bits form 16 segments of four; their bit counts are a point on a
grid, and the Manhattan distance of two points never exceeds the number of differing
bits. Fingerprints two bits apart therefore share a grid point within one step of
both, so each is sent to its own point and to those one step away, and what meets
there is compared bit by bit. Equal fingerprints travel once, however many documents
have them, and a meeting point returns a tree of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from flickpick.llm.components import components
from flickpick.llm.tables import stored
from flickpick.llm.words import slices, split_words
from flickpick.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 17
STEPS = np.uint64(1) << np.arange(0, 64, 4, dtype=np.uint64)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of each whole text as (id, fingerprint long), one row per row of docs.

    A-Z are lower-cased. Texts shorter than a shingle hash as a whole; null texts and
    texts without a word have fingerprint zero.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(simhash(part.column("text"), shingle_words))],
                                             names=["id", "fingerprint"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(fold, f"id {kind}, fingerprint long"))


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprints of an array of texts, as signed 64-bit numbers."""
    words = split_words(texts, lower=True)
    size = np.where(words.counts > 0, np.maximum(1, words.counts - shingle_words + 1), 0)
    bounds = np.concatenate(([0], np.cumsum(size)))
    row = np.repeat(np.arange(len(size)), size)
    begin = words.first[row] + np.arange(len(row)) - bounds[row]
    end = np.minimum(begin + shingle_words, words.first[row + 1])
    text = words.text.tobytes()
    ones = np.zeros((len(size), 64), np.int64)
    for at in range(0, len(row), HASHES_AT_ONCE):
        piece = slice(at, at + HASHES_AT_ONCE)
        spans = zip(words.starts[begin[piece]].tolist(), (words.starts[end[piece]] - 1).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in spans), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        rows, starts = np.unique(row[piece], return_index=True)
        for k, a, b in zip(rows, starts, [*starts[1:], len(bits)]):
            ones[k] += bits[a:b].sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * ones > size[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of (id, fingerprint) with component_id, the smallest id that its links reach.

    Fingerprints link when at most max_bits (0 to 2) bits differ. Null ids belong to a
    group but never name it; a group of null ids only has a null component_id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the grid finds links of at most 2 differing bits")
    known = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(links(known.select("fingerprint"), max_bits))
    grouped = (known.join(roots, known["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    names = grouped.join(named, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("id", "fingerprint", "component_id")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within max_bits would."""

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            cells = np.concatenate((cells, batch.column(0).to_numpy()))
            held = np.concatenate((held, batch.column(1).to_numpy()))
            if len(cells) and cells[0] != cells[-1]:
                whole = np.searchsorted(cells, cells[-1])  # the last cell may go on in the next batch
                yield _tree(cells[:whole], held[:whole], max_bits)
                cells, held = cells[whole:], held[whole:]
        yield _tree(cells, held, max_bits)

    return (distinct.mapInArrow(_grid_points, "cell long, fingerprint long").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(meet, "a long, b long"))


def _grid_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at its grid point and at those one step away."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        pairs = prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))
        low = np.uint64(0x3333333333333333)
        point = (pairs & low) + ((pairs >> np.uint64(2)) & low)
        count = (point[:, None] // STEPS) % np.uint64(16)
        near = np.concatenate((point[:, None], point[:, None] + STEPS, point[:, None] - STEPS), axis=1)
        real = np.concatenate((np.ones((len(point), 1), bool), count < 4, count > 0), axis=1)
        owner = np.repeat(prints, real.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(near[real].view(np.int64)), pa.array(owner.view(np.int64))],
                                         names=["cell", "fingerprint"])


def _tree(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Of rows ordered by cell: each fingerprint's link to the first one that it reaches in its cell."""
    root = np.arange(len(cells))
    left, step = root, 1
    while True:
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= max_bits]
        while len(close := close[root[close] != root[close + step]]):
            a, b = root[close], root[close + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], names=["a", "b"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: doc_id, fingerprint, component_id."""
    prints = stored(fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")), "fingerprints")
    return near_groups(prints).select(F.col("id").alias("doc_id"),
                                      F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                                      "component_id")
