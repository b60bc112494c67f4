"""Removal of passages that another document already has.

A window is a run of consecutive words. Windows in a row that share a minimiser, the
smallest hash of three neighbouring words in them, travel as one packed string to the
minimiser's bucket, so equal windows of all documents meet there while neighbouring
windows share most of their bytes. In a bucket the windows are numbered by their
words, not by a hash, and sorted; the smallest document of each number keeps it.

Copies in one slice of input are settled before the shuffle: a string travels once,
with its smallest document, however many documents of the slice repeat it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from flickpick.llm.words import Words, mixed, slices, split_words, word_hashes
from flickpick.session import ship_package, shuffle_partitions

WINDOW_WORDS = 13
GRAM_WORDS = 3
BUCKETS_PER_PARTITION = 4
PACK_LEVEL = 6
NO_ID = 2**63 - 1
PLACE = np.dtype([("doc", np.int64), ("mark", np.int32), ("start", np.int32), ("windows", np.int32), ("string", np.int32)])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window_words: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the passages of smaller documents.

    A word goes when a window over it has the words of a window in a document with a
    smaller id. Windows are judged on the input. kept has the other words, joined by
    one space. A null text has no words. A null id is larger than any other; rows that
    share an id (or null) never remove from each other. Every row of docs gives a row.
    """
    if window_words <= GRAM_WORDS:
        raise ValueError(f"a window has more than {GRAM_WORDS} words")
    spark = docs.sparkSession
    ship_package(spark)
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    # Rows are told apart by id and text: rows with both alike lose the same words.
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).select(
        "id", "text", F.coalesce("id", F.lit(NO_ID)).alias("doc"), F.hash("text").alias("mark"))
    spans = (rows.select("doc", "mark", "text")
             .mapInArrow(lambda batches: _packed(batches, window_words, buckets),
                         "bucket int, packed binary")
             .groupBy("bucket").applyInArrow(lambda bucket: _repeats(bucket, window_words),
                                             "doc long, mark int, start int, stop int")
             .groupBy("doc", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))
    return (rows.join(spans, ["doc", "mark"], "left").select("id", "text", "starts", "stops")
            .mapInArrow(_remaining, "id long, n_words long, n_removed long, kept string"))


def _packed(batches: Iterable[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings of each slice and the places that have them, by bucket."""
    pack = zstandard.ZstdCompressor(level=PACK_LEVEL).compress
    for part in slices(batches, "text"):
        places, strings, minimisers = _super_kmers(part, size)
        if not len(places):
            continue
        coded = pa.array(strings, pa.large_binary()).dictionary_encode()
        places["string"] = coded.indices.to_numpy()
        places = places[np.lexsort((places["doc"], places["string"]))]
        least = places["doc"][np.searchsorted(places["string"], np.arange(len(coded.dictionary)))]
        is_open = places["doc"] == least[places["string"]]
        settled, places = places[~is_open], places[is_open]
        bucket = np.zeros(len(coded.dictionary), np.int64)
        bucket[coded.indices.to_numpy()] = minimisers % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        rank = np.empty(len(bucket), np.int32)
        rank[order] = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        home = bucket[places["string"]]
        places, home = places[by_home := np.argsort(home, kind="stable")], home[by_home]
        places["string"] = rank[places["string"]]
        packed = [pack(pickle.dumps((b"".join(coded.dictionary.take(pa.array(kinds)).to_pylist()),
                                     places[slice(*np.searchsorted(home, [b, b + 1]))], done)))
                  for b, kinds, done in zip(used, np.split(order, starts[1:]), np.array_split(settled, len(used)))]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed)], names=["bucket", "packed"])


def _super_kmers(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """For each run of windows with one minimiser: its place, its words and the minimiser."""
    words = split_words(part.column("text"))
    code, distinct = words.codes()
    if len(code) < size:
        return np.empty(0, PLACE), [], np.empty(0, np.uint64)
    hashes = word_hashes(distinct)[code]
    grams = mixed(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))
    least, span = grams, 1
    while span < size - GRAM_WORDS + 1:
        step = min(span, size - GRAM_WORDS + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    left = words.first[1:][words.rows()][:len(least)] - np.arange(len(least))  # words up to the text's end
    fits = left >= size
    begins = np.flatnonzero(fits & np.concatenate(([True], ~fits[:-1] | (least[1:] != least[:-1]))))
    ends = np.flatnonzero(fits & np.concatenate((~fits[1:] | (least[1:] != least[:-1]), [True]))) + 1
    row = np.searchsorted(words.first, begins, side="right") - 1
    places = np.empty(len(begins), PLACE)
    places["doc"], places["mark"] = (part.column(c).to_numpy()[row] for c in ("doc", "mark"))
    places["start"], places["windows"] = begins - words.first[row], ends - begins
    text = words.text.tobytes()
    spans = zip(words.starts[begins].tolist(), words.starts[ends + size - 1].tolist())
    return places, [text[a:b] for a, b in spans], least[begins]


def _repeats(bucket: pa.Table, size: int) -> pa.Table:
    """Runs of words in the bucket's places that a smaller document has too."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts, places, settled = zip(*(pickle.loads(unpack(x.as_py())) for x in bucket.column("packed")))
    found = np.concatenate(settled)
    found = [(found["doc"], found["mark"], found["start"], found["start"] + found["windows"] + size - 1)]
    kinds = np.cumsum([0, *(p["string"].max(initial=-1) + 1 for p in places)])
    for p, base in zip(places, kinds):
        p["string"] += base
    places = np.concatenate(places)
    if len(places):
        text = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.concatenate(([0], np.flatnonzero(text == 32) + 1))
        code = Words(text, starts, starts[:0]).codes()[0].astype(np.int32)
        _, one = np.unique(places["string"], return_index=True)
        count = places["windows"][one].astype(np.int64)
        begin = np.cumsum(count + size - 1) - (count + size - 1)
        first = np.cumsum(count) - count
        window = np.repeat(begin - first, count) + np.arange(count.sum())
        records = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(code, size)[window])
        number = pa.Array.from_buffers(pa.binary(4 * size), len(records), [None, pa.py_buffer(records)]).dictionary_encode()
        number = number.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        owner = np.repeat(places["doc"][one], count)
        least = np.minimum.reduceat(owner[order], np.flatnonzero(np.diff(number[order], prepend=-1)))
        repeated = least[number] < owner
        before = np.concatenate(([0], np.cumsum(count)))[:-1]
        edge = np.isin(np.arange(len(repeated)), before)
        run_start = np.flatnonzero(repeated & (edge | ~np.concatenate(([False], repeated[:-1]))))
        run_end = np.flatnonzero(repeated & np.concatenate((edge[1:] | ~repeated[1:], [True]))) + 1
        string = np.searchsorted(before, run_start, side="right") - 1
        runs = np.searchsorted(string, np.arange(len(count) + 1))
        each = np.diff(runs)[places["string"]]  # runs of the string that each place has
        place = np.repeat(np.arange(len(places)), each)
        run = np.arange(len(place)) - np.repeat(np.cumsum(each) - each, each) + runs[places["string"][place]]
        at = places["start"][place] - before[places["string"][place]]
        found.append((places["doc"][place], places["mark"][place], at + run_start[run], at + run_end[run] + size - 1))
    doc, mark, start, stop = map(np.concatenate, zip(*found))
    return pa.table({"doc": doc, "mark": mark, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


def _remaining(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its runs."""
    for part in slices(batches, "text"):
        words = split_words(part.column("text"))
        change = np.zeros(len(words.starts), np.int32)
        starts, stops = part.column("starts"), part.column("stops")
        base = words.first[pc.list_parent_indices(starts).to_numpy()]
        np.add.at(change, base + pc.list_flatten(starts).to_numpy(), 1)
        np.add.at(change, base + pc.list_flatten(stops).to_numpy(), -1)
        kept = np.cumsum(change)[:-1] == 0
        count = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first])
        size = np.diff(words.starts)
        text = words.text[np.repeat(kept, size)]
        ends = np.concatenate(([0], np.cumsum(size * kept)))[words.first]
        texts = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(words.counts), pa.array(words.counts - count),
             pc.utf8_rtrim(texts, " ").cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats, and the SHA-256 of what is left."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
