"""Content-based filtering: genre text, term counts, TF-IDF and cosine similarity.

Weights follow the smoothed TF-IDF of the classic vectoriser:
``idf(t) = ln((1 + N) / (1 + df(t))) + 1`` over all N movies (movies without
terms included), ``w = count * idf``, L2-normalised per movie. Cosine similarity
is the dot product of normalised weights; a movie without terms scores 0 with
everything, itself included.

Movies with the same genre text have identical vectors, so similarity is
computed per distinct text ("signature"). With 19 genre flags there are at most
2^19 signatures whatever the catalogue size, so the signature weight matrix has
a proven size bound; it is checked and broadcast, and each task scores a block
of seed signatures against it with NumPy. For a seed, every movie of a target
signature has the same score, and ties go to ascending item_id, so only each
signature's smallest ids can ever be listed: the broadcast keeps those, not the
catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickpick.functions.columns import SCORE_DECIMALS
from flickpick.operators.ordinals import with_ordinal
from flickpick.session import ship_package
from flickpick.sources.tables import GENRE_FLAGS

# Terms are maximal runs of two or more Unicode word characters (letters,
# digits, underscore) of the lower-cased text.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"

# Largest signature matrix (bytes) that may be broadcast. With 19 genre flags
# the matrix holds at most 2^19 signatures of about 23 terms plus the kept ids,
# under 150 MB, so genre content never reaches it; a larger vocabulary fails
# with a clear error instead of overflowing executor memory.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def english_stop_words() -> list[str]:
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def genre_text(movies: DataFrame, genres: DataFrame, flag_cols: list[str] = GENRE_FLAGS) -> DataFrame:
    """(item_id, title, text): names of the set flags in position order, space-joined.

    The flag at position p is the p-th flag column and is named by the genres
    row with that position. No flag set gives the empty string.
    """
    names = {int(r["position"]): r["genre"] for r in genres.select("position", "genre").collect()
             if r["position"] is not None and 0 <= int(r["position"]) < len(flag_cols)}
    parts = [F.when(F.coalesce(F.col(flag), F.lit(0)) != 0, F.lit(names[p]))
             for p, flag in enumerate(flag_cols) if p in names]
    return movies.select("item_id", "title", F.concat_ws(" ", *parts).alias("text"))


def term_counts(texts: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(item_id, term, n): term occurrences per movie after lower-casing and stop-word removal."""
    stops = english_stop_words() if stop_words is None else stop_words
    tokens = texts.select("item_id", F.explode(
        F.regexp_extract_all(F.lower(F.col("text")), F.lit(TOKEN_PATTERN), 0)).alias("term"))
    if stops:
        tokens = tokens.where(~F.col("term").isin(stops))
    return tokens.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n"))


def tfidf(counts: DataFrame, n_docs: int) -> DataFrame:
    """(item_id, term, weight): smoothed TF-IDF, L2-normalised per movie."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("_df"))) + 1.0).alias("_idf"))
    raw = counts.join(F.broadcast(idf), "term").withColumn("_w", F.col("n") * F.col("_idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term", (F.col("_w") / norm).alias("weight"))


class ContentModel:
    """Fitted content model: per-movie weights and the signature index.

    ``weights`` (item_id, term, weight); ``signatures`` (item_id, sig); the
    broadcast signature matrix is built on demand.
    """

    def __init__(self, texts: DataFrame, weights: DataFrame, signatures: DataFrame):
        self.texts = texts
        self.weights = weights
        self.signatures = signatures
        self._matrix = None

    @classmethod
    def fit(cls, movies: DataFrame, genres: DataFrame, stop_words: list[str] | None = None) -> ContentModel:
        texts = genre_text(movies, genres)
        n_docs = movies.count()
        weights = tfidf(term_counts(texts, stop_words), n_docs)
        sig_ids = with_ordinal(texts.select("text").distinct(), [F.col("text").asc()], name="sig",
                               unique=True)
        signatures = texts.join(sig_ids, "text").select("item_id", "sig")
        return cls(texts, weights, signatures)

    def matrix(self, keep: int) -> SignatureMatrix:
        if self._matrix is None or self._matrix.keep < keep:
            self._matrix = SignatureMatrix.build(self.weights, self.signatures, keep)
        return self._matrix

    def signature_lists(self, seed_sigs: DataFrame, n: int) -> DataFrame:
        """(sig, pos, item_id, score): first ``n`` movies for each seed signature, pos 1..n,
        ordered by score rounded to 9 decimals descending, then item_id."""
        return self.matrix(n).top_lists(seed_sigs.select("sig").distinct(), n)

    def signature_pairs(self, seed_sigs: DataFrame) -> DataFrame:
        """(sig, target_sig, score) for every target signature with a positive score."""
        return self.matrix(1).positive_pairs(seed_sigs.select("sig").distinct())


class SignatureMatrix:
    """Dense signature x term weights plus each signature's smallest item ids."""

    def __init__(self, sig_ids: np.ndarray, weights: np.ndarray, item_ids: np.ndarray,
                 sizes: np.ndarray, keep: int, spark):
        self.sig_ids = sig_ids
        self.weights = weights
        self.item_ids = item_ids
        self.sizes = sizes
        self.keep = keep
        self.spark = spark

    @classmethod
    def build(cls, weights: DataFrame, signatures: DataFrame, keep: int) -> SignatureMatrix:
        spark = weights.sparkSession
        sig_terms = (weights.join(signatures, "item_id").groupBy("sig", "term")
                     .agg(F.first("weight").alias("weight")))
        firsts = (signatures.withColumn("_r", F.row_number().over(
                    Window.partitionBy("sig").orderBy("item_id")))
                  .groupBy("sig").agg(F.count(F.lit(1)).alias("_size"),
                                      F.sort_array(F.collect_list(
                                          F.when(F.col("_r") <= keep, F.col("item_id")))).alias("_ids")))
        # The table is bounded by the number of distinct genre texts (at most
        # 2^19 for 19 flags), independent of the catalogue and of the ratings.
        rows = firsts.collect()
        terms = sorted(r["term"] for r in sig_terms.select("term").distinct().collect())
        col_of = {t: j for j, t in enumerate(terms)}
        sig_ids = np.array(sorted(r["sig"] for r in rows), dtype=np.int64)
        row_of = {int(s): i for i, s in enumerate(sig_ids)}
        size_bytes = len(sig_ids) * (len(terms) + keep + 1) * 8
        if size_bytes > BROADCAST_LIMIT_BYTES:
            raise ValueError(f"signature matrix of {size_bytes} bytes exceeds the broadcast limit")
        mat = np.zeros((len(sig_ids), max(1, len(terms))), dtype=np.float64)
        for r in sig_terms.collect():
            mat[row_of[int(r["sig"])], col_of[r["term"]]] = r["weight"]
        ids = np.full((len(sig_ids), keep), -1, dtype=np.int64)
        sizes = np.zeros(len(sig_ids), dtype=np.int64)
        for r in rows:
            i = row_of[int(r["sig"])]
            got = list(r["_ids"])[:keep]
            ids[i, :len(got)] = got
            sizes[i] = len(got)
        return cls(sig_ids, mat, ids, sizes, keep, spark)

    def top_lists(self, seeds: DataFrame, n: int) -> DataFrame:
        ship_package(self.spark)
        bc = self.spark.sparkContext.broadcast((self.sig_ids, self.weights, self.item_ids, self.sizes))
        schema = "sig long, pos long, item_id long, score double"

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sig_ids, mat, ids, sizes = bc.value
            for batch in batches:
                seeds_np = batch.column(0).to_numpy(zero_copy_only=False)
                out_sig, out_pos, out_item, out_score = [], [], [], []
                rows = np.searchsorted(sig_ids, seeds_np)
                all_scores = mat[rows] @ mat.T
                for s, scores in zip(seeds_np, all_scores):
                    item, sc = _first_movies(scores, ids, sizes, n)
                    out_sig.append(np.full(len(item), s, dtype=np.int64))
                    out_pos.append(np.arange(1, len(item) + 1, dtype=np.int64))
                    out_item.append(item)
                    out_score.append(sc)
                if out_sig:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(out_sig)), pa.array(np.concatenate(out_pos)),
                         pa.array(np.concatenate(out_item)), pa.array(np.concatenate(out_score))],
                        names=["sig", "pos", "item_id", "score"])

        return seeds.mapInArrow(score, schema)

    def positive_pairs(self, seeds: DataFrame) -> DataFrame:
        ship_package(self.spark)
        bc = self.spark.sparkContext.broadcast((self.sig_ids, self.weights))
        schema = "sig long, target_sig long, score double"

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sig_ids, mat = bc.value
            for batch in batches:
                seeds_np = batch.column(0).to_numpy(zero_copy_only=False)
                rows = np.searchsorted(sig_ids, seeds_np)
                scores = mat[rows] @ mat.T
                r, c = np.nonzero(scores > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds_np[r].astype(np.int64)), pa.array(sig_ids[c]),
                     pa.array(scores[r, c])], names=["sig", "target_sig", "score"])

        return seeds.mapInArrow(score, schema)


def _first_movies(scores: np.ndarray, ids: np.ndarray, sizes: np.ndarray, n: int):
    """The first ``n`` movies by (rounded score desc, item_id asc) for one seed."""
    rounded = np.round(scores, SCORE_DECIMALS)
    order = np.argsort(-rounded, kind="stable")
    counts = np.minimum(sizes[order], n)
    cum = np.cumsum(counts)
    need = min(n, int(cum[-1])) if len(cum) else 0
    if need == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    boundary = int(np.searchsorted(cum, need))
    threshold = rounded[order[boundary]]
    cand = np.nonzero(rounded >= threshold)[0]
    cand_ids = ids[cand]
    valid = cand_ids >= 0
    sig_rows = np.repeat(cand, ids.shape[1]).reshape(cand_ids.shape)[valid]
    flat_ids = cand_ids[valid]
    key_score = rounded[sig_rows]
    pick = np.lexsort((flat_ids, -key_score))[:need]
    return flat_ids[pick].astype(np.int64), scores[sig_rows[pick]]


def resolve_titles(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Exact, case-sensitive title lookup; the smallest item_id wins on repeated titles.

    Adds ``item_id`` (null when not found) and ``found``. A null title never matches.
    """
    index = movies.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.min("item_id").alias("item_id"))
    return (requests.join(index, "title", "left")
            .withColumn("found", F.col("item_id").isNotNull()))
