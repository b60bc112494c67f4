"""Content-recommender jobs: genre text, TF-IDF, title lookup, similar-item lists, blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickpick.operators import content as ops
from flickpick.operators.baselines import recommend_popular
from flickpick.operators.ranking import blend, top_n
from flickpick.sources.sinks import publish
from flickpick.sources.tables import (GENRE_FLAGS, read_genres, read_movies, read_ratings,
                                      read_requests, read_valid_ratings, valid_ratings)

# --- SQL (DuckDB) ---------------------------------------------------------------

_GENRE_PARTS = ", ".join(
    f"CASE WHEN {flag} <> 0 THEN (SELECT genre FROM genres WHERE position = {p}) END"
    for p, flag in enumerate(GENRE_FLAGS))

GENRE_TEXT_SQL = f"SELECT item_id, title, concat_ws(' ', {_GENRE_PARTS}) AS text FROM movies"

TERM_COUNTS_SQL = f"""
SELECT item_id, term, count(*) AS n FROM (
  SELECT item_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
  FROM ({GENRE_TEXT_SQL})) GROUP BY item_id, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT c.item_id, c.term,
             c.n * (ln((1 + (SELECT count(*) FROM movies)) / (1 + d.df)) + 1) AS w
      FROM c JOIN d USING (term))
SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM w
"""

RESOLVE_TITLES_SQL = """
SELECT r.request_id, r.title, m.item_id, m.item_id IS NOT NULL AS found
FROM requests r LEFT JOIN (SELECT title, min(item_id) AS item_id FROM movies GROUP BY title) m
  ON r.title = m.title
"""

COLD_START_ROUTING_SQL = f"""
WITH known AS (SELECT DISTINCT user_id FROM ratings WHERE rating BETWEEN 1 AND 5),
res AS ({RESOLVE_TITLES_SQL})
SELECT q.request_id, q.user_id, q.user_id IN (SELECT user_id FROM known) AS known, res.found,
       CASE WHEN q.user_id IN (SELECT user_id FROM known) AND res.found THEN 'hybrid'
            WHEN q.user_id IN (SELECT user_id FROM known) THEN 'cf_only'
            WHEN res.found THEN 'content_only' ELSE 'none' END AS route
FROM requests q JOIN res USING (request_id)
"""

EXCLUDE_SEEN_SQL = """
SELECT q.request_id, q.user_id, m.item_id
FROM requests q JOIN movies m ON q.title = m.title
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.rating BETWEEN 1 AND 5
                  AND r.user_id = q.user_id AND r.item_id = m.item_id)
"""

_SEEDS_SQL = f"SELECT DISTINCT item_id AS seed_id FROM ({RESOLVE_TITLES_SQL}) WHERE found"

ITEM_SIMILARITY_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL}), s AS ({_SEEDS_SQL})
SELECT s.seed_id, b.item_id, sum(a.weight * b.weight) AS score
FROM s JOIN w a ON a.item_id = s.seed_id JOIN w b ON a.term = b.term
GROUP BY s.seed_id, b.item_id HAVING sum(a.weight * b.weight) > 0
"""


def _similar_sql(drop_seed: bool) -> str:
    keep = ("WHERE m.item_id <> s.seed_id", "pos BETWEEN 1 AND 10") if drop_seed else ("", "pos BETWEEN 2 AND 11")
    offset = "pos" if drop_seed else "pos - 1"
    return f"""
    WITH w AS ({TFIDF_WEIGHTS_SQL}), s AS ({_SEEDS_SQL}),
    sc AS (SELECT s.seed_id, b.item_id, sum(a.weight * b.weight) AS score
           FROM s JOIN w a ON a.item_id = s.seed_id JOIN w b ON a.term = b.term GROUP BY ALL),
    lists AS (SELECT * FROM (
        SELECT s.seed_id, m.item_id, m.title, coalesce(sc.score, 0) AS score,
               row_number() OVER (PARTITION BY s.seed_id
                                  ORDER BY round(coalesce(sc.score, 0), 9) DESC, m.item_id) AS pos
        FROM s JOIN movies m ON TRUE
        LEFT JOIN sc ON sc.seed_id = s.seed_id AND sc.item_id = m.item_id {keep[0]})
      WHERE {keep[1]})
    SELECT r.request_id, r.item_id AS seed_id, {offset} AS rank, l.item_id, l.title, l.score
    FROM ({RESOLVE_TITLES_SQL}) r JOIN lists l ON l.seed_id = r.item_id
    """


SIMILAR_ITEMS_SQL = _similar_sql(drop_seed=False)
SIMILAR_ITEMS_DROP_SEED_SQL = _similar_sql(drop_seed=True)

COLD_START_RECOMMENDATIONS_SQL = f"""
SELECT request_id, rank, item_id, title FROM ({SIMILAR_ITEMS_SQL})
WHERE request_id IN (SELECT request_id FROM requests WHERE user_id NOT IN
                     (SELECT user_id FROM ratings WHERE rating BETWEEN 1 AND 5))
"""

BLEND_LISTS_SQL = f"""
WITH v AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5),
pop AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id),
seen AS (SELECT DISTINCT user_id, item_id FROM v),
qu AS (SELECT DISTINCT q.user_id FROM requests q WHERE q.user_id IN (SELECT user_id FROM v)),
plist AS (SELECT * FROM (
    SELECT u.user_id, p.item_id,
           row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.item_id) AS rank
    FROM qu u JOIN pop p ON TRUE
    WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = u.user_id AND x.item_id = p.item_id))
  WHERE rank <= 7),
prim AS (SELECT q.request_id, l.rank, l.item_id, m.title, 0 AS prio
         FROM requests q JOIN plist l ON l.user_id = q.user_id LEFT JOIN movies m ON m.item_id = l.item_id),
sec AS (SELECT request_id, rank, item_id, title, 1 AS prio FROM ({SIMILAR_ITEMS_SQL}) WHERE rank <= 5),
b AS (SELECT * FROM prim UNION ALL SELECT * FROM sec),
d AS (SELECT *, CASE WHEN title IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY request_id, title ORDER BY prio, rank) END AS occ
      FROM b)
SELECT request_id, new_rank AS rank, item_id, title, source FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY prio, rank) AS new_rank, item_id,
         title, CASE WHEN prio = 0 THEN 'primary' ELSE 'secondary' END AS source
  FROM d WHERE occ = 1)
WHERE new_rank <= 10
"""


# --- jobs -----------------------------------------------------------------------

def _model(spark: SparkSession, data_dir: str) -> ops.ContentModel:
    return ops.ContentModel.fit(read_movies(spark, data_dir), read_genres(spark, data_dir))


def genre_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's set genre names, space-joined in flag-position order."""
    return ops.genre_text(read_movies(spark, data_dir), read_genres(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term occurrences of each movie's genre text."""
    return ops.term_counts(genre_text(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie L2-normalised TF-IDF weights of the genre terms, published as tfidf_weights for serving."""
    return publish(_model(spark, data_dir).weights, "tfidf_weights", out_dir)


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's title resolved to one catalogue item (exact match, smallest id)."""
    resolved = ops.resolve_titles(read_requests(spark, data_dir), read_movies(spark, data_dir, ["item_id", "title"]))
    return resolved.select("request_id", "title", "item_id", "found")


def known_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one valid rating: the users the CF model knows."""
    return valid_ratings(ratings).select("user_id").distinct()


def route_requests(requests: DataFrame, movies: DataFrame, known: DataFrame) -> DataFrame:
    """Requests with ``seed_id``, ``known`` and ``found`` flags and a ``route``."""
    resolved = ops.resolve_titles(requests, movies.select("item_id", "title"))
    flagged = (resolved.join(known.select("user_id").withColumn("known", F.lit(True)), "user_id", "left")
               .withColumn("known", F.coalesce("known", F.lit(False))))
    route = (F.when(F.col("known") & F.col("found"), "hybrid")
             .when(F.col("known"), "cf_only")
             .when(F.col("found"), "content_only")
             .otherwise("none"))
    return flagged.withColumn("route", route).withColumnRenamed("item_id", "seed_id")


def cold_start_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request classified by user history and title match: hybrid, cf_only, content_only or none."""
    routed = route_requests(read_requests(spark, data_dir), read_movies(spark, data_dir, ["item_id", "title"]),
                            known_users(read_ratings(spark, data_dir)))
    return routed.select("request_id", "user_id", "known", "found", "route")


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items bearing each request's exact title that its user has not rated."""
    requests = read_requests(spark, data_dir).where(F.col("title").isNotNull())
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    seen = read_valid_ratings(spark, data_dir).select("user_id", "item_id").distinct()
    cands = requests.join(movies, "title").select("request_id", "user_id", "item_id")
    return cands.join(seen, ["user_id", "item_id"], "left_anti").select("request_id", "user_id", "item_id")


def content_lists(model: ops.ContentModel, seeds: DataFrame, n: int = 10, drop: str = "first") -> DataFrame:
    """(seed_id, rank, item_id, score) for each seed item.

    ``drop="first"`` removes the first movie of the similarity order (the seed,
    or an earlier movie with the same genres) as the classic lookup does;
    ``drop="seed"`` removes the seed itself.
    """
    seeds = seeds.select("seed_id").distinct()
    with_sig = seeds.join(model.signatures, seeds.seed_id == model.signatures.item_id).select("seed_id", "sig")
    lists = model.signature_lists(with_sig, n + 1)
    joined = with_sig.join(lists, "sig")
    if drop == "first":
        kept = joined.where(F.col("pos") >= 2).withColumn("rank", (F.col("pos") - 1).cast("bigint"))
    elif drop == "seed":
        kept = top_n(joined.where(F.col("item_id") != F.col("seed_id")), ["seed_id"], [F.col("pos").asc()], n)
    else:
        raise ValueError(f"drop must be 'first' or 'seed', not {drop!r}")
    return kept.where(F.col("rank") <= n).select("seed_id", F.col("rank").cast("bigint"), "item_id", "score")


def similar_for_requests(spark: SparkSession, data_dir: str, drop: str) -> DataFrame:
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    model = ops.ContentModel.fit(read_movies(spark, data_dir), read_genres(spark, data_dir))
    resolved = ops.resolve_titles(read_requests(spark, data_dir), movies).where("found")
    seeds = resolved.select(F.col("item_id").alias("seed_id"))
    lists = content_lists(model, seeds, 10, drop)
    return (resolved.select("request_id", F.col("item_id").alias("seed_id"))
            .join(lists, "seed_id")
            .join(movies, "item_id", "left")
            .select("request_id", "seed_id", "rank", "item_id", "title", "score"))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request title's ten most genre-similar movies, the first of the order dropped."""
    return similar_for_requests(spark, data_dir, "first")


def similar_items_drop_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request title's ten most genre-similar movies other than the seed itself."""
    return similar_for_requests(spark, data_dir, "seed")


def catalog_similar_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten genre-similar movies of every catalogue movie, published as similar_items for lookups."""
    model = _model(spark, data_dir)
    seeds = model.signatures.select(F.col("item_id").alias("seed_id"))
    return publish(content_lists(model, seeds, 10, "first"), "similar_items", out_dir)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of each requested seed to every movie with a positive score."""
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    model = _model(spark, data_dir)
    seeds = (ops.resolve_titles(read_requests(spark, data_dir), movies).where("found")
             .select(F.col("item_id").alias("seed_id")).distinct())
    seed_sigs = seeds.join(model.signatures, seeds.seed_id == model.signatures.item_id).select("seed_id", "sig")
    pairs = model.signature_pairs(seed_sigs)
    targets = model.signatures.withColumnRenamed("sig", "target_sig")
    return (seed_sigs.join(pairs, "sig").join(targets, "target_sig")
            .select("seed_id", "item_id", "score"))


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-only lists for requests whose user has no rating history."""
    known = known_users(read_ratings(spark, data_dir))
    lists = similar_items(spark, data_dir)
    cold = read_requests(spark, data_dir).join(known, "user_id", "left_anti").select("request_id")
    return lists.join(cold, "request_id", "left_semi").select("request_id", "rank", "item_id", "title")


def blend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: 7 of the user's popularity list, then 5 of the title's content list."""
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    requests = read_requests(spark, data_dir)
    train = read_valid_ratings(spark, data_dir)
    users = requests.select("user_id").distinct().join(known_users(train), "user_id", "left_semi")
    pop = recommend_popular(train, n=10, users=users).join(movies, "item_id", "left")
    primary = requests.select("request_id", "user_id").join(pop, "user_id").select(
        "request_id", "rank", "item_id", "title")
    secondary = similar_items(spark, data_dir).select("request_id", "rank", "item_id", "title")
    return blend(primary, secondary, (7, 5), 10, sources=("primary", "secondary"), n_keys=requests.count())
