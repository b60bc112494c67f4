"""Title suggestions, factor neighbours, taste lists and raw data folders against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from flickpick.operators import titles
from flickpick.operators.item_neighbours import item_factor_neighbours
from flickpick.operators.profiles import taste_lists
from flickpick.operators.titles import closest_titles, comparable
from flickpick.plans.collaborative import fit_cf
from flickpick.plans.serving import serve_cold_users_by_profile, suggest_titles
from flickpick.sources.folders import load_data_folder
from flickpick.sources.tables import (GENRE_FLAGS, read_genres, read_movies, read_occupations, read_requests, read_users,
                                      read_valid_ratings)


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_titles_match_a_comparison_with_every_title(spark, monkeypatch):
    monkeypatch.setattr(titles, "BLOCK_TITLES", 40)
    monkeypatch.setattr(titles, "BLOCK_ASKED", 9)
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdé東𝄞 -") for _ in range(pick.randint(1, 9)))
    known = [(k, f"{word()} {word()}") for k in range(150)] + [(900, ""), (901, "x" * 300), (902, None), (5, "Same"), (4, "same ")]
    asked = [word() for _ in range(40)] + [known[3][1][1:], "  SAME\t", "", "y" * 310, None, "𝄞𝄞𝄞𝄞"]
    movies = spark.createDataFrame(known, "item_id long, title string")
    texts = {r.item_id: r.text for r in movies.where("title is not null").select("item_id", comparable("title").alias("text")).collect()}
    got = {r.title: r for r in closest_titles(spark.createDataFrame([(a,) for a in asked], "title string"), movies).collect()}
    assert set(got) == {a for a in asked if a is not None}
    names = dict(known)
    for title, r in got.items():
        plain = re.sub(r"\s+", " ", title.lower()).strip()
        distance, item = min((plain_distance(plain, text), i) for i, text in texts.items())
        assert (r.distance, r.item_id, r.suggestion) == (distance, item, names[item])


def test_factor_neighbours_match_numpy(spark, sf0001):
    ratings = read_valid_ratings(spark, sf0001)
    got = item_factor_neighbours(fit_cf(ratings)).toPandas()
    matrix = ratings.toPandas().pivot_table(index="user_id", columns="item_id", values="rating", aggfunc="mean").fillna(0.0)
    v = np.linalg.svd(matrix.to_numpy(), full_matrices=False)[2][:10].T
    length = np.linalg.norm(v, axis=1)
    long = np.flatnonzero(length >= 1e-9)
    place = {int(matrix.columns[k]): n for n, k in enumerate(long)}
    unit = v[long] / length[long, None]
    assert len(got) == 10 * len(long) and set(got.seed_id) == set(place)
    seeds, items = got.seed_id.map(place).to_numpy(), got.item_id.map(place).to_numpy()
    assert np.abs((unit[seeds] * unit[items]).sum(axis=1) - got.score).max() < 1e-4
    for seed, scores in list(got.groupby("seed_id").score)[::20]:
        every = np.delete(unit @ unit[place[seed]], place[seed])
        assert np.abs(np.sort(every)[::-1][:10] - scores).max() < 1e-4


def test_taste_lists_match_a_plain_computation(spark, sf0001):
    tables = [read(spark, sf0001) for read in (read_valid_ratings, read_users, read_occupations, read_movies, read_genres)]
    ratings, users, occupations, movies, genres = [t.toPandas() for t in tables]
    names = dict(zip(genres.position, genres.genre))
    terms = {m.item_id: Counter(re.findall(r"\w\w+", " ".join(names[p] for p, f in enumerate(GENRE_FLAGS) if getattr(m, f)).lower())) for m in movies.itertuples()}
    df = Counter(t for counts in terms.values() for t in counts)
    weigh = lambda counts: {t: n * (math.log((1 + len(terms)) / (1 + df[t])) + 1) for t, n in counts.items()}
    cosine = lambda a, b: sum(w * b.get(t, 0) for t, w in a.items()) / (math.hypot(*a.values()) * math.hypot(*b.values()) or 1)
    code = {u.user_id: u.occupation.strip().lower() for u in users.itertuples() if u.occupation}
    tastes = defaultdict(Counter)
    for user, item in set(zip(*ratings[ratings.rating >= 4][["user_id", "item_id"]].to_numpy().T.tolist())):
        if code.get(user) in set(occupations.occupation):
            tastes[code[user]].update(terms.get(item, {}))
    weights = {i: weigh(counts) for i, counts in terms.items()}
    expected = {(o, k): i for o, taste in tastes.items() if taste for k, (_, i) in
                enumerate(sorted((-round(cosine(weigh(taste), w), 9), i) for i, w in weights.items())[:10], 1)}
    assert {(r.occupation, r["rank"]): r.item_id for r in taste_lists(*tables).collect()} == expected


def test_short_taste_lists_are_filled(spark):
    flags = {f: 0 for f in GENRE_FLAGS}
    movies = spark.createDataFrame([{"item_id": i, "title": str(i), **flags, "comedy": int(i == 7)} for i in range(3, 9)])
    genres = spark.createDataFrame([("Comedy", GENRE_FLAGS.index("comedy"))], "genre string, position int")
    users = spark.createDataFrame([(1, " Nurse ")], "user_id long, occupation string")
    got = taste_lists(spark.createDataFrame([(1, 7, 5)], "user_id long, item_id long, rating int"), users,
                      spark.createDataFrame([("nurse",)], "occupation string"), movies, genres, n=4).collect()
    assert sorted((r["rank"], r.item_id) for r in got) == [(1, 7), (2, 3), (3, 4), (4, 5)]


def test_raw_folder_keeps_every_character(spark, tmp_path):
    """Made-up lines with quotes, accents, backslashes, spaces and carriage returns."""
    flags = "|".join("01"[k % 2] for k in range(19))
    movies = [f'7|"Caf\xe9" \\n, \x85\xa0 |01-Jan-1999||http://x/?a="b"|{flags}', f"8|  two  spaces |||\r|{flags}", f"9||||\\|{flags}"]
    (tmp_path / "movies.txt").write_bytes("\n".join(movies).encode("latin-1"))
    (tmp_path / "ratings.tsv").write_text("1\t7\t5\t100\n1\t7\t5\t100\n2\t8\t\t\n3\t9\t10\t-1\n4\t6\t1\t1\n", newline="")
    got = sorted(tuple(r) for r in load_data_folder(spark, str(tmp_path)).select("user_id", "rating", "unix_timestamp", "title", "release_date", "url", "genre_flags").fillna(0).collect())
    bits = [k % 2 for k in range(19)]
    first = (1, 5, 100, '"Caf\xe9" \\n, \x85\xa0 ', "01-Jan-1999", 'http://x/?a="b"', bits)
    assert got == [first, first, (2, 0, 0, "  two  spaces ", None, "\r", bits), (3, 10, -1, None, None, "\\", bits)]


def test_cold_requests_and_missing_titles(spark, sf0001):
    requests = read_requests(spark, sf0001).toPandas()
    rated = set(read_valid_ratings(spark, sf0001).toPandas().user_id)
    codes = set(read_occupations(spark, sf0001).toPandas().occupation)
    users = {u.user_id: u.occupation.strip().lower() for u in read_users(spark, sf0001).toPandas().itertuples() if u.occupation}
    cold = {r.request_id for r in requests.itertuples() if r.user_id not in rated and users.get(r.user_id) in codes}
    got = serve_cold_users_by_profile(spark, sf0001).toPandas()
    assert set(got.request_id) <= cold and len(got) == 10 * got.request_id.nunique() > 0
    known = set(read_movies(spark, sf0001).toPandas().title)
    missing = Counter(t for t in requests.title if t is not None and t not in known)
    suggested = suggest_titles(spark, sf0001).toPandas()
    assert dict(zip(suggested.title, suggested.n_requests)) == missing and set(suggested.suggestion) <= known


def test_titles_that_cannot_win_a_tie_are_not_compared(monkeypatch):
    import pyarrow as pa

    compared, distances = [], titles.edit_distances

    def counted(*args):
        found = distances(*args)
        compared.append(len(found))
        return found

    monkeypatch.setattr(titles, "edit_distances", counted)
    known = pa.table({"text": [chr(0x4E00 + k) * 3 for k in range(500)], "item_id": list(range(500)), "title": [str(k) for k in range(500)]})
    found = titles._closest(known, pa.table({"text": ["zzz"]})).to_pylist()
    assert found == [{"text": "zzz", "distance": 3, "item_id": 0, "suggestion": "0"}]
    assert sum(compared) <= 50
