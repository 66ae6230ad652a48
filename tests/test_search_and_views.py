"""Search, title lookup, popularity and views on small inputs and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from cinerank.functions.text import stop_words
from cinerank.operators.catalog import filter_quality
from cinerank.operators.views import search_by_title, title_index
from cinerank.plans.context import Catalog
from tests.conftest import data_root


def test_title_search_is_literal(spark):
    movies = spark.createDataFrame([(1, "A_B"), (2, "axb"), (3, " 100% Kino ")], "id long, title string")
    requests = spark.createDataFrame([(1, "a_b"), (2, "  "), (3, "100%"), (4, "k")], "line_no long, name string")
    got = sorted(tuple(r) for r in search_by_title(requests, title_index(movies)).collect())
    assert got == [(1, 1, 1), (3, 1, 3), (4, 1, 3)]


def test_quality_filter_bounds(spark):
    rows = [(59, 5.5, "o"), (60, 5.5, "o"), (200, 5.5, "o"), (201, 5.5, "o"), (100, 5.4, "o"),
            (100, 5.5, None), (100, 5.5, "")]
    df = spark.createDataFrame([(i, r, 1, v, o) for i, (r, v, o) in enumerate(rows)],
                               "id long, runtime int, vote_count int, vote_average double, overview string")
    assert sorted(r["id"] for r in filter_quality(df).collect()) == [1, 2, 6]


def _brute_search(c, texts, depth=10):
    """The documents with the highest cosine to each text, computed in plain Python."""
    words = set(stop_words("russian"))
    import re

    def grams(t):
        toks = [w for w in re.split(r"[ \t\n\x0b\f\r]+", (t or "").lower()) if w and w not in words]
        return Counter(a + " " + b for a, b in zip(toks, toks[1:]))

    idf = {r["term"]: r["idf"] for r in c.search_idf.collect()}
    docs = {r["movie_id"]: grams(r["text"]) for r in c.search_documents.collect()}

    def unit(counts):
        x = {t: n * idf.get(t, 0.0) for t, n in counts.items() if idf.get(t, 0.0) > 0}
        norm = math.sqrt(sum(v * v for v in x.values()))
        return {t: v / norm for t, v in x.items()} if norm else {}

    units = {m: unit(d) for m, d in docs.items()}

    def ranking(text):
        q = unit(grams(text))
        scores = {m: sum(w * u.get(t, 0.0) for t, w in q.items()) for m, u in units.items()}
        ranked = sorted(((round(s, 6), m, s) for m, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))
        return [(m, s) for _, m, s in ranked[:depth]]

    return {text: ranking(text) for text in texts}


def test_dense_cosine_matches_numpy(spark):
    import numpy as np

    from cinerank.functions.scoring import dense_cosine

    root = os.path.join(data_root(), "sf0.001")
    emb = spark.read.parquet(os.path.join(root, "embeddings.parquet"))
    vec = [c for c in emb.columns if c != "vec_id"][0]
    rows = emb.orderBy("vec_id").limit(6).select("vec_id", F.col(vec).cast("array<double>").alias("v")).collect()
    pairs = spark.createDataFrame([(a["vec_id"], b["vec_id"], a["v"], b["v"]) for a in rows for b in rows],
                                  "a long, b long, va array<double>, vb array<double>")
    got = {(r["a"], r["b"]): r["c"] for r in pairs.select("a", "b", dense_cosine(F.col("va"), F.col("vb"))
                                                              .alias("c")).collect()}
    for a in rows:
        for b in rows:
            x, y = np.array(a["v"]), np.array(b["v"])
            want = float(x @ y / (np.linalg.norm(x) * np.linalg.norm(y)))
            assert math.isclose(got[(a["vec_id"], b["vec_id"])], want, rel_tol=1e-9, abs_tol=1e-12)
    zero = spark.createDataFrame([([0.0, 0.0], [1.0, 2.0])], "a array<double>, b array<double>")
    assert zero.select(dense_cosine(F.col("a"), F.col("b")).alias("c")).first()["c"] == 0.0


def test_blocked_parent_deletes(spark):
    from cinerank.operators.quality import blocked_deletes

    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    cast = spark.createDataFrame([(1, 10), (1, 11), (3, 12)], "movie_id long, person_id long")
    bridge = spark.createDataFrame([(3, 5)], "movie_id long, genre_id long")
    got = sorted(map(tuple, blocked_deletes(ids, {"cast": (cast, "movie_id"),
                                                  "genre_movie": (bridge, "movie_id")}).collect()))
    assert got == [(1, "cast", 2), (3, "cast", 1), (3, "genre_movie", 1)]


def test_cards_for_requested_ids_and_incomplete_rows(spark):
    from cinerank.operators.catalog import drop_incomplete_rows
    from cinerank.operators.views import cards_for, movie_cards

    c = Catalog(spark, os.path.join(data_root(), "sf0.001"))
    cards = movie_cards(c.movies, c.genres, c.companies)
    some = [r["id"] for r in c.movies.limit(2).collect()]
    wanted = spark.createDataFrame([(some[0],), (some[-1],), (-1,)], "movie_id long")
    assert sorted(r["id"] for r in cards_for(cards, wanted).collect()) == sorted(set(some))
    rows = spark.createDataFrame([(1, [1], None), (2, [1], [2]), (None, None, None)], "id long, a array<int>, b array<int>")
    assert [r["id"] for r in drop_incomplete_rows(rows, ["id", "a", "b"]).collect()] == [2]


def test_payloads_with_most_elements_are_fetched(spark):
    from cinerank.operators.resolve import lookup_payloads

    keywords = spark.createDataFrame([(1, [(5, "a"), None, None]), (1, [(7, "b"), (None, "c")]), (2, None)],
                                     "id long, keywords array<struct<id:long,name:string>>")
    person = "array<struct<id:long,name:string>>"
    credits = spark.createDataFrame([(1, [(1, "x")], None), (1, [(9, "y")], [(3, "z")])],
                                    f"id long, cast {person}, crew {person}")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "requested_id long")
    got = {r["requested_id"]: r for r in lookup_payloads(ids, keywords, credits).collect()}
    assert [k["name"] for k in got[1]["keywords"]] == ["b", "c"] and got[1]["cast"][0]["id"] == 9
    assert got[2]["keywords"] is None and got[3]["cast"] is None and len(got) == 3
