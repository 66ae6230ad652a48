"""Recommendation rules on small hand-worked cases, and a brute-force check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinerank.operators import interactions as ia
from cinerank.operators.recommend import recommend_for_users


def _edges(spark, rows):
    both = rows + [(b, a, c) for a, b, c in rows]
    return spark.createDataFrame(both, "movie_id long, other_id long, cos_sim double")


def _case(spark):
    # Seeds 1 and 2; cosines to (seed 1, seed 2): 3 (0.9, 0.8), 4 (0.7, 0.1), 5 (0.6, 0.5), 6 (0.1, 0.4).
    rows = [(1, 3, 0.9), (2, 3, 0.8), (1, 4, 0.7), (2, 4, 0.1), (1, 5, 0.6), (2, 5, 0.5),
            (1, 6, 0.1), (2, 6, 0.4), (4, 3, 0.65), (4, 6, 0.05)]
    seeds = spark.createDataFrame([(7, 1), (7, 2)], "user_id long, movie_id long")
    return _edges(spark, rows), seeds


def test_cut_candidates_do_not_move_to_another_seed(spark):
    edges, seeds = _case(spark)
    none = spark.createDataFrame([], "user_id long, movie_id long")
    got = recommend_for_users(seeds, none, edges, top_per_seed=2)
    assert sorted(r["movie_id"] for r in got.collect()) == [3, 4, 6]
    by_movie = {r["movie_id"]: r["seed_id"] for r in got.collect()}
    assert by_movie == {3: 1, 4: 1, 6: 2}


def test_dislike_modes(spark):
    edges, seeds = _case(spark)
    dislikes = spark.createDataFrame([(7, 4)], "user_id long, movie_id long")
    listed = recommend_for_users(seeds, dislikes, edges, top_per_seed=2)
    assert sorted(r["movie_id"] for r in listed.collect()) == [3, 6]
    similar = recommend_for_users(seeds, dislikes, edges, top_per_seed=2, dislike_mode="similar",
                                  dislike_edges=edges)
    assert sorted(r["movie_id"] for r in similar.collect()) == [6]
    inputs = ia.run_inputs(seeds, dislikes)
    assert sorted(r["movie_id"] for r in inputs.collect()) == [1, 2, 4]


def test_best_seed_uses_the_unrounded_cosine_and_ties_to_the_smaller_seed(spark):
    none = spark.createDataFrame([], "user_id long, movie_id long")
    seeds = spark.createDataFrame([(1, 20), (1, 10)], "user_id long, movie_id long")
    near = _edges(spark, [(10, 30, 0.5), (20, 30, 0.5000000001)])
    got = recommend_for_users(seeds, none, near).collect()
    assert [(r["movie_id"], r["seed_id"]) for r in got] == [(30, 20)]
    tied = _edges(spark, [(10, 30, 0.5), (20, 30, 0.5)])
    got = recommend_for_users(seeds, none, tied).collect()
    assert [(r["movie_id"], r["seed_id"]) for r in got] == [(30, 10)]


def test_users_without_seeds_get_nothing(spark):
    edges, _ = _case(spark)
    none = spark.createDataFrame([], "user_id long, movie_id long")
    assert recommend_for_users(none, none, edges).count() == 0


def test_mean_rating_uses_recent_ratings_only(spark):
    ts = dt.datetime(2024, 12, 1)
    old = dt.datetime(2023, 1, 1)
    ratings = spark.createDataFrame([(1, 10, 4, ts, ts), (1, 11, 7, ts, ts), (1, 12, 10, ts, ts),
                                     (1, 13, 1, old, old)],
                                    "user_id long, movie_id long, rating int, datetime_added timestamp_ntz, "
                                    "latest_change timestamp_ntz")
    empty_plain = spark.createDataFrame([], "user_id long, movie_id long, datetime_added timestamp_ntz")
    empty_reviews = spark.createDataFrame(
        [], "user_id long, movie_id long, title string, review string, type_review string, "
            "datetime_added timestamp_ntz, latest_change timestamp_ntz")
    lists = {"watched": empty_plain, "watchlist": empty_plain, "dislikes": empty_plain,
             "ratings": ratings, "reviews": empty_reviews}
    recent = ia.recent_interactions(lists, dt.date(2025, 1, 1))
    mean = ia.user_mean_rating(recent).first()
    assert mean["n_ratings"] == 3 and mean["mean_rating"] == 7.0
    assert sorted(r["movie_id"] for r in ia.user_seeds(recent).collect()) == [11, 12]


def test_recent_cutoff_and_active_window(spark):
    assert spark.range(1).select(F.add_months(F.lit("2024-08-31").cast("date"), -6).alias("d")).first()["d"] \
        == dt.date(2024, 2, 29)
    assert spark.range(1).select(F.add_months(F.lit("2024-02-29").cast("date"), -12).alias("d")).first()["d"] \
        == dt.date(2023, 2, 28)
    viewers = spark.createDataFrame([(1, dt.datetime(2024, 12, 18)), (2, dt.datetime(2024, 12, 17, 23, 59)),
                                     (3, dt.datetime(2025, 3, 1))], "id long, latest_activity timestamp_ntz")
    got = sorted(r["user_id"] for r in ia.active_users(viewers, dt.date(2025, 1, 1)).collect())
    assert got == [1, 3]


def test_backtest_compares_recommendations_with_later_choices(spark):
    import datetime as dt
    import os

    from cinerank.plans import recommend_jobs
    from cinerank.plans.context import Catalog
    from tests.conftest import data_root

    root = os.path.join(data_root(), "sf0.01")
    c = Catalog(spark, root)
    start = dt.datetime(2024, 12, 1)
    times = {"ratings": "latest_change", "reviews": "latest_change"}
    past = {n: c[n].filter(c[n][times.get(n, "datetime_added")] < start) for n in recommend_jobs.lists_of(c)}
    tables = {n: c[n] for n in ("movie_details", "movie_credits", "movie_keywords")} | past
    recommended, chosen = {}, {}
    for r in recommend_jobs.recommend(Catalog(spark, tables=tables), start.date()).collect():
        recommended.setdefault(r["user_id"], set()).add(r["movie_id"])
    seeds = {(r["user_id"], r["movie_id"]) for r in recommend_jobs._inputs(Catalog(spark, tables=tables), start.date(), None)[0].collect()}
    catalog = {r["movie_id"] for r in c.movie_ids.collect()}
    for name in ("watched", "watchlist"):
        for r in c[name].filter(c[name]["datetime_added"] >= start).collect():
            if r["movie_id"] in catalog and (r["user_id"], r["movie_id"]) not in seeds:
                chosen.setdefault(r["user_id"], set()).add(r["movie_id"])
    want = {u: (len(m), len(chosen.get(u, ())), len(m & chosen.get(u, set()))) for u, m in recommended.items()}
    got = {r["user_id"]: (r["recommended"], r["chosen"], r["hits"])
           for r in recommend_jobs.backtest_recommendations(spark, root).collect()}
    assert got == want and any(hits for _, _, hits in want.values())


def test_short_lists_are_filled_with_unrelated_movies(spark, sf_mid):
    from cinerank.plans import recommend_jobs
    from cinerank.plans.context import Catalog

    c = Catalog(spark, sf_mid)
    active = ia.active_users(c["viewers"], recommend_jobs.AS_OF)
    seeds, dislikes = recommend_jobs._inputs(c, recommend_jobs.AS_OF, active)
    catalog = sorted(r["movie_id"] for r in c.movie_ids.collect())
    near = {}
    for r in c.edges.collect():
        near.setdefault(r["movie_id"], {})[r["other_id"]] = r["cos_sim"]
    own, disliked = {}, {(r["user_id"], r["movie_id"]) for r in dislikes.collect()}
    for r in seeds.collect():
        own.setdefault(r["user_id"], set()).add(r["movie_id"])
    plain = {(r["user_id"], r["movie_id"]): r["seed_id"]
             for r in recommend_for_users(seeds, dislikes.limit(0), c.edges_from(seeds)).collect()}
    want = dict(plain)
    for user, movies in own.items():
        free = [m for m in catalog if m not in movies and not any(m in near.get(s, {}) for s in movies)]
        for seed in sorted(movies & set(catalog)):
            held = sum(1 for (u, _), s in plain.items() if (u, s) == (user, seed))
            mine, free = free[:10 - held], free[10 - held:]
            want |= {(user, m): seed for m in mine}
    got = recommend_jobs.recommend_active_users_padded(spark, sf_mid).collect()
    assert {(r["user_id"], r["movie_id"]): r["seed_id"] for r in got} == {
        k: v for k, v in want.items() if k not in disliked}
    assert len(want) > len(plain) and len(got) == len({(r["user_id"], r["movie_id"]) for r in got})
    assert all((r["cos_sim"] == 0) == ((r["user_id"], r["movie_id"]) not in plain) for r in got)


def test_ratings_are_fitted_and_unrated_movies_recommended(spark, sf_mid):
    from cinerank.plans import recommend_jobs
    from cinerank.plans.context import Catalog

    c = Catalog(spark, sf_mid)
    given = {(r["user_id"], r["movie_id"]): r["rating"] for r in c.catalog_movie(c["ratings"]).collect()}
    rows = recommend_jobs.recommend_from_ratings(spark, sf_mid).collect()
    fitted = {(r["user_id"], r["movie_id"]): r["predicted_rating"] for r in rows if r["role"] == "fitted"}
    assert fitted.keys() == given.keys()
    mean = sum(given.values()) / len(given)
    spread = sum((v - mean) ** 2 for v in given.values())
    error = sum((fitted[k] - v) ** 2 for k, v in given.items())
    assert error <= spread / 4
    movies, lists = {m for _, m in given}, {}
    for r in rows:
        if r["role"] == "recommended":
            assert (r["user_id"], r["movie_id"]) not in given and r["movie_id"] in movies
            lists.setdefault(r["user_id"], []).append((r["rank"], -r["predicted_rating"]))
    rated = {}
    for user, movie in given:
        rated.setdefault(user, set()).add(movie)
    assert {u: len(v) for u, v in lists.items()} == {u: min(10, len(movies - m)) for u, m in rated.items()}
    assert all([n for n, _ in sorted(v)] == list(range(1, len(v) + 1)) for v in lists.values())
    assert all([p for _, p in sorted(v)] == sorted(p for _, p in v) for v in lists.values())


def test_seeds_take_turns_at_the_smallest_unrelated_movies(spark):
    from cinerank.operators.recommend import recommend_padded

    catalog = spark.createDataFrame([(10 * n, n) for n in range(1, 7)], "movie_id long, place int")
    seeds = spark.createDataFrame([(1, 20), (1, 40), (1, 999)], "user_id long, movie_id long")
    best = spark.createDataFrame([(1, 10, 20, 0.5)], "user_id long, movie_id long, seed_id long, cos_sim double")
    disliked = spark.createDataFrame([(1, 50)], "user_id long, movie_id long")
    got = recommend_padded(seeds, disliked, best, catalog, top_per_seed=2).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(10, 20, 0.5), (30, 20, 0.0), (60, 40, 0.0)]
