"""Recommendation jobs: recent interactions, seeds, and recommendations for all users.

One plan serves every user: seeds are a table keyed by user, cosines are
computed once per distinct seed, and per-user steps are joins, aggregations
and windows keyed by user.  The number of Spark jobs does not grow with the
number of users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import interactions as ia
from cinerank.operators.history import latest_nonempty_run_per_user, read_runs, record_run
from cinerank.operators.ordering import global_row_number
from cinerank.operators.ratings import recommend_from_ratings as recommend_rated
from cinerank.operators.recommend import (
    DISLIKE_THRESHOLD,
    TOP_PER_SEED,
    best_per_seed,
    best_seeds,
    recommend_padded,
    without_dislikes,
)
from cinerank.plans.context import Catalog
from cinerank.schemas import LIST_NAMES
from cinerank.session import new_run_dir, shared_dir

AS_OF = dt.date(2025, 1, 1)
BACKTEST_AS_OF = dt.date(2024, 12, 1)


def lists_of(c: Catalog) -> dict[str, DataFrame]:
    return {n: c[n] for n in LIST_NAMES}


def recent_interactions(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ia.recent_interactions(lists_of(Catalog(spark, root)), as_of)


def user_mean_rating(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ia.user_mean_rating(recent_interactions(spark, root, as_of))


def user_seeds(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ia.user_seeds(recent_interactions(spark, root, as_of))


def active_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return ia.active_users(Catalog(spark, root)["viewers"], as_of)


def _inputs(c: Catalog, as_of: dt.date, users: DataFrame | None,
            lists: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    recent = ia.recent_interactions(lists or lists_of(c), as_of)
    if users is not None:
        recent = recent.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return ia.user_seeds(recent), ia.recent_dislikes(recent)


def run_inputs(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = Catalog(spark, root)
    seeds, dislikes = _inputs(c, as_of, ia.active_users(c["viewers"], as_of))
    return ia.run_inputs(seeds, dislikes)


def recommend(c: Catalog, as_of: dt.date, users: DataFrame | None = None, space: str = "exact",
              dislike_mode: str = "listed") -> DataFrame:
    """(user_id, movie_id, seed_id, cos_sim) for ``users`` (all users when None)."""
    seeds, dislikes = _inputs(c, as_of, users)
    return recommend_from(c, seeds, dislikes, space, dislike_mode)


def recommend_from(c: Catalog, seeds: DataFrame, dislikes: DataFrame, space: str = "exact",
                   dislike_mode: str = "listed", stored: bool = False) -> DataFrame:
    """(user_id, movie_id, seed_id, cos_sim) from each user's seeds, without what the user dislikes.

    With ``stored``, neighbours come from the catalog's written lists (exact space only).
    """
    if dislike_mode not in ("listed", "similar"):
        raise ValueError("dislike_mode must be 'listed' or 'similar'")
    shared_dir(c.spark)
    neighbours = c.stored_nearest if stored else lambda sources, k: c.nearest(k, sources, space)
    best = best_per_seed(c.catalog_movie(seeds).checkpoint(), neighbours)
    close = c.nearest(None, dislikes, space, DISLIKE_THRESHOLD) if dislike_mode == "similar" else None
    return without_dislikes(best, dislikes, close)


def recommend_for_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return recommend(Catalog(spark, root), as_of)


def _active(spark, root, as_of, **kw) -> DataFrame:
    c = Catalog(spark, root)
    return recommend(c, as_of, ia.active_users(c["viewers"], as_of), **kw)


def recommend_active_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _active(spark, root, as_of)


def recommend_active_users_similar(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _active(spark, root, as_of, dislike_mode="similar")


def recommend_active_users_hashed(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _active(spark, root, as_of, space="hashed")


def recommend_active_users_padded(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recommendations for active users; seeds with few similar movies are filled up with unrelated ones."""
    c = Catalog(spark, root)
    seeds, dislikes = _inputs(c, as_of, ia.active_users(c["viewers"], as_of))
    shared_dir(spark)
    listed = c.catalog_movie(seeds).select("user_id", "movie_id").distinct().checkpoint()
    best = best_per_seed(listed, lambda sources, k: c.nearest(k, sources))
    # Only users with room for fillers need all their candidates.
    held = best.groupBy("user_id", F.col("seed_id").alias("movie_id")).agg(F.count(F.lit(1)).alias("held"))
    short = (listed.join(held, ["user_id", "movie_id"], "left").filter(F.coalesce("held", F.lit(0)) < TOP_PER_SEED)
             .select("user_id").distinct().checkpoint())
    theirs = listed.join(short, "user_id", "left_semi")
    best = (best.join(short, "user_id", "left_anti")
            .unionByName(best_seeds(theirs, c.nearest(None, theirs))).checkpoint())
    places = global_row_number(c.movie_ids, ["movie_id"], "place").select("movie_id", "place")
    return recommend_padded(seeds, dislikes, best, places)


def recommend_from_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ratings of all rated catalog movies, and ten unrated ones for every rater."""
    shared_dir(spark)
    c = Catalog(spark, root)
    return recommend_rated(c.catalog_movie(c["ratings"]))


def backtest_recommendations(spark: SparkSession, root: str, as_of: dt.date = BACKTEST_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Recommend as of an earlier date and compare with what each user chose from then on.

    (user_id, recommended, chosen, hits, precision, recall) of every user with
    recommendations.  They are made from list rows older than ``as_of`` alone;
    chosen are catalog movies watched or listed later, without the user's
    seeds.  The mean precision and recall are written beside the rows.
    """
    c = Catalog(spark, root)
    out_dir = out_dir or new_run_dir(spark, "backtest")
    start = ia.midnight(as_of)
    known = {n: df.filter(F.col(ia.RECENCY_COLUMN[n]) < start) for n, df in lists_of(c).items()}
    seeds, dislikes = _inputs(c, as_of, None, known)
    recommended = recommend_from(c, seeds, dislikes).select("user_id", "movie_id")
    later = [c[n].filter(F.col("datetime_added") >= start).select("user_id", "movie_id")
             for n in ("watched", "watchlist")]
    chosen = (c.catalog_movie(later[0].union(later[1]).distinct())
              .join(seeds.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"))
    movies = (recommended.withColumn("r", F.lit(1))
              .join(chosen.withColumn("c", F.lit(1)), ["user_id", "movie_id"], "full"))
    users = (movies.groupBy("user_id")
             .agg(F.count("r").alias("recommended"), F.count("c").alias("chosen"),
                  F.count(F.col("r") + F.col("c")).alias("hits"))
             .filter(F.col("recommended") > 0)
             .withColumn("precision", F.col("hits") / F.col("recommended"))
             .withColumn("recall", F.when(F.col("chosen") > 0, F.col("hits") / F.col("chosen"))))
    users.write.parquet(f"{out_dir}/users")
    users = spark.read.parquet(f"{out_dir}/users")
    users.agg(F.avg("precision").alias("mean_precision"), F.avg("recall").alias("mean_recall")) \
        .write.parquet(f"{out_dir}/means")
    return users


def record_user_runs(spark: SparkSession, c: Catalog, store: str, run_id: int, as_of: dt.date) -> DataFrame:
    """Recommend for all active users and record one run per user.

    Rows are (run_id, user_id, role, movie_id, seed_id, cos_sim): role input for
    seeds and recent dislikes, result for recommendations, and one empty row
    for an active user with neither.  Rows are written before the headers; a
    re-run of the same run id replaces its partition.
    """
    users = ia.active_users(c["viewers"], as_of)
    seeds, dislikes = _inputs(c, as_of, users)
    recs = recommend_from(c, seeds, dislikes)
    inputs = ia.run_inputs(seeds, dislikes).select(
        "user_id", F.lit("input").alias("role"), "movie_id",
        F.lit(None).cast("long").alias("seed_id"), F.lit(None).cast("double").alias("cos_sim"))
    results = recs.select("user_id", F.lit("result").alias("role"), "movie_id", "seed_id", "cos_sim")
    rows = inputs.unionByName(results)
    empty = (users.join(rows.select("user_id").distinct(), "user_id", "left_anti")
             .select("user_id", F.lit("empty").alias("role"), F.lit(None).cast("long").alias("movie_id"),
                     F.lit(None).cast("long").alias("seed_id"), F.lit(None).cast("double").alias("cos_sim")))
    rid = F.lit(run_id).cast("long").alias("run_id")
    all_rows = rows.unionByName(empty).select(rid, "user_id", "role", "movie_id", "seed_id", "cos_sim")
    headers = users.select(rid, "user_id",
                           F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
                           .alias("datetime_added"))
    record_run(spark, all_rows, headers, store, run_id)
    return read_runs(spark, store, "results").filter(F.col("run_id") == run_id).select(
        "run_id", "user_id", "role", "movie_id", "seed_id", "cos_sim")


def recommend_active_users_job(spark: SparkSession, root: str, run_id: int = 1, as_of: dt.date = AS_OF,
                               store: str | None = None) -> DataFrame:
    store = store or new_run_dir(spark, "recommendation-history")
    return record_user_runs(spark, Catalog(spark, root), store, run_id, as_of)


def latest_user_runs(spark: SparkSession, store: str) -> DataFrame:
    """Per user, the result movies of the newest non-empty run among their five latest."""
    headers = read_runs(spark, store, "headers")
    rows = read_runs(spark, store, "results")
    results = rows.filter(F.col("role") == "result")
    runs = latest_nonempty_run_per_user(headers, results)
    return results.join(runs, ["user_id", "run_id"], "inner").select("user_id", "run_id", "movie_id", "cos_sim")
