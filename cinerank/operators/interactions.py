"""Users' recent interactions, seeds and activity: the recommender's inputs.

Every operator is keyed by ``user_id`` and works on all users at once; no
user is ever handled in a loop of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.schemas import LIST_NAMES

RECENT_MONTHS = 6
ACTIVE_DAYS = 14
SEED_REVIEW_TYPES = ["positive", "neutral"]

# The time each list is judged by for recency.
RECENCY_COLUMN = {"watched": "datetime_added", "watchlist": "datetime_added",
                  "dislikes": "datetime_added", "ratings": "latest_change",
                  "reviews": "latest_change"}


def midnight(day: dt.date | str) -> F.Column:
    return F.lit(day).cast("date").cast("timestamp_ntz")


def recent_cutoff(as_of: dt.date, months: int = RECENT_MONTHS) -> F.Column:
    """as_of minus ``months`` calendar months, at midnight."""
    return F.add_months(F.lit(as_of).cast("date"), -months).cast("timestamp_ntz")


def recent_interactions(lists: dict[str, DataFrame], as_of: dt.date,
                        months: int = RECENT_MONTHS) -> DataFrame:
    """(user_id, list_name, movie_id, ts, rating, type_review) of the last months.

    Each list's filter is on its own scan, so it is pushed down to Parquet.
    """
    cutoff = recent_cutoff(as_of, months)
    parts = []
    for name in LIST_NAMES:
        ts = RECENCY_COLUMN[name]
        df = lists[name].filter(F.col(ts) >= cutoff)
        parts.append(df.select(
            "user_id", F.lit(name).alias("list_name"), "movie_id", F.col(ts).alias("ts"),
            (F.col("rating") if name == "ratings" else F.lit(None)).cast("int").alias("rating"),
            (F.col("type_review") if name == "reviews" else F.lit(None)).cast("string")
            .alias("type_review")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_mean_rating(recent: DataFrame) -> DataFrame:
    """(user_id, n_ratings, mean_rating) over each user's recent ratings."""
    return (recent.filter(F.col("list_name") == "ratings").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))


def user_seeds(recent: DataFrame) -> DataFrame:
    """(user_id, movie_id): recent watched or watchlist movies, ratings at or above
    the user's recent mean, and positive or neutral reviews."""
    plain = recent.filter(F.col("list_name").isin("watched", "watchlist")).select("user_id", "movie_id")
    ratings = recent.filter(F.col("list_name") == "ratings")
    means = user_mean_rating(recent).select("user_id", "mean_rating")
    good = (ratings.join(means, "user_id", "inner")
            .filter(F.col("rating") >= F.col("mean_rating")).select("user_id", "movie_id"))
    reviews = (recent.filter((F.col("list_name") == "reviews")
                             & F.col("type_review").isin(*SEED_REVIEW_TYPES))
               .select("user_id", "movie_id"))
    return plain.unionByName(good).unionByName(reviews).distinct()


def recent_dislikes(recent: DataFrame) -> DataFrame:
    return recent.filter(F.col("list_name") == "dislikes").select("user_id", "movie_id").distinct()


def active_users(viewers: DataFrame, as_of: dt.date, days: int = ACTIVE_DAYS) -> DataFrame:
    """(user_id) of viewers active on or after as_of minus ``days``, at midnight."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    return (viewers.filter(F.col("latest_activity") >= cutoff)
            .select(F.col("id").alias("user_id")).distinct())


def run_inputs(seeds: DataFrame, dislikes: DataFrame) -> DataFrame:
    """(user_id, movie_id): the distinct union of seeds and recent dislikes."""
    return seeds.select("user_id", "movie_id").unionByName(
        dislikes.select("user_id", "movie_id")).distinct()


def users_exist(users: DataFrame, viewers: DataFrame) -> DataFrame:
    """(user_id, known) for each distinct user id in ``users``."""
    known = viewers.select(F.col("id").alias("user_id")).distinct().withColumn("known", F.lit(True))
    return (users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
            .join(known, "user_id", "left")
            .select("user_id", F.coalesce("known", F.lit(False)).alias("known")))
