"""What viewers do as a whole: movies watched together, monthly figures, trending movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.similarity import cosine_between, top_k_per_key

ALSO_WATCHED = 8
MIN_SHARED = 2  # one common viewer is chance


def also_watched(watched: DataFrame, k: int = ALSO_WATCHED) -> DataFrame:
    """(movie_id, rank, other_id, shared_users, cos_sim): the movies that most of a movie's viewers watched too.

    A viewer's list is to movies what a term's list is to documents, so long
    lists are split as frequent terms are.
    """
    seen = watched.select("movie_id", "user_id").distinct().withColumn("weight", F.lit(1.0))
    viewers = seen.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    shared = (cosine_between(seen, seen, term_col="user_id", lower_half=True)
              .select("movie_id", "other_id", F.col("cos_sim").cast("long").alias("shared_users"))
              .filter(F.col("shared_users") >= MIN_SHARED)
              .join(viewers.withColumnRenamed("n", "n1"), "movie_id")
              .join(viewers.select(F.col("movie_id").alias("other_id"), F.col("n").alias("n2")), "other_id"))
    scored = shared.withColumn("cos_sim", F.col("shared_users") / F.sqrt(F.col("n1").cast("double") * F.col("n2")))
    both = F.explode(F.array(F.struct(F.col("movie_id").alias("m"), F.col("other_id").alias("o")),
                             F.struct(F.col("other_id").alias("m"), F.col("movie_id").alias("o"))))
    ways = scored.select(both.alias("p"), "shared_users", "cos_sim").select(
        F.col("p.m").alias("movie_id"), F.col("p.o").alias("other_id"), "shared_users", "cos_sim")
    return top_k_per_key(ways, "movie_id", "other_id", k).select("movie_id", "rank", "other_id", "shared_users", "cos_sim")


def _figures(rows: DataFrame, sets: list[list[str]], keys: list[str]) -> DataFrame:
    """Sums and distinct viewers for several sets of keys; a user's rows are added up first."""
    users = rows.groupBy(*keys, "user_id").agg(
        F.count_if(F.col("rating").isNull()).alias("viewings"), F.count("rating").alias("ratings"),
        F.sum("rating").alias("total"))
    found = users.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
        F.sum("viewings").alias("viewings"),
        F.count_distinct(F.when(F.col("viewings") > 0, F.col("user_id"))).alias("viewers"),
        F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.grouping("month").alias("all_months"))
    return found.withColumn("mean_rating", F.col("total") / F.col("ratings")).drop("total")


def audience_report(watched: DataFrame, ratings: DataFrame, genres: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(level, month, genre_id, genre_name, viewings, viewers, ratings, mean_rating).

    Levels are genre_month, genre, month and all.  A row counts in each genre of
    its movie, and once at the levels without genres.
    """
    month = F.trunc(F.col("datetime_added").cast("date"), "month").alias("month")
    rows = watched.select("movie_id", "user_id", month, F.lit(None).cast("int").alias("rating")).unionByName(
        ratings.filter("rating IS NOT NULL").select("movie_id", "user_id", month, "rating"))
    names, bridge = genres
    by_genre = _figures(rows.join(bridge, "movie_id"), [["genre_id", "month"], ["genre_id"]], ["genre_id", "month"])
    by_genre = by_genre.join(names.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name")), "genre_id", "left")
    overall = _figures(rows, [["month"], []], ["month"]).select(
        "*", F.lit(None).cast("long").alias("genre_id"), F.lit(None).cast("string").alias("genre_name"))

    def leveled(found: DataFrame, monthly: str, total: str) -> DataFrame:
        level = F.when(F.col("all_months") == 1, total).otherwise(monthly).alias("level")
        return found.select(level, "month", "genre_id", "genre_name", "viewings", "viewers", "ratings", "mean_rating")

    return leveled(by_genre, "genre_month", "genre").unionByName(leveled(overall, "month", "all"))
