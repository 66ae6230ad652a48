"""Each day's most added movies, kept current as list changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.history import read_or_empty, write_partitions
from cinerank.operators.similarity import top_k_per_key
from cinerank.plans.context import Catalog
from cinerank.schemas import LIST_CHANGES
from cinerank.session import new_run_dir
from cinerank.sources.tables import stream_path
from cinerank.streaming.jobs import read_stream, run_to_end

TRENDING = 20
ADDS = "movie_id bigint, user_id bigint, day date, batch_id bigint"
LISTS = "rank int, movie_id bigint, users bigint, day date, batch_id bigint"


def trending(adds: DataFrame, k: int = TRENDING) -> DataFrame:
    """(day, rank, movie_id, users): each day's ``k`` movies that most users added."""
    users = adds.select("day", "movie_id", "user_id").distinct().groupBy("day", "movie_id").agg(
        F.count(F.lit(1)).alias("users"))
    return top_k_per_key(users, "day", "movie_id", k, "users").select("day", "rank", "movie_id", "users")


def run_trending(spark: SparkSession, changes: DataFrame, movie_ids: DataFrame, work: str, k: int = TRENDING) -> DataFrame:
    """Run a stream of changes to its end; return every day's list.

    A micro-batch stores its additions by day, then ranks only the days it
    touched, from all their additions, so late rows count for their own day.
    Its writes carry its id and replace those of an earlier attempt.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        added = batch.filter("action = 'add' AND list_name IN ('watched', 'watchlist')").select(
            "movie_id", "user_id", F.col("changed_at").cast("date").alias("day"))
        added = added.join(movie_ids, "movie_id", "left_semi").distinct()
        number = F.lit(batch_id).cast("long").alias("batch_id")
        write_partitions(added.select("*", number), f"{work}/adds", ["day", "batch_id"])
        stored = read_or_empty(spark, f"{work}/adds", ADDS).filter(F.col("batch_id") <= batch_id)
        days = stored.filter(F.col("batch_id") == batch_id).select("day").distinct()
        lists = trending(stored.join(days, "day", "left_semi"), k)
        write_partitions(lists.select("*", number), f"{work}/lists", ["day", "batch_id"])

    run_to_end(changes.writeStream.option("checkpointLocation", f"{work}/checkpoint")
               .foreachBatch(update).trigger(availableNow=True).start())
    lists = read_or_empty(spark, f"{work}/lists", LISTS)
    latest = lists.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return lists.join(latest, ["day", "batch_id"], "left_semi").select("day", "rank", "movie_id", "users")


def stream_trending_movies(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Read the change log as a stream and return each day's 20 most added catalog movies."""
    work = work or new_run_dir(spark, "stream-trending")
    changes = read_stream(spark, stream_path(root, "list_changes"), LIST_CHANGES)
    return run_trending(spark, changes, Catalog(spark, root).movie_ids, work)
