"""Content-based recommendations for all users in one plan.

The order of steps defines the result:

1. Pair every seed of a user with every catalog movie that is not one of the
   user's seeds (positive cosine only).
2. Give each candidate to its best seed (highest cosine, not rounded, ties to
   the smaller seed id).
3. Keep each seed's 10 best candidates; a candidate cut here does not move to
   another seed.
4. Remove recent dislikes without refilling: the disliked movies themselves
   (``listed``), or also every candidate close to a dislike (``similar``).

Cosines are computed once per distinct seed for all users, then joined to the
users holding that seed.  :func:`best_per_seed` needs only the best neighbours
of most seeds for that.  Step 2 is an aggregation with a max of an ordering
struct, so it pre-aggregates before its shuffle; step 3 ranks by the cosine
rounded to 6 decimals, ties to the smaller candidate id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import rank_score
from cinerank.operators.similarity import top_k_per_key

TOP_PER_SEED = 10
DEPTH = 100  # neighbours of each seed that are read first
SCORE_STEP = 1e-6  # scores are ranked in these steps
DISLIKE_THRESHOLD = 0.1


def best_seeds(seeds: DataFrame, seed_edges: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """(user_id, movie_id, seed_id, cos_sim): every candidate of every user with its best seed.

    With ``limits`` (user_id, limit), only candidates ranked above their user's limit.
    """
    user_seed = seeds.select("user_id", F.col("movie_id").alias("seed_id")).distinct()
    edges = seed_edges.select(F.col("movie_id").alias("seed_id"), F.col("other_id").alias("movie_id"),
                              "cos_sim")
    if limits is None:
        pairs = user_seed.join(edges, "seed_id", "inner")
    else:
        pairs = user_seed.join(limits, "user_id").join(edges, "seed_id").filter(
            rank_score(F.col("cos_sim")) > F.col("limit")).drop("limit")
    own = seeds.select("user_id", "movie_id")
    pairs = pairs.join(own, ["user_id", "movie_id"], "left_anti")
    # The best seed of a candidate has the highest cosine (not rounded), ties
    # to the smaller seed id: the greatest (cos_sim, -seed_id).
    return (pairs.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct(F.col("cos_sim").alias("c"), (-F.col("seed_id")).alias("s"))).alias("b"))
            .select("user_id", "movie_id", (-F.col("b.s")).alias("seed_id"), F.col("b.c").alias("cos_sim")))


def recommend_for_users(seeds: DataFrame, dislikes: DataFrame, seed_edges: DataFrame,
                        top_per_seed: int = TOP_PER_SEED, dislike_mode: str = "listed",
                        dislike_edges: DataFrame | None = None,
                        threshold: float = DISLIKE_THRESHOLD) -> DataFrame:
    """(user_id, movie_id, seed_id, cos_sim) for every user with seeds.

    ``seed_edges`` holds (movie_id, other_id, cos_sim) from at least every seed;
    ``dislike_edges`` the same from every recent dislike (``similar`` mode only).
    """
    if dislike_mode not in ("listed", "similar"):
        raise ValueError("dislike_mode must be 'listed' or 'similar'")
    best = best_seeds(seeds, seed_edges)
    kept = top_k_per_key(best, ["user_id", "seed_id"], "movie_id", top_per_seed).drop("rank")
    if dislike_mode == "similar" and dislike_edges is None:
        raise ValueError("similar mode needs cosines from the dislikes")
    return without_dislikes(kept, dislikes, dislike_edges if dislike_mode == "similar" else None, threshold)


def without_dislikes(kept: DataFrame, dislikes: DataFrame, dislike_edges: DataFrame | None = None,
                     threshold: float = DISLIKE_THRESHOLD) -> DataFrame:
    """Recommendations without a user's dislikes, and without movies close to one where ``dislike_edges`` is given."""
    disliked = dislikes.select("user_id", "movie_id").distinct()
    kept = kept.join(disliked, ["user_id", "movie_id"], "left_anti")
    if dislike_edges is not None:
        close = (disliked.select("user_id", F.col("movie_id").alias("dislike_id"))
                 .join(dislike_edges.filter(F.col("cos_sim") > threshold)
                       .select(F.col("movie_id").alias("dislike_id"),
                               F.col("other_id").alias("movie_id")), "dislike_id", "inner")
                 .select("user_id", "movie_id").distinct())
        kept = kept.join(close, ["user_id", "movie_id"], "left_anti")
    return kept.select("user_id", "movie_id", "seed_id", "cos_sim")


def best_per_seed(seeds: DataFrame, neighbours: Callable[[DataFrame, int | None], DataFrame],
                  top_per_seed: int = TOP_PER_SEED, depth: int = DEPTH) -> DataFrame:
    """Steps 1 to 3 from the beginnings of the seeds' neighbour lists, with the same rows as from all cosines.

    ``neighbours(sources, k)`` returns the ``k`` best (movie_id, other_id, cos_sim,
    rank) of each source; without ``k``, all above the source's ``above``.  No pair
    beyond a list's end is closer than its last one.  So all candidates of a
    user above the highest end of the user's lists are known, with their best
    seeds.  A user whose seeds all have enough of them is done.  The others'
    lists are read down to where the least similar seed has three times as many
    as it needs.  Users that still lack some start again, fifty times as deep.
    """
    waiting, done = seeds.select("user_id", "movie_id").distinct(), []
    enough = 3 * top_per_seed

    def settle(lists: DataFrame, limits: DataFrame, unfinished: Column) -> DataFrame:
        """Keep the rows of users whose seeds have all they need above the limit, and return the other users."""
        known = best_seeds(waiting, lists, limits)
        best = top_k_per_key(known, ["user_id", "seed_id"], "movie_id", top_per_seed).checkpoint()
        held = best.groupBy("user_id", "seed_id").agg(F.count(F.lit(1)).alias("held"))
        short = (own.join(held, ["user_id", "seed_id"], "left").join(limits, "user_id")
                 .filter(unfinished & (F.coalesce("held", F.lit(0)) < top_per_seed))
                 .select("user_id").distinct().checkpoint())
        done.append(best.join(short, "user_id", "left_anti").select("user_id", "movie_id", "seed_id", "cos_sim"))
        return short

    while True:
        lists, n = neighbours(waiting, depth).checkpoint(), F.count(F.lit(1))
        ends = lists.groupBy("movie_id").agg(
            F.when(n >= depth, rank_score(F.min("cos_sim"))).otherwise(F.lit(-1.0)).alias("last"),
            (rank_score(F.min(F.when(F.col("rank") <= enough, F.col("cos_sim")))) - SCORE_STEP).alias("low"),
            (n >= min(enough, depth)).alias("more"))
        own = waiting.join(ends, "movie_id").withColumnRenamed("movie_id", "seed_id").checkpoint()
        short = settle(lists, own.groupBy("user_id").agg(F.max("last").alias("limit")), F.col("limit") >= 0)
        if not short.isEmpty():
            waiting, own = (df.join(short, "user_id", "left_semi").checkpoint() for df in (waiting, own))
            limits = own.groupBy("user_id").agg(F.min("low").alias("limit")).checkpoint()
            above = F.greatest(F.lit(0.0), F.col("limit") - SCORE_STEP).alias("above")
            closer = neighbours(waiting.join(limits, "user_id").select("movie_id", above), None).checkpoint()
            short = settle(closer, limits, F.col("more"))
        if short.isEmpty():
            return reduce(DataFrame.unionByName, done)
        waiting = waiting.join(short, "user_id", "left_semi").checkpoint()
        depth *= 50


def recommend_padded(seeds: DataFrame, dislikes: DataFrame, best: DataFrame, catalog: DataFrame,
                     top_per_seed: int = TOP_PER_SEED) -> DataFrame:
    """(user_id, movie_id, seed_id, cos_sim), with short lists filled up by movies of zero cosine.

    ``best`` is the result of :func:`best_seeds` and ``catalog`` numbers the
    catalog's movies by id: (movie_id, place) from 1.  A user's fillers are the
    movies that are neither seeds nor candidates.  The user's seeds take turns
    by ascending id, and each takes the smallest fillers left.

    Fillers are read off the gaps between the places of a user's seeds and
    candidates, so users are never paired with the whole catalog.
    """
    kept = top_k_per_key(best, ["user_id", "seed_id"], "movie_id", top_per_seed).drop("rank")
    own = seeds.select("user_id", "movie_id").distinct().join(catalog, "movie_id")
    held = kept.groupBy("user_id", "seed_id").agg(F.count(F.lit(1)).alias("held"))
    by_seed = Window.partitionBy("user_id").orderBy("seed_id")
    room = (own.select("user_id", F.col("movie_id").alias("seed_id")).join(held, ["user_id", "seed_id"], "left")
            .withColumn("room", F.lit(top_per_seed) - F.coalesce("held", F.lit(0)))
            .withColumn("last", F.sum("room").over(by_seed.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("room") > 0))
    slots = room.select("user_id", "seed_id",
                        F.explode(F.sequence(F.col("last") - F.col("room") + 1, F.col("last"))).alias("slot"))
    wanted = room.groupBy("user_id").agg(F.max("last").alias("wanted"))

    taken = own.select("user_id", "place").unionByName(best.join(catalog, "movie_id").select("user_id", "place"))
    after_last = wanted.select("user_id", catalog.agg(F.max("place") + 1).scalar().alias("place"))
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = (taken.join(wanted.select("user_id"), "user_id", "left_semi").unionByName(after_last)
            .withColumn("before", F.coalesce(F.lag("place").over(by_place), F.lit(0)))
            .withColumn("skipped", F.row_number().over(by_place) - 1)
            .withColumn("free_before", F.col("before") - F.col("skipped"))
            .join(wanted, "user_id")
            .filter((F.col("place") > F.col("before") + 1) & (F.col("free_before") < F.col("wanted"))))
    last = F.least(F.col("place") - 1, F.col("before") + F.col("wanted") - F.col("free_before"))
    fillers = (gaps.withColumn("filler", F.explode(F.sequence(F.col("before") + 1, last)))
               .select("user_id", (F.col("filler") - F.col("skipped")).alias("slot"), F.col("filler").alias("place")))
    filled = (slots.join(fillers, ["user_id", "slot"]).join(catalog, "place")
              .select("user_id", "movie_id", "seed_id", F.lit(0.0).alias("cos_sim")))
    return (kept.select("user_id", "movie_id", "seed_id", "cos_sim").unionByName(filled)
            .join(dislikes.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti")
            .select("user_id", "movie_id", "seed_id", "cos_sim"))
