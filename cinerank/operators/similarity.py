"""Cosine similarity between unit-length postings, and nearest-neighbour lists.

With vectors stored as postings ``(id, term, weight)`` of unit length, the
cosine of two documents is ``sum(w1 * w2)`` over their shared terms: an
equi-join on the term and a grouped sum.  Only pairs that share a term are ever
formed, so there is no Cartesian product.

A very common term with document frequency D produces D x D products inside
one join key.  Such hot terms are split: the right side's rows of a term are
spread over ``ceil(D / block)`` salts and the left side's rows are repeated
once per salt, so every join task handles at most ``block`` right rows of a
term and each pair is still produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.scoring import rank_score

# Largest number of right-side postings of one term handled by one join task.
HOT_TERM_BLOCK = 4096


def _join_partitions(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def cosine_between(left: DataFrame, right: DataFrame, left_id: str = "movie_id",
                   right_id: str = "other_id", term_col: str = "term",
                   block: int = HOT_TERM_BLOCK, exclude_self: bool = False,
                   left_src: str = "movie_id", right_src: str = "movie_id",
                   lower_half: bool = False) -> DataFrame:
    """(left_id, right_id, cos_sim) for every pair sharing a term, cos_sim > 0.

    ``left`` and ``right`` are postings ``(id, term, weight)`` whose id columns
    are ``left_src`` and ``right_src``; the output names them ``left_id`` and
    ``right_id``.  ``lower_half`` keeps only pairs whose left id is smaller.
    """
    lp = left.select(F.col(left_src).alias("_l"), F.col(term_col).alias("_t"),
                     F.col("weight").alias("_lw"))
    rp = right.select(F.col(right_src).alias("_r"), F.col(term_col).alias("_t"),
                      F.col("weight").alias("_rw"))
    salts = (rp.groupBy("_t").agg(F.count(F.lit(1)).alias("_df"))
             .select("_t", F.greatest(F.lit(1), F.ceil(F.col("_df") / F.lit(block))).cast("int")
                     .alias("_ns")))
    rp = (rp.join(salts, "_t", "inner")
          .withColumn("_salt", F.pmod(F.xxhash64("_r"), F.col("_ns")).cast("int"))
          .drop("_ns"))
    lp = (lp.join(salts, "_t", "inner")
          .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1)))
          .drop("_ns"))
    # The postings are small but their join multiplies rows: adaptive execution
    # would size the join by its small input and run it in very few tasks.  An
    # explicit partition count keeps the product spread over the cluster, and
    # the join reuses this partitioning instead of shuffling again.
    n = _join_partitions(left.sparkSession)
    lp = lp.repartition(n, "_t", "_salt")
    rp = rp.repartition(n, "_t", "_salt")
    pairs = lp.join(rp, ["_t", "_salt"], "inner")
    if lower_half:
        pairs = pairs.filter(F.col("_l") < F.col("_r"))
    elif exclude_self:
        pairs = pairs.filter(F.col("_l") != F.col("_r"))
    return (pairs.groupBy("_l", "_r").agg(F.sum(F.col("_lw") * F.col("_rw")).alias("cos_sim"))
            .filter(F.col("cos_sim") > 0)
            .select(F.col("_l").alias(left_id), F.col("_r").alias(right_id), "cos_sim"))


def cosine_within(vectors: DataFrame, term_col: str = "term", block: int = HOT_TERM_BLOCK) -> DataFrame:
    """All ordered pairs of distinct documents with positive cosine, both directions.

    Cosine is symmetric, so only pairs with the smaller id on the left are
    scored (half the products of a full self-join) and then mirrored.
    """
    half = cosine_between(vectors, vectors, "movie_id", "other_id", term_col, block, lower_half=True)
    mirrored = half.select(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id"), "cos_sim")
    return half.unionByName(mirrored)


def cosine_from(sources: DataFrame, vectors: DataFrame, source_col: str = "movie_id",
                term_col: str = "term", block: int = HOT_TERM_BLOCK) -> DataFrame:
    """Cosines from a set of source documents (ids in ``source_col``) to all others.

    The left side is restricted to the sources first, so only their pairs are
    formed.  Returns (movie_id, other_id, cos_sim) without self pairs.
    """
    ids = sources.select(F.col(source_col).alias("movie_id")).distinct()
    left = vectors.join(ids, "movie_id", "left_semi")
    return cosine_between(left, vectors, "movie_id", "other_id", term_col, block,
                          exclude_self=True)


def top_k_per_key(scores: DataFrame, key: str | list[str], item: str, k: int,
                  score_col: str = "cos_sim") -> DataFrame:
    """The k best items per key by score rounded to 6 decimals, ties to the smaller
    item; adds ``rank`` from 1.  The filter next to the window lets Spark keep
    only k rows per key in each partition before the final sort."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(rank_score(F.col(score_col)).desc(), F.col(item).asc())
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def similar_movies(edges: DataFrame, k: int = 8) -> DataFrame:
    """(movie_id, rank, other_id, cos_sim): the k nearest movies of every movie."""
    return top_k_per_key(edges, "movie_id", "other_id", k).select(
        "movie_id", "rank", "other_id", "cos_sim")
