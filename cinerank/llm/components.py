"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` in any order and with repeats;
    links of a node with itself and links with a null end are ignored.  The
    result has one row (``node``, ``component``) for each node that has a link.

    Large-star and small-star steps alternate until the links no longer change:
    the first ties each node's larger neighbours to its smallest one, the
    second ties a node and its smaller neighbours to the smallest.  Every node
    then hangs on its component's smallest node.  Each step joins two tables on
    the node, so a node with very many links is split over tasks, and each
    round's links are written out, so that a lost executor costs one round.
    """
    stars = written(_distinct(F.greatest("a", "b"), F.least("a", "b"), links), "links")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = written(_small_star(_large_star(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _distinct(a, b, links: DataFrame) -> DataFrame:
    return links.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _distinct(F.col("b"), F.col("m"), both.where("b > a").join(smallest, "a"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    tied = links.join(smallest, "a")
    return _distinct(F.col("b"), F.col("m"), tied).union(smallest).distinct()
