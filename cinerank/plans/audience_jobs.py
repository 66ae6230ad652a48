"""Jobs over all viewers' lists: movies watched together and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import audience
from cinerank.plans.context import Catalog


def also_watched(spark: SparkSession, root: str) -> DataFrame:
    """For every catalog movie, up to 8 movies that the same people watched."""
    c = Catalog(spark, root)
    return audience.also_watched(c.catalog_movie(c["watched"]))


def audience_report(spark: SparkSession, root: str) -> DataFrame:
    """Viewings, viewers and ratings per genre and month, with totals."""
    c = Catalog(spark, root)
    genres = c.genres  # before the ids, which then come from the same rows
    return audience.audience_report(c.catalog_movie(c["watched"]), c.catalog_movie(c["ratings"]), genres)
