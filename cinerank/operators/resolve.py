"""Resolving film titles to movie ids, and looking up payloads per movie id.

Both are joins against catalog tables: a list of (title, year) lines is
resolved with an equi-join on the normalized title, and payload requests are
left-joined to the payload tables, so a miss gives an empty record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import title_key
from cinerank.operators.catalog import keep_least


def request_year(date: F.Column) -> F.Column:
    """The first four characters of a date text when they are digits, else null."""
    head = F.substring(date, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def resolve_titles(lines: DataFrame, details: DataFrame) -> DataFrame:
    """(line_no, movie_id): each line's best movie, or null.

    Tier 1 is a title match in the same release year (every candidate when the
    line has no year), tier 2 a match one year off.  Within the best non-empty
    tier, the highest popularity (a movie's greatest over its payloads) wins,
    ties to the smaller id.  Distinct (title, year) pairs are resolved once.
    """
    keyed = lines.select("line_no", title_key(F.col("name")).alias("key"),
                         request_year(F.col("date")).alias("year"))
    wanted = keyed.select("key", "year").distinct()
    movies = (details.filter(F.col("id").isNotNull() & F.col("release_date").isNotNull())
              .select("id", title_key(F.col("title")).alias("key"),
                      F.year("release_date").alias("release_year"), "popularity"))
    per_movie = (movies.groupBy("key", "id", "release_year")
                 .agg(F.max("popularity").alias("pop_in_year")))
    popularity = (details.filter(F.col("id").isNotNull()).groupBy("id")
                  .agg(F.max("popularity").alias("popularity")))
    candidates = (wanted.filter(F.col("key").isNotNull())
                  .join(per_movie.drop("pop_in_year"), "key", "inner")
                  .withColumn("tier", F.when(F.col("year").isNull(), F.lit(1))
                              .when(F.col("release_year") == F.col("year"), F.lit(1))
                              .when(F.abs(F.col("release_year") - F.col("year")) == 1, F.lit(2)))
                  .filter(F.col("tier").isNotNull())
                  .join(popularity, "id", "inner"))
    order = [F.col("tier"), F.struct(F.col("popularity").isNull(), -F.col("popularity")), F.col("id")]
    best = keep_least(candidates.select("key", "year", "tier", "popularity", "id"),
                      ["key", "year"], order, ["id"])
    # Null years must match null years, so join with a null-safe comparison.
    return (keyed.join(best, (keyed["key"] == best["key"]) & keyed["year"].eqNullSafe(best["year"]),
                       "left")
            .select(keyed["line_no"], best["id"].alias("movie_id")))


def _keyword_order(arr: F.Column) -> list[F.Column]:
    kept = F.filter(F.coalesce(arr, F.array()), lambda e: e.isNotNull() & e["id"].isNotNull())
    seq = F.transform(kept, lambda e: F.struct(e["id"].alias("id"), e["name"].alias("name")))
    elements = F.filter(F.coalesce(arr, F.array()), lambda e: e.isNotNull())
    return [-F.size(elements), seq]


def lookup_payloads(requests: DataFrame, keywords: DataFrame, credits: DataFrame,
                    id_col: str = "requested_id") -> DataFrame:
    """(requested_id, keywords, cast, crew) for each requested id.

    The fullest payload of each movie is kept (most keyword elements; most cast
    plus crew elements, then the least person id sequences), arrays as stored.
    An id with no payload gets nulls: the empty record.
    """
    kw = keep_least(keywords.filter(F.col("id").isNotNull()), "id",
                    _keyword_order(F.col("keywords")), ["keywords"])
    # size() of a null array is -1 with the legacy setting and null otherwise.
    cast_n = F.when(F.col("cast").isNull(), F.lit(0)).otherwise(F.size("cast"))
    crew_n = F.when(F.col("crew").isNull(), F.lit(0)).otherwise(F.size("crew"))
    cr = keep_least(credits.filter(F.col("id").isNotNull()), "id",
                    [-(cast_n + crew_n), F.transform("cast", lambda e: e["id"]),
                     F.transform("crew", lambda e: e["id"])], ["cast", "crew"])
    ids = requests.select(F.col(id_col).alias("id")).distinct()
    return (ids.join(kw, "id", "left").join(cr, "id", "left")
            .select(F.col("id").alias(id_col), "keywords", "cast", "crew"))
