"""Catalog cleaning and normalization of raw movie payloads.

The raw payloads repeat movies (re-fetches), hold failed fetches as all-null
rows and nest genres, companies, keywords and credits as arrays of structs.
These operators turn them into the catalog's relational tables.

Every "keep one row per key" step is an aggregation (``min`` of an ordering
struct), not a window: Spark pre-aggregates it on the map side, so a movie
fetched a million times costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.schemas import MOVIE_COLUMNS, MOVIE_DETAILS

PAYLOAD_COLUMNS = [f.name for f in MOVIE_DETAILS.fields]

# Quality rules of the catalog.
MIN_RUNTIME = 60
MAX_RUNTIME = 200
MIN_VOTE_AVERAGE = 5.5
TOP_LANGUAGES = 30


def asc_nulls_last(c: Column) -> Column:
    """An ordering key that sorts ascending with nulls last inside a struct."""
    return F.struct(c.isNull(), c)


def desc_nulls_last(c: Column) -> Column:
    """An ordering key that sorts descending with nulls last inside a struct."""
    return F.struct(c.isNull(), -c)


def keep_least(df: DataFrame, key: str | list[str], order: list[Column],
               columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` keys are least, lexicographically.

    Implemented as ``min(struct(order..., row...))``, which partially aggregates
    before the shuffle and so handles keys with very many rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in columns]).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_best"))
            .select(*keys, *[F.col("_best._row")[c].alias(c) for c in columns]))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose columns are all null (failed fetches)."""
    return df.dropna(how="all")


def drop_incomplete_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(how="any", subset=required)


def language_stats(details: DataFrame) -> DataFrame:
    """Payload count (non-null ids) and mean popularity per original language."""
    return (drop_empty_rows(details)
            .groupBy("original_language")
            .agg(F.count("id").alias("movie_count"),
                 F.avg("popularity").alias("avg_popularity")))


def top_languages(details: DataFrame, top_n: int = TOP_LANGUAGES) -> DataFrame:
    """The ``top_n`` languages by payload count, then mean popularity, then code.

    The statistics hold one row per language, and the limit keeps ``top_n`` of
    them, so the final numbering runs over at most ``top_n`` rows.
    """
    stats = language_stats(details)
    ordering = [F.col("movie_count").desc(), F.col("avg_popularity").desc_nulls_last(),
                F.col("original_language").asc_nulls_first()]
    top = stats.orderBy(*ordering).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"),
                      "original_language", "movie_count", "avg_popularity")


def filter_quality(df: DataFrame, min_runtime: int = MIN_RUNTIME, max_runtime: int = MAX_RUNTIME,
                   min_vote_average: float = MIN_VOTE_AVERAGE) -> DataFrame:
    """Runtime within bounds, some votes, a high enough average and an overview."""
    return df.filter(
        F.col("runtime").between(min_runtime, max_runtime)
        & (F.col("vote_count") != 0)
        & (F.col("vote_average") != 0)
        & (F.col("vote_average") >= min_vote_average)
        & F.col("overview").isNotNull())


def dedup_payloads(df: DataFrame) -> DataFrame:
    """One payload per id: highest popularity, then highest vote count, then the
    least remaining scalar columns in payload order, nulls last."""
    rest = [c for c in MOVIE_COLUMNS if c not in ("id", "popularity", "vote_count")]
    order = ([desc_nulls_last(F.col("popularity")), desc_nulls_last(F.col("vote_count"))]
             + [asc_nulls_last(F.col(c)) for c in rest])
    out = keep_least(df, "id", order, [c for c in PAYLOAD_COLUMNS if c != "id"])
    return out.select(*PAYLOAD_COLUMNS)


def clean_catalog(details: DataFrame, top_n_languages: int = TOP_LANGUAGES) -> DataFrame:
    """Drop failed fetches, keep the leading languages, apply the quality rules and
    keep one payload per movie.

    Languages are ranked over all non-empty payloads before the other rules, as
    the catalog has always done.  The language list is at most ``top_n_languages``
    rows, a proven bound, so it is broadcast.
    """
    present = drop_empty_rows(details)
    languages = top_languages(details, top_n_languages).select("original_language")
    kept = present.join(F.broadcast(languages), "original_language", "left_semi")
    kept = filter_quality(kept).filter(F.col("id").isNotNull())
    return dedup_payloads(kept)


def normalize_movies(clean: DataFrame) -> DataFrame:
    """The catalog's movie table: the 11 scalar payload columns."""
    return clean.select(*MOVIE_COLUMNS)


def _explode_dimension(clean: DataFrame, array_col: str) -> DataFrame:
    return (clean.select(F.col("id").alias("movie_id"), F.explode(array_col).alias("e"))
            .filter(F.col("e").isNotNull() & F.col("e.id").isNotNull())
            .select("movie_id", F.col("e.id").alias("dim_id"), F.col("e.name").alias("name")))


def dimension_names(elements: DataFrame) -> DataFrame:
    """Per dimension id, the spelling found on most elements, ties to the least.

    Spellings are counted with a pre-aggregated group-by; a null name ranks
    after every real spelling.
    """
    counts = elements.groupBy("dim_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return keep_least(counts, "dim_id",
                      [-F.col("n"), F.col("name").isNull(), F.col("name")], ["name"])


def normalize_dimension(clean: DataFrame, array_col: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """(dimension table (id, name), bridge (movie_id, <prefix>_id)) from an array column."""
    elements = _explode_dimension(clean, array_col)
    dimension = dimension_names(elements).select(F.col("dim_id").alias("id"), "name")
    bridge = elements.select("movie_id", F.col("dim_id").alias(f"{prefix}_id")).distinct()
    return dimension, bridge


def dimension_with_names(dimension: DataFrame, bridge: DataFrame, prefix: str) -> DataFrame:
    """The bridge with the dimension's name of each id."""
    named = dimension.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))
    return bridge.join(named, f"{prefix}_id", "left").select("movie_id", f"{prefix}_id", f"{prefix}_name")


def normalize_genres(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    return normalize_dimension(clean, "genres", "genre")


def normalize_companies(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    return normalize_dimension(clean, "production_companies", "company")


def catalog_ids(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("id").alias("movie_id"))


def keep_keyword_payloads(keywords: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """One keyword payload per catalog movie: most non-null elements, then the
    least element sequence (by id, then name).  Returns (movie_id, keywords)."""
    cleaned = (keywords.join(movie_ids.withColumnRenamed("movie_id", "id"), "id", "left_semi")
               .select(F.col("id").alias("movie_id"),
                       F.coalesce(F.filter("keywords", lambda e: e.isNotNull() & e["id"].isNotNull()),
                                  F.array()).alias("kw")))
    cleaned = cleaned.select(
        "movie_id", F.transform("kw", lambda e: F.struct(e["id"].alias("id"), e["name"].alias("name")))
        .alias("kw"))
    return keep_least(cleaned, "movie_id", [-F.size("kw"), F.col("kw")], ["kw"]) \
        .withColumnRenamed("kw", "keywords")


def normalize_keywords(keywords: DataFrame, movie_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyword table (id, name), bridge (movie_id, keyword_id)) of catalog movies."""
    return keywords_from_payloads(keep_keyword_payloads(keywords, movie_ids))


def keywords_from_payloads(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyword table and bridge from the kept (movie_id, keywords) payloads."""
    elements = kept.select("movie_id", F.explode("keywords").alias("e")).select(
        "movie_id", F.col("e.id").alias("dim_id"), F.col("e.name").alias("name"))
    dimension = dimension_names(elements).select(F.col("dim_id").alias("id"), "name")
    bridge = elements.select("movie_id", F.col("dim_id").alias("keyword_id")).distinct()
    return dimension, bridge
