"""Catalog and user views: movie cards, title search and list pages.

Views take tables of keys (all movies, all search texts, all users) where a
service would take one key, and page every key in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import search_key
from cinerank.operators.ordering import global_row_number, keyed_row_number, page_of
from cinerank.operators.substrings import containing, substring_index
from cinerank.schemas import LIST_NAMES

PAGE_SIZE = 10

_GENRE_ARRAY = "array<struct<genre:struct<id:bigint,name:string>>>"
_COMPANY_ARRAY = "array<struct<company:struct<id:bigint,name:string>>>"


def _nested(bridge: DataFrame, dimension: DataFrame, prefix: str, wrapper: str) -> DataFrame:
    named = dimension.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias("_name"))
    return (bridge.join(named, f"{prefix}_id", "left")
            .groupBy("movie_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(f"{prefix}_id").alias("id"),
                                                      F.col("_name").alias("name")))).alias("_d"))
            .select("movie_id", F.transform("_d", lambda d: F.struct(d.alias(wrapper))).alias(wrapper + "s")))


def cards(movies: DataFrame, genres: tuple[DataFrame, DataFrame],
          companies: tuple[DataFrame, DataFrame]) -> DataFrame:
    """One card per movie with nested genres and companies."""
    genre_table, genre_bridge = genres
    company_table, company_bridge = companies
    g = _nested(genre_bridge, genre_table, "genre", "genre")
    c = _nested(company_bridge, company_table, "company", "company")
    joined = (movies.withColumnRenamed("id", "movie_id")
              .join(g, "movie_id", "left").join(c, "movie_id", "left"))
    return joined.select(
        F.col("movie_id").alias("id"), "title", "tagline", "overview", "vote_average",
        "release_date", "poster_path",
        F.coalesce("genres", F.array().cast(_GENRE_ARRAY)).alias("genres"),
        F.coalesce("companys", F.array().cast(_COMPANY_ARRAY)).alias("companies"))


def movie_cards(movies: DataFrame, genres: tuple[DataFrame, DataFrame],
                companies: tuple[DataFrame, DataFrame], page_size: int = PAGE_SIZE) -> DataFrame:
    """All movies' cards, numbered by id and paged."""
    found = cards(movies, genres, companies)
    return (found.join(global_row_number(movies.select("id"), ["id"]), "id")
            .select("position", page_of(F.col("position"), page_size).alias("page"), *found.columns))


def requested_cards(requests: DataFrame, movies: DataFrame, genres: tuple[DataFrame, DataFrame],
                    companies: tuple[DataFrame, DataFrame], page_size: int = PAGE_SIZE) -> DataFrame:
    """The cards each request's ``movie_ids`` list asks for, numbered by id within the request and paged.

    An id repeated in a list counts once; ids outside ``movies`` take no position.
    """
    wanted = requests.select("request_id", F.explode(F.array_distinct("movie_ids")).alias("id"))
    known = wanted.join(movies.select("id"), "id", "left_semi")
    found = cards(movies, genres, companies)
    position = F.row_number().over(Window.partitionBy("request_id").orderBy("id")).cast("int")
    return (known.withColumn("position", position).join(found, "id")
            .select("request_id", "position", page_of(F.col("position"), page_size).alias("page"), *found.columns))


def cards_for(cards: DataFrame, requests: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """The cards of a table of requested movie ids (one card per requested id found)."""
    wanted = requests.select(F.col(id_col).alias("id")).distinct()
    return cards.join(wanted, "id", "left_semi")


def title_index(movies: DataFrame) -> DataFrame:
    """The movies' lower-cased, edge-stripped titles, in blocks for :func:`search_by_title`."""
    return substring_index(movies.select("id", search_key("title").alias("title")), "id", "title")


def search_by_title(requests: DataFrame, titles: DataFrame, page_size: int = PAGE_SIZE,
                    text_col: str = "name", id_col: str = "line_no") -> DataFrame:
    """(line_no, rank, movie_id): the first page of catalog movies whose normalized
    title contains the normalized text literally, smallest ids first.

    Each distinct text is searched once; a blank one has no rows.
    """
    texts = requests.select(id_col, search_key(text_col).alias("_text")).filter("_text IS NOT NULL")
    matches = containing(texts, titles, "_text", page_size).withColumnRenamed("id", "movie_id")
    w = Window.partitionBy("_text").orderBy("movie_id")
    page = matches.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= page_size)
    return texts.join(page, "_text").select(id_col, "rank", "movie_id")


def user_list_pages(lists: dict[str, DataFrame], movie_ids: DataFrame,
                    page_size: int = PAGE_SIZE) -> DataFrame:
    """Every user's five lists of catalog movies in display order, numbered and paged.

    Entries are ordered by (datetime_added, movie_id); movies outside the
    catalog are left out and take no position.
    """
    parts = []
    for name in LIST_NAMES:
        df = lists[name].join(movie_ids, "movie_id", "left_semi")
        parts.append(df.select(
            "user_id", F.lit(name).alias("list_name"), "movie_id", "datetime_added",
            (F.col("rating") if name == "ratings" else F.lit(None)).cast("int").alias("rating"),
            *[(F.col(c) if name == "reviews" else F.lit(None)).cast("string").alias(c)
              for c in ("title", "type_review", "review")]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Numbered per day segment plus the counts of earlier days, so one very
    # active user is spread over many tasks.
    numbered = keyed_row_number(rows, ["user_id", "list_name"], ["datetime_added", "movie_id"],
                                F.to_date("datetime_added"))
    return numbered.select("user_id", "list_name", "position",
                           page_of(F.col("position"), page_size).alias("page"),
                           "movie_id", "datetime_added", "rating", "title", "type_review", "review")
