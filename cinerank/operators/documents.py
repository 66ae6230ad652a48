"""One text document per catalog movie, for the content and the search model.

The content document joins title, tagline, overview, the leading actors'
phrases and the director phrases.  The search document adds the movie's
keywords (ids by default, names on request).  Per-movie lists are aggregated
before they are joined to movies, so cast and crew never fan out each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordered_phrases(df: DataFrame, order_col: str, name: str) -> DataFrame:
    return (df.groupBy("movie_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order_col), F.col("phrase")))).alias("_p"))
            .select("movie_id", F.transform("_p", lambda x: x["phrase"]).alias(name)))


def content_documents(movies: DataFrame, top_cast: DataFrame, directors: DataFrame) -> DataFrame:
    """(movie_id, text): title, tagline, overview, actor phrases by rank, director
    phrases by ordinal, joined by single spaces, nulls skipped."""
    actors = _ordered_phrases(top_cast, "rank", "actors")
    heads = _ordered_phrases(directors, "ordinal", "directors")
    docs = (movies.select(F.col("id").alias("movie_id"), "title", "tagline", "overview")
            .join(actors, "movie_id", "left")
            .join(heads, "movie_id", "left"))
    return docs.select("movie_id", F.concat_ws(" ", "title", "tagline", "overview",
                                               "actors", "directors").alias("text"))


def search_documents(content_docs: DataFrame, keyword_bridge: DataFrame,
                     keyword_table: DataFrame | None = None, keyword_field: str = "id") -> DataFrame:
    """(movie_id, text): the content text followed by the movie's keywords in id order.

    ``keyword_field='id'`` writes keyword ids as decimal numbers; ``'name'`` writes
    the keyword dimension's names (which needs ``keyword_table``).
    """
    links = keyword_bridge.select("movie_id", "keyword_id")
    if keyword_field == "name":
        if keyword_table is None:
            raise ValueError("keyword names need the keyword table")
        names = keyword_table.select(F.col("id").alias("keyword_id"), F.col("name").alias("word"))
        links = links.join(names, "keyword_id", "left")
    elif keyword_field == "id":
        links = links.withColumn("word", F.col("keyword_id").cast("string"))
    else:
        raise ValueError(f"keyword_field must be 'id' or 'name', not {keyword_field!r}")
    words = (links.groupBy("movie_id")
             .agg(F.array_sort(F.collect_list(F.struct("keyword_id", "word"))).alias("_k"))
             .select("movie_id", F.transform("_k", lambda x: x["word"]).alias("keywords")))
    return (content_docs.join(words, "movie_id", "left")
            .select("movie_id", F.concat_ws(" ", "text", "keywords").alias("text")))
