"""Declared schemas of the raw payloads, the catalog tables and the user lists.

Schemas are always declared, never inferred: one error-shaped record in an
inferred JSON read adds columns and changes every row's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("logo_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])
GENRE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
KEYWORD = GENRE

MOVIE_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("production_companies", T.ArrayType(COMPANY)),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("release_date", T.DateType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()),
])

MOVIE_KEYWORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("keywords", T.ArrayType(KEYWORD)),
])

CAST_MEMBER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("character", T.StringType()),
])
CREW_MEMBER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("known_for_department", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("job", T.StringType()),
])
MOVIE_CREDITS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cast", T.ArrayType(CAST_MEMBER)),
    T.StructField("crew", T.ArrayType(CREW_MEMBER)),
])

# The 11 scalar columns of the catalog's movie table, in payload order.
MOVIE_COLUMNS = ["id", "title", "tagline", "overview", "poster_path", "original_language",
                 "release_date", "runtime", "popularity", "vote_average", "vote_count"]
MOVIE = T.StructType([f for f in MOVIE_DETAILS.fields if f.name in MOVIE_COLUMNS])

VIEWERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latest_activity", T.TimestampNTZType()),
])

PLAIN_LIST = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("datetime_added", T.TimestampNTZType()),
])
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("datetime_added", T.TimestampNTZType()),
    T.StructField("latest_change", T.TimestampNTZType()),
])
REVIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("type_review", T.StringType()),
    T.StructField("datetime_added", T.TimestampNTZType()),
    T.StructField("latest_change", T.TimestampNTZType()),
])

LIST_SCHEMAS = {
    "watched": PLAIN_LIST,
    "watchlist": PLAIN_LIST,
    "dislikes": PLAIN_LIST,
    "ratings": RATINGS,
    "reviews": REVIEWS,
}
LIST_NAMES = list(LIST_SCHEMAS)

LIST_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("type_review", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("input_search", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TITLE_REQUESTS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
])

CARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("movie_ids", T.ArrayType(T.LongType())),
    T.StructField("requested_at", T.TimestampNTZType()),
])

LEMMAS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TABLE_SCHEMAS = {
    "movie_details": MOVIE_DETAILS,
    "movie_keywords": MOVIE_KEYWORDS,
    "movie_credits": MOVIE_CREDITS,
    "viewers": VIEWERS,
    **LIST_SCHEMAS,
    "list_changes": LIST_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "title_requests": TITLE_REQUESTS,
    "card_requests": CARD_REQUESTS,
    "lemmas": LEMMAS,
}
