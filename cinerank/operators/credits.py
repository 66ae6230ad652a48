"""Credits: cast, crew and person tables, leading actors and directors.

Credit payloads are nested arrays; exploding them with their position gives
natural keys (movie, credit kind, position), so no generated ids are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.catalog import asc_nulls_last, desc_nulls_last, keep_least

# Crew job label of a director in the translated catalog.
DIRECTOR_JOB = "Директор"
# Words put before a director's name in documents ("director filma" = film director).
DIRECTOR_PREFIX = "director filma"
# Word between an actor and the character ("играет" = plays).
ACTOR_VERB = "играет"
TOP_CAST = 3


def keep_credit_payloads(credits: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """One complete credits payload per catalog movie: the most cast plus crew
    elements, then the least cast person ids, then the least crew person ids."""
    complete = (credits.filter(F.col("cast").isNotNull() & F.col("crew").isNotNull())
                .join(movie_ids.withColumnRenamed("movie_id", "id"), "id", "left_semi")
                .withColumnRenamed("id", "movie_id"))
    order = [-(F.size("cast") + F.size("crew")),
             F.transform("cast", lambda e: e["id"]),
             F.transform("crew", lambda e: e["id"])]
    return keep_least(complete, "movie_id", order, ["cast", "crew"])


def credit_rows(kept: DataFrame) -> DataFrame:
    """(movie_id, credit, position, person_id, role, name, popularity, known_for_department)
    for every non-null element with a person id; position is 1-based."""
    def one(kind: str, role: str) -> DataFrame:
        return (kept.select("movie_id", F.posexplode(kind).alias("pos", "e"))
                .filter(F.col("e").isNotNull() & F.col("e.id").isNotNull())
                .select("movie_id", F.lit(kind).alias("credit"),
                        (F.col("pos") + 1).cast("int").alias("position"),
                        F.col("e.id").alias("person_id"), F.col(f"e.{role}").alias("role"),
                        F.col("e.name").alias("name"), F.col("e.popularity").alias("popularity"),
                        F.col("e.known_for_department").alias("known_for_department")))

    return one("cast", "character").unionByName(one("crew", "job"))


def person_table(rows: DataFrame) -> DataFrame:
    """One person per id: highest popularity, then least name, then least department."""
    order = [desc_nulls_last(F.col("popularity")), asc_nulls_last(F.col("name")),
             asc_nulls_last(F.col("known_for_department"))]
    return (keep_least(rows, "person_id", order, ["name", "popularity", "known_for_department"])
            .select(F.col("person_id").alias("id"), "name", "popularity", "known_for_department"))


def normalize_credits(credits: DataFrame, movie_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(credit rows (movie_id, credit, position, person_id, role), person table)."""
    rows = credit_rows(keep_credit_payloads(credits, movie_ids))
    credits_out = rows.select("movie_id", "credit", "position", "person_id", "role")
    return credits_out, person_table(rows)


def cast_table(credit_out: DataFrame) -> DataFrame:
    return (credit_out.filter(F.col("credit") == "cast")
            .select("movie_id", "position", "person_id", F.col("role").alias("character")))


def crew_table(credit_out: DataFrame) -> DataFrame:
    return (credit_out.filter(F.col("credit") == "crew")
            .select("movie_id", "position", "person_id", F.col("role").alias("job")))


def top_cast_per_movie(credit_out: DataFrame, person: DataFrame, top_n: int = TOP_CAST,
                       verb: str = ACTOR_VERB) -> DataFrame:
    """The ``top_n`` most popular cast rows per movie, with the actor phrase.

    One actor in two roles takes two places.  The rank filter sits next to its
    window, so Spark keeps only ``top_n`` rows per movie before the final sort.
    """
    people = person.select(F.col("id").alias("person_id"), "name", "popularity")
    cast = cast_table(credit_out).join(people, "person_id", "left")
    w = Window.partitionBy("movie_id").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("person_id").asc(), F.col("position").asc())
    ranked = cast.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select(
        "movie_id", F.col("rank").cast("int").alias("rank"), "person_id", "name", "character",
        "popularity", F.concat_ws(" ", F.col("name"), F.lit(verb), F.col("character")).alias("phrase"))


def movie_directors(credit_out: DataFrame, person: DataFrame, job: str = DIRECTOR_JOB,
                    prefix: str = DIRECTOR_PREFIX) -> DataFrame:
    """Director phrases per movie, numbered by person id then position."""
    people = person.select(F.col("id").alias("person_id"), "name")
    directors = (crew_table(credit_out).filter(F.col("job") == job)
                 .join(people, "person_id", "left"))
    w = Window.partitionBy("movie_id").orderBy("person_id", "position")
    return directors.select(
        "movie_id", F.row_number().over(w).cast("int").alias("ordinal"), "person_id", "name",
        F.concat_ws(" ", F.lit(prefix), F.col("name")).alias("phrase"))


def credit_cards(movies: DataFrame, credit_out: DataFrame, person: DataFrame) -> DataFrame:
    """Full cast and crew of every movie, each entry with its nested person.

    Cast and crew are aggregated separately and then joined, so a movie's cast
    and crew never multiply each other.
    """
    people = person.select(
        F.col("id").alias("person_id"),
        F.struct(F.col("id"), "name", "popularity", "known_for_department").alias("person"))
    entries = credit_out.join(people, "person_id", "left")

    def gather(kind: str, role: str) -> DataFrame:
        part = entries.filter(F.col("credit") == kind).groupBy("movie_id").agg(
            F.array_sort(F.collect_list(F.struct(
                F.col("position").cast("long").alias("id"), "person",
                F.col("role").alias(role)))).alias(kind))
        return part

    out = (movies.select(F.col("id").alias("movie_id"))
           .join(gather("crew", "job"), "movie_id", "left")
           .join(gather("cast", "character"), "movie_id", "left"))
    empty_crew = F.array().cast("array<struct<id:bigint,person:struct<id:bigint,name:string,"
                                "popularity:double,known_for_department:string>,job:string>>")
    empty_cast = F.array().cast("array<struct<id:bigint,person:struct<id:bigint,name:string,"
                                "popularity:double,known_for_department:string>,character:string>>")
    return out.select(F.col("movie_id").alias("id"),
                      F.coalesce("crew", empty_crew).alias("crew"),
                      F.coalesce("cast", empty_cast).alias("cast"))
