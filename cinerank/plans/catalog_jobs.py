"""Catalog ETL jobs: cleaning, normalizing, publishing and exporting the catalog.

Each function of ``(spark, root)`` reads the raw tables under ``root`` and
returns the job's result as a DataFrame.  Jobs that write take an output
folder; by default they write into a fresh folder inside the cluster's
shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog as cat
from cinerank.operators import credits as cr
from cinerank.operators.quality import repeated_keys
from cinerank.operators.resolve import lookup_payloads, resolve_titles
from cinerank.plans.context import Catalog
from cinerank.schemas import MOVIE, MOVIE_CREDITS, MOVIE_DETAILS, MOVIE_KEYWORDS
from cinerank.session import new_run_dir, read_marker, write_marker
from cinerank.sources.files import scan_csv, scan_json_array, sink_csv, sink_json_array

CATALOG_TABLES = ["movie", "genre", "company", "keyword", "person", "cast", "crew",
                  "keyword_movie", "genre_movie", "company_movie"]
# Order in which a publish appends tables: parents before children.
PUBLISH_ORDER = ["movie", "genre", "company", "keyword", "person", "cast", "crew",
                 "keyword_movie", "company_movie", "genre_movie"]
# Primary or unique key of each catalog table.
TABLE_KEYS = {"movie": ["id"], "genre": ["id"], "company": ["id"], "keyword": ["id"], "person": ["id"],
              "cast": ["movie_id", "position"], "crew": ["movie_id", "position"],
              "keyword_movie": ["movie_id", "keyword_id"], "genre_movie": ["movie_id", "genre_id"],
              "company_movie": ["movie_id", "company_id"]}
# Foreign keys: (child table, column, parent table).
TABLE_REFERENCES = [("cast", "movie_id", "movie"), ("cast", "person_id", "person"),
                    ("crew", "movie_id", "movie"), ("crew", "person_id", "person"),
                    ("keyword_movie", "movie_id", "movie"), ("keyword_movie", "keyword_id", "keyword"),
                    ("genre_movie", "movie_id", "movie"), ("genre_movie", "genre_id", "genre"),
                    ("company_movie", "movie_id", "movie"), ("company_movie", "company_id", "company")]


def catalog_tables(c: Catalog) -> dict[str, DataFrame]:
    """The ten normalized catalog tables as lazy plans."""
    genre, genre_movie = c.genres
    company, company_movie = c.companies
    keyword, keyword_movie = c.keywords
    return {
        "movie": c.movies,
        "genre": genre,
        "company": company,
        "keyword": keyword,
        "person": c.person,
        "cast": cr.cast_table(c.credit_rows),
        "crew": cr.crew_table(c.credit_rows),
        "keyword_movie": keyword_movie,
        "genre_movie": genre_movie,
        "company_movie": company_movie,
    }


def clean_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned movie payloads; the kept ids are written as a one-column list."""
    c = Catalog(spark, root)
    out_dir = out_dir or new_run_dir(spark, "clean-catalog")
    cleaned = c.clean  # before the ids, which then come from the same rows
    c.movie_ids.select(F.col("movie_id").alias("id")).write.parquet(f"{out_dir}/kept_ids")
    return cleaned


def language_stats(spark: SparkSession, root: str) -> DataFrame:
    return cat.language_stats(Catalog(spark, root)["movie_details"])


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    return cat.top_languages(Catalog(spark, root)["movie_details"])


def normalize_movies(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).movies


def _dimension_job(spark, root, which: str, prefix: str, out_dir: str | None) -> DataFrame:
    c = Catalog(spark, root)
    table, bridge = getattr(c, which)
    out_dir = out_dir or new_run_dir(spark, f"normalize-{which}")
    table.write.parquet(f"{out_dir}/{prefix}")
    bridge.write.parquet(f"{out_dir}/{prefix}_movie")
    return cat.dimension_with_names(spark.read.parquet(f"{out_dir}/{prefix}"),
                                    spark.read.parquet(f"{out_dir}/{prefix}_movie"), prefix)


def normalize_genres(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Genre bridge with names; writes the genre and genre_movie tables."""
    return _dimension_job(spark, root, "genres", "genre", out_dir)


def normalize_companies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Company bridge with names; writes the company and company_movie tables."""
    return _dimension_job(spark, root, "companies", "company", out_dir)


def normalize_keywords(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keyword bridge with names; writes the keyword and keyword_movie tables."""
    return _dimension_job(spark, root, "keywords", "keyword", out_dir)


def normalize_credits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(movie_id, credit, position, person_id, role) of the kept credit payloads.

    Writes the cast, crew and person tables.
    """
    c = Catalog(spark, root)
    out_dir = out_dir or new_run_dir(spark, "normalize-credits")
    tables = {"cast": cr.cast_table(c.credit_rows), "crew": cr.crew_table(c.credit_rows), "person": c.person}
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
    return c.credit_rows


def run_catalog_etl(spark: SparkSession, c: Catalog, out_dir: str) -> DataFrame:
    """Write the staged payloads, the kept ids and the ten tables, then mark the run done.

    The staged cleaned payloads are written first and everything downstream
    reads them back, which cuts the lineage: a lost executor recomputes from
    the staged table, not from the raw payloads.  Every attempt writes into its
    own folder, and ``_DONE`` is written last, naming the finished attempt, so a
    run that fails part way is never visible and a re-run replaces the output.
    """
    attempt = uuid.uuid4().hex[:12]
    base = f"{out_dir}/attempts/{attempt}"
    staged = f"{base}/staged/movie_details_clean"
    cat.clean_catalog(c["movie_details"]).write.parquet(staged)
    clean = spark.read.schema(MOVIE_DETAILS).parquet(staged)
    clean.select("id").write.parquet(f"{base}/staged/kept_ids")
    staged_catalog = Catalog(spark, tables=c.tables, stop_word_list=c.words)
    staged_catalog.use(clean=clean)
    counts = []
    for name, df in catalog_tables(staged_catalog).items():
        path = f"{base}/tables/{name}"
        df.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    write_marker(spark, f"{out_dir}/_DONE", attempt)
    return spark.createDataFrame(counts, "table string, rows bigint")


def catalog_etl(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(table, rows) of the ten written catalog tables."""
    out_dir = out_dir or new_run_dir(spark, "catalog-etl")
    return run_catalog_etl(spark, Catalog(spark, root), out_dir)


def finished_attempt(spark: SparkSession, out_dir: str) -> str:
    attempt = read_marker(spark, f"{out_dir}/_DONE")
    if not attempt:
        raise RuntimeError(f"no finished catalog run in {out_dir}")
    return f"{out_dir}/attempts/{attempt.strip()}"


def read_catalog_output(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The ten tables of the last finished catalog run in ``out_dir``."""
    base = finished_attempt(spark, out_dir)
    return {n: spark.read.parquet(f"{base}/tables/{n}") for n in CATALOG_TABLES}


def publish_check(tables: dict[str, DataFrame], published: dict[str, DataFrame]) -> DataFrame:
    """(table, problem, rows) for repeated keys and dangling references."""
    problems = []
    for name in CATALOG_TABLES:
        key = TABLE_KEYS[name]
        rows = tables[name].select(*key)
        if published.get(name) is not None:
            rows = rows.unionByName(published[name].select(*key))
        problems.append(repeated_keys(rows, name, key).select(
            "table", F.lit("repeated key").alias("problem"), F.col("copies").alias("rows")))
    for child, column, parent in TABLE_REFERENCES:
        parents = tables[parent].select(F.col("id").alias(column))
        if published.get(parent) is not None:
            parents = parents.unionByName(published[parent].select(F.col("id").alias(column)))
        orphans = tables[child].select(column).join(parents.distinct(), column, "left_anti")
        problems.append(orphans.agg(F.count(F.lit(1)).alias("rows"))
                        .filter(F.col("rows") > 0)
                        .select(F.lit(child).alias("table"),
                                F.lit(f"{column} without {parent}").alias("problem"), "rows"))
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out


def _stored(spark: SparkSession, store: str, without: list[str] | None = None) -> list[str]:
    """The store's entries, ``part/table`` each, except those of some tables."""
    words = (read_marker(spark, f"{store}/_PARTS") or "").split()
    # Older stores name only the part, which then holds all ten tables.
    entries = [e for w in words for e in ([w] if "/" in w else [f"{w}/{n}" for n in CATALOG_TABLES])]
    return [e for e in entries if e.split("/")[1] not in (without or [])]


def set_stored(spark: SparkSession, store: str, part: str, names: list[str], replace: bool = True) -> None:
    """Make a written part's tables visible, instead of or beside the store's present ones."""
    kept = _stored(spark, store, names if replace else None)
    write_marker(spark, f"{store}/_PARTS", " ".join([*kept, *[f"{part}/{n}" for n in names]]))


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of a catalog store; an empty mapping when nothing is published.

    A store lists, for each table, the folders that hold its rows.  A change to
    the store writes folders of its own and then names them in the list, so one
    that fails on the way is never seen and can be repeated.
    """
    found: dict[str, DataFrame] = {}
    for entry in _stored(spark, store):
        name = entry.split("/")[1]
        rows = spark.read.parquet(f"{store}/{entry}").drop("change")
        found[name] = found[name].unionByName(rows) if name in found else rows
    return found


def publish_catalog_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Append the ten tables to the store, parents first, unless a check fails.

    Returns (table, rows, status).  When any key repeats (within the input or
    against published rows) or a child row has no parent, nothing is appended
    and the problems are written to a new folder in ``store/_blocked``.
    """
    problems = publish_check(tables, read_store(spark, store))
    attempt = uuid.uuid4().hex
    if not problems.isEmpty():
        problems.write.parquet(f"{store}/_blocked/{attempt}")
        return spark.createDataFrame([(n, 0, "blocked") for n in PUBLISH_ORDER],
                                     "table string, rows bigint, status string")
    counts = []
    for name in PUBLISH_ORDER:
        tables[name].write.parquet(f"{store}/{attempt}/{name}")
        counts.append((name, spark.read.parquet(f"{store}/{attempt}/{name}").count(), "appended"))
    set_stored(spark, store, attempt, PUBLISH_ORDER, replace=False)
    return spark.createDataFrame(counts, "table string, rows bigint, status string")


def _refreshed(old: DataFrame, new: DataFrame, key: list[str], movies: DataFrame) -> DataFrame:
    """The rows of a table after a refresh; ``change`` says inserted, updated or kept."""
    columns = new.columns
    both = (old.select(*key, F.struct(*columns).alias("_old"))
            .join(new.select(*key, F.struct(*columns).alias("_new")), key, "full"))
    if "movie_id" in key:  # the newer fetch lists all credits and links of its movies
        gone = both.filter("_new IS NULL").join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
        both = both.filter("_new IS NOT NULL").unionByName(gone)
    change = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNull() | F.col("_old").eqNullSafe(F.col("_new")), "kept").otherwise("updated"))
    return both.select(F.coalesce("_new", "_old").alias("_row"), change.alias("change")).select("_row.*", "change")


def refresh_catalog_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Bring a catalog store up to date with the ten tables of a newer fetch.

    Returns (table, inserted, updated, deleted, rows).  New keys are inserted
    and known keys take the newer row.  Credits and links that the newer fetch
    no longer has are deleted if it has their movie; all other rows stay.
    """
    published, attempt, counts = read_store(spark, store), uuid.uuid4().hex, []
    for name in PUBLISH_ORDER:
        old = published.get(name, tables[name].limit(0))
        path = f"{store}/{attempt}/{name}"
        _refreshed(old, tables[name], TABLE_KEYS[name], tables["movie"]).write.parquet(path)
        done = spark.read.parquet(path).agg(
            F.count_if(F.col("change") == "inserted"), F.count_if(F.col("change") == "updated"), F.count(F.lit(1))).first()
        inserted, updated, rows = done
        counts.append((name, inserted, updated, old.count() - (rows - inserted), rows))
    set_stored(spark, store, attempt, PUBLISH_ORDER)
    return spark.createDataFrame(counts, "table string, inserted bigint, updated bigint, deleted bigint, rows bigint")


def publish_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the catalog ETL, then publish its ten tables to a new store."""
    out_dir = out_dir or new_run_dir(spark, "publish-catalog")
    run_catalog_etl(spark, Catalog(spark, root), f"{out_dir}/etl")
    tables = read_catalog_output(spark, f"{out_dir}/etl")
    return publish_catalog_tables(spark, tables, f"{out_dir}/store")


def export_movies_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The catalog's movie table, unchanged, after writing it as CSV with a header.

    The files read back with :func:`read_movies_csv` give the same rows, except
    that empty strings come back as nulls.
    """
    out_dir = out_dir or new_run_dir(spark, "export-movies")
    movies = Catalog(spark, root).movies
    sink_csv(movies, f"{out_dir}/movies_csv", mode="errorifexists")
    return movies


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a movie table exported by :func:`export_movies_csv`."""
    return scan_csv(spark, path, schema=MOVIE, null_value="")


def export_payload_json(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_records: int = 10000) -> DataFrame:
    """Movie detail payloads written as bounded JSON array files and read back."""
    out_dir = out_dir or new_run_dir(spark, "export-payloads")
    details = Catalog(spark, root)["movie_details"]
    sink_json_array(details, f"{out_dir}/movie_details_json", max_records=max_records, mode="errorifexists")
    return scan_json_array(spark, f"{out_dir}/movie_details_json", schema=MOVIE_DETAILS)


def fetch_payloads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keyword and credit payloads of the movies that survive cleaning.

    The requested ids are read from the written kept-id list; payloads are
    written as JSON arrays, an empty object for each miss.
    """
    out_dir = out_dir or new_run_dir(spark, "fetch-payloads")
    c = Catalog(spark, root)
    c.movie_ids.select(F.col("movie_id").alias("id")).write.parquet(f"{out_dir}/kept_ids")
    ids = spark.read.parquet(f"{out_dir}/kept_ids").select(F.col("id").alias("requested_id"))
    found = lookup_payloads(ids, c["movie_keywords"], c["movie_credits"])
    found.write.parquet(f"{out_dir}/payloads")
    found = spark.read.parquet(f"{out_dir}/payloads")
    kw = found.select(F.when(F.col("keywords").isNotNull(), F.col("requested_id")).alias("id"),
                      "keywords")
    credits = found.select(F.when(F.col("cast").isNotNull() | F.col("crew").isNotNull(),
                                  F.col("requested_id")).alias("id"), "cast", "crew")
    sink_json_array(kw, f"{out_dir}/keywords_json", mode="errorifexists")
    sink_json_array(credits, f"{out_dir}/credits_json", mode="errorifexists")
    return found


def read_keyword_payloads(spark: SparkSession, path: str) -> DataFrame:
    return scan_json_array(spark, path, schema=MOVIE_KEYWORDS)


def read_credit_payloads(spark: SparkSession, path: str) -> DataFrame:
    return scan_json_array(spark, path, schema=MOVIE_CREDITS)


def read_title_list(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, name, date) from a CSV title list with a header line (name, date).

    Line numbers follow the file order (the header is line 1); a title with a
    line break inside counts as one line.
    """
    from cinerank.operators.ordering import global_row_number

    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .schema("name string, date string").csv(path).withColumn("_file", F.input_file_name())
           .withColumn("_seq", F.monotonically_increasing_id()))
    numbered = global_row_number(raw, ["_file", "_seq"], "line_no")
    return numbered.select((F.col("line_no") + 1).cast("long").alias("line_no"), "name", "date")


def resolve_title_ids(spark: SparkSession, root: str, titles_csv: str, out_dir: str | None = None) -> DataFrame:
    """(line_no, movie_id) of a CSV title list (name, date); also written as CSV (id, NULL when unresolved)."""
    out_dir = out_dir or new_run_dir(spark, "resolve-titles")
    resolved = resolve_titles(read_title_list(spark, titles_csv), Catalog(spark, root)["movie_details"])
    resolved.write.parquet(f"{out_dir}/resolved")
    resolved = spark.read.parquet(f"{out_dir}/resolved")
    sink_csv(resolved.orderBy("line_no").select(F.col("movie_id").alias("id")),
             f"{out_dir}/ids_csv", null_value="NULL", mode="errorifexists")
    return resolved
