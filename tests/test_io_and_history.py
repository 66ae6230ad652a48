"""Round trips of the file formats, the catalog publish rules and run histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cinerank.plans import catalog_jobs
from cinerank.plans.context import Catalog
from cinerank.schemas import MOVIE, MOVIE_DETAILS
from cinerank.sources.files import scan_csv, scan_json_array, sink_csv, sink_json_array


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_json_array_round_trip_keeps_every_row(spark, sf_small, scratch):
    details = Catalog(spark, sf_small)["movie_details"]
    sink_json_array(details, f"{scratch}/json", max_records=7)
    files = [f for _, _, fs in os.walk(f"{scratch}/json") for f in fs if f.endswith(".txt")]
    assert len(files) >= details.count() // 7
    back = scan_json_array(spark, f"{scratch}/json", schema=MOVIE_DETAILS)
    cols = [f.name for f in MOVIE_DETAILS.fields]
    assert _multiset(back, cols) == _multiset(details, cols)


def test_json_array_writes_empty_objects_for_null_rows(spark, scratch):
    df = spark.createDataFrame([(None, None), (1, "Ёжик")], "id long, title string")
    sink_json_array(df, f"{scratch}/j", max_records=10)
    text = "".join(open(os.path.join(d, f), encoding="utf-8").read()
                   for d, _, fs in os.walk(f"{scratch}/j") for f in fs if f.endswith(".txt"))
    assert "{}" in text and "Ёжик" in text and text.startswith("[")


def test_csv_round_trip(spark, scratch):
    # Made-up rows with a quote, a comma, a line break and empty text.
    rows = [(1, 'He said "hi", then left', None, "line\nbreak", None, "en", dt.date(2024, 1, 2), 90, 1.5, 6.0, 10),
            (2, "", "tag", "o", "/p.jpg", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, MOVIE)
    sink_csv(df, f"{scratch}/csv")
    text = "".join(open(os.path.join(f"{scratch}/csv", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{scratch}/csv")) if f.endswith(".csv"))
    assert text.startswith("id,title,tagline,overview")
    assert '"He said ""hi"", then left"' in text
    back = scan_csv(spark, f"{scratch}/csv", schema=MOVIE, null_value="")
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_catalog_etl_rerun_gives_identical_tables(spark, sf_small, scratch):
    first = {r["table"]: r["rows"] for r in catalog_jobs.catalog_etl(spark, sf_small, f"{scratch}/etl").collect()}
    a = catalog_jobs.read_catalog_output(spark, f"{scratch}/etl")
    snap = {n: _multiset(df, df.columns) for n, df in a.items()}
    catalog_jobs.catalog_etl(spark, sf_small, f"{scratch}/etl")
    b = catalog_jobs.read_catalog_output(spark, f"{scratch}/etl")
    assert {n: _multiset(df, df.columns) for n, df in b.items()} == snap
    assert sorted(first) == sorted(catalog_jobs.CATALOG_TABLES)
    assert all(first[n] == len(snap[n]) for n in first)


def test_publish_twice_blocks_the_second_time(spark, sf_small, scratch):
    catalog_jobs.catalog_etl(spark, sf_small, f"{scratch}/etl")
    tables = catalog_jobs.read_catalog_output(spark, f"{scratch}/etl")
    first = catalog_jobs.publish_catalog_tables(spark, tables, f"{scratch}/store")
    assert {r["status"] for r in first.collect()} == {"appended"}
    assert [r["table"] for r in first.collect()] == catalog_jobs.PUBLISH_ORDER
    second = catalog_jobs.publish_catalog_tables(spark, tables, f"{scratch}/store")
    assert {(r["status"], r["rows"]) for r in second.collect()} == {("blocked", 0)}
    movie = catalog_jobs.read_store(spark, f"{scratch}/store")["movie"]
    assert movie.count() == tables["movie"].count()


def test_publish_blocks_orphans(spark, sf_small, scratch):
    catalog_jobs.catalog_etl(spark, sf_small, f"{scratch}/etl")
    tables = catalog_jobs.read_catalog_output(spark, f"{scratch}/etl")
    tables["movie"] = tables["movie"].limit(0)
    out = catalog_jobs.publish_catalog_tables(spark, tables, f"{scratch}/store")
    assert {r["status"] for r in out.collect()} == {"blocked"}
    assert catalog_jobs.read_store(spark, f"{scratch}/store") == {}


def _small_catalog(spark, movies, links):
    """Ten tables, empty but for movies (id, votes), one keyword and links of movies to it."""
    tables = {n: spark.createDataFrame([], ", ".join(f"{k} long" for k in dict.fromkeys(key + extra)))
              for n, key in catalog_jobs.TABLE_KEYS.items()
              for extra in [["person_id"] if n in ("cast", "crew") else []]}
    return tables | {"movie": spark.createDataFrame(movies, "id long, votes long"),
                     "keyword": spark.createDataFrame([(5,)], "id long"),
                     "keyword_movie": spark.createDataFrame(links, "movie_id long, keyword_id long")}


def test_a_publish_that_failed_part_way_can_be_repeated(spark, scratch):
    tables = _small_catalog(spark, [(1, 10)], [(1, 5)])
    broken = F.raise_error(F.lit("disk full")).cast("long")
    failing = tables | {"genre_movie": spark.range(1).select(F.col("id").alias("movie_id"), broken.alias("genre_id"))}
    with pytest.raises(Exception, match="disk full"):
        catalog_jobs.publish_catalog_tables(spark, failing, f"{scratch}/store")
    assert catalog_jobs.read_store(spark, f"{scratch}/store") == {}
    again = catalog_jobs.publish_catalog_tables(spark, tables, f"{scratch}/store")
    assert {r["status"] for r in again.collect()} == {"appended"}


def test_refresh_inserts_updates_and_deletes(spark, scratch):
    store = f"{scratch}/store"
    catalog_jobs.publish_catalog_tables(
        spark, _small_catalog(spark, [(1, 10), (2, None), (3, 30)], [(1, 5), (2, 5), (3, 5)]), store)
    newer = _small_catalog(spark, [(1, 11), (2, None), (4, 40)], [(2, 5), (4, 5)])
    got = {r["table"]: tuple(r)[1:] for r in catalog_jobs.refresh_catalog_tables(spark, newer, store).collect()}
    assert got["movie"] == (1, 1, 0, 4) and got["keyword_movie"] == (1, 0, 1, 3) and got["cast"] == (0, 0, 0, 0)
    after = catalog_jobs.read_store(spark, store)
    assert sorted(map(tuple, after["movie"].collect())) == [(1, 11), (2, None), (3, 30), (4, 40)]
    assert sorted(map(tuple, after["keyword_movie"].collect())) == [(2, 5), (3, 5), (4, 5)]
    same = catalog_jobs.refresh_catalog_tables(spark, newer, store).collect()
    assert all(tuple(r)[1:4] == (0, 0, 0) for r in same)


def _headers(spark, n):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, i)) for i in range(1, n + 1)],
                                 "run_id long, datetime_added timestamp_ntz")


def test_exported_movie_csv_reads_back(spark, sf_small, scratch):
    movies = catalog_jobs.export_movies_csv(spark, sf_small, f"{scratch}/exp")
    back = catalog_jobs.read_movies_csv(spark, f"{scratch}/exp/movies_csv")
    cols = movies.columns
    want = sorted((tuple(None if v == "" else v for v in r) for r in movies.collect()), key=repr)
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == want


def test_saved_text_models_are_reused(spark, sf_small, scratch):
    from cinerank.plans import text_jobs

    first = text_jobs.fit_text_models(spark, sf_small, f"{scratch}/models")
    rows = sorted(map(tuple, first.collect()))
    marker = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/models") for f in fs if f == "params.json"]
    stamps = {m: os.path.getmtime(m) for m in marker}
    again = text_jobs.fit_text_models(spark, sf_small, f"{scratch}/models")
    assert sorted(map(tuple, again.collect())) == rows
    assert {m: os.path.getmtime(m) for m in marker} == stamps
    assert {r[0] for r in rows} == {"content", "search"}
