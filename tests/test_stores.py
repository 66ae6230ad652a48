"""Loading delivered payloads, deleting from a store, and refreshing stored neighbour lists, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from cinerank.plans.catalog_jobs import CATALOG_TABLES, read_store, read_title_list, refresh_catalog_tables
from cinerank.plans.context import Catalog
from cinerank.schemas import  MOVIE_KEYWORDS
from cinerank.session import read_marker, write_marker
from cinerank.sources.files import parse_json_lines, scan_json_lines, sink_csv, sink_json_lines
from cinerank.streaming.trending import run_trending

NOW = dt.datetime(2025, 1, 1)


def test_json_lines_round_trip(spark, scratch):
    rows = [(1, [(5, "a\nb \r"), None, (None, "")]), (2, []), (3, None), (None, None)]
    df = spark.createDataFrame(rows, MOVIE_KEYWORDS)
    sink_json_lines(df, f"{scratch}/lines")
    assert sorted(map(str, scan_json_lines(spark, f"{scratch}/lines", MOVIE_KEYWORDS).collect())) == sorted(map(str, df.collect()))
    read = parse_json_lines(spark, f"{scratch}/lines", MOVIE_KEYWORDS)
    assert sorted(map(str, read.filter("state = 'loaded'").select("record.*").collect())) == sorted(map(str, df.limit(3).collect()))
    assert read.filter("state = 'empty'").count() == 1


def test_title_lists_may_hold_line_breaks(spark, scratch):
    titles = [("first", "2001"), ("two\nlines", "2002"), ('with "quotes", too', None), ("last", "2004")]
    sink_csv(spark.createDataFrame(titles, "name string, date string").coalesce(1), f"{scratch}/titles")
    read = read_title_list(spark, f"{scratch}/titles").orderBy("line_no").collect()
    assert [tuple(r) for r in read] == [(i + 2, *t) for i, t in enumerate(titles)]


def _tables(spark):
    bridges = {f"{n}_movie": spark.createDataFrame([(1, 10)], f"movie_id long, {n}_id long") for n in ("keyword", "genre", "company")}
    names = {n: spark.createDataFrame([(10, "a"), (11, "b")], "id long, name string") for n in ("keyword", "genre", "company", "person")}
    credits = {"cast": "character", "crew": "job"}
    return {"movie": spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id long, title string"), **names, **bridges,
            **{n: spark.createDataFrame([(1, 1, 10, "r")], f"movie_id long, position int, person_id long, {c} string")
               for n, c in credits.items()}}


def test_stores_that_name_whole_parts_can_be_read(spark, scratch):
    for name, df in _tables(spark).items():
        df.coalesce(1).write.parquet(f"{scratch}/part/{name}")
    write_marker(spark, f"{scratch}/_PARTS", "part")
    assert set(read_store(spark, scratch)) == set(CATALOG_TABLES)


def catalog_idf(spark, store):
    model = read_marker(spark, f"{store}/_CURRENT").split()[0]
    return spark.read.parquet(f"{store}/{model}/idf")


def test_trending_does_not_depend_on_batches(spark, sf_small, scratch):
    changes = Catalog(spark, sf_small)["list_changes"]
    changes.repartition(3).write.parquet(f"{scratch}/changes")
    ids = changes.select("movie_id").filter("movie_id % 2 = 1").distinct()

    def run(files, work):
        stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", files).parquet(f"{scratch}/changes")
        return {tuple(r) for r in run_trending(spark, stream, ids, f"{scratch}/{work}").collect()}

    assert run(1, "one") == run(10, "all") != set()
    assert run(1, "one") == run(10, "all")  # a restart finds nothing new
