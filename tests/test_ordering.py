"""Global numbering over rows whose other columns are wide."""

from __future__ import annotations

from cinerank.functions.text import search_key
from cinerank.sources.files import scan_csv, sink_csv


def test_text_keys_and_csv_keep_unusual_characters(spark, scratch):
    rows = spark.createDataFrame([("ΟΔΟΣ İ x \x85",), ("  pad ",)], "t string")
    assert [r[0] for r in rows.select(search_key("t")).collect()] == ["οδοσ i x \x85", "pad"]
    sink_csv(rows, f"{scratch}/csv")
    assert {r.t for r in scan_csv(spark, f"{scratch}/csv", rows.schema).collect()} == {r.t for r in rows.collect()}
