"""Readers and writers: Parquet tables, JSON arrays and lines, CSV and JDBC."""

from cinerank.sources.tables import load_tables, read_table, write_table
from cinerank.sources.files import (
    scan_csv,
    scan_json_array,
    scan_json_lines,
    sink_csv,
    sink_json_array,
    sink_json_lines,
)
from cinerank.sources.jdbc import scan_jdbc, sink_jdbc

__all__ = [
    "load_tables", "read_table", "write_table",
    "scan_csv", "scan_json_array", "scan_json_lines",
    "sink_csv", "sink_json_array", "sink_json_lines",
    "scan_jdbc", "sink_jdbc",
]
