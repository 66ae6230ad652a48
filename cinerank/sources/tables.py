"""Open the catalog, list and traffic tables as lazy DataFrames.

Tables are stored one Parquet dataset per name under a root folder.  Reads use
the declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinerank.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".parquet" if fmt == "parquet" else ""
    if "://" in root:
        return root.rstrip("/") + f"/{name}{suffix}"
    return os.path.join(root, f"{name}{suffix}")


def stream_path(root: str, name: str) -> str:
    """A path a file stream can watch for one table.

    A table stored as a single Parquet file is given as a one-item glob, since
    a file stream needs a folder or a glob; a folder is watched as it is.
    """
    path = table_path(root, name)
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, "{" + tail + "}")
    return path


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table by name; declared schema when the name is known."""
    path = table_path(root, name, fmt)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unknown table format {fmt!r}")


class Tables(dict):
    """Name to lazy DataFrame; a table is opened when first asked for."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        super().__init__()
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name, self.fmt)
        self[name] = df
        return df


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """A mapping of table name to lazy DataFrame under ``root``."""
    return Tables(spark, root, fmt)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class JdbcTables(dict):
    """Name to lazy JDBC read of ``schema.name``; a table is opened when first asked for."""

    def __init__(self, spark: SparkSession, url: str, schema: str | None = None,
                 properties: dict[str, str] | None = None):
        super().__init__()
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})

    def __missing__(self, name: str) -> DataFrame:
        from cinerank.sources.jdbc import quote_table, scan_jdbc

        df = scan_jdbc(self.spark, self.url, quote_table(self.schema, name), self.properties)
        self[name] = df
        return df


def load_jdbc_tables(spark: SparkSession, url: str, schema: str | None = None,
                     properties: dict[str, str] | None = None) -> JdbcTables:
    """A mapping of table name to lazy JDBC read, for the same jobs as Parquet folders."""
    return JdbcTables(spark, url, schema, properties)
