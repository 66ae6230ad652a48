"""JDBC reader and writer for the relational store the services read.

A JDBC scan without bounds runs as one task; giving a numeric partition column
and its range splits the scan into ``num_partitions`` parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_table(schema: str | None, table: str) -> str:
    """Schema-qualified, double-quoted table name."""
    quoted = '"' + table.replace('"', '""') + '"'
    if schema:
        return '"' + schema.replace('"', '""') + '".' + quoted
    return quoted


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one whole table, split into range queries when a partition column is given."""
    props = dict(properties or {})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              mode: str = "append", batch_size: int = 10000) -> None:
    """Append a DataFrame to a table, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
