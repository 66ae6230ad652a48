"""Helpers for written tables, partition counts, checked broadcasts and sums of count vectors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import new_run_dir


def written(df: DataFrame, label: str, *partitions: str) -> DataFrame:
    """Write a frame as Parquet under the shared checkpoint folder, by ``partitions`` if given, and read it back.

    A lost executor then re-reads files instead of recomputing what led to them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_buckets(df: DataFrame, key: str, label: str) -> DataFrame:
    """Write a frame as files that are bucketed and sorted by ``key``, so that joins on it move none of its rows.

    The table's name is forgotten at once; its files stay under the shared checkpoint folder.
    """
    spark = df.sparkSession
    buckets, name = sized(spark), f"{label.replace('-', '_')}_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", new_run_dir(spark, label)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def sized(spark, input_partitions: int = 0) -> int:
    """Partitions for an explicit repartitioning: the session's shuffle partitions, or more for a wider input."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_partitions)


BROADCAST_ROWS = 500_000


def small(df: DataFrame) -> DataFrame:
    """Mark a table of a few short columns for broadcast if it has at most 500,000 rows, and leave it as it is otherwise."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


VECTORS = "part int, counts binary"


def summed_vectors(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Add up vectors of 64-bit counts by ``part``; the parts' number and sizes must not depend on the data.

    Each part's vectors stream through one task, which holds one sum.
    """
    rows = vectors.repartition(64, "part").mapInArrow(_summed, VECTORS).collect()
    return {r.part: np.frombuffer(r.counts, dtype=np.int64) for r in rows}


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
    yield vector_rows(sums)


def vector_rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()),
                                      pa.array([p.astype(np.int64).tobytes() for p in parts.values()], pa.binary())],
                                     names=["part", "counts"])
