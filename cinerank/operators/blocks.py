"""Blocks of rows, each held in one value, so that every two blocks can meet without a copy of either being shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [batch for batch in batches if batch.num_rows]
    if found:
        table = pa.Table.from_batches(found).sort_by("id").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block"])


def filed(rows: DataFrame, parts: int) -> DataFrame:
    """Deal rows by their ``id`` to ``parts`` blocks: one ``block`` per partition, its rows in ascending order of ids."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    return rows.repartitionById(parts, part).mapInArrow(_filed, "block binary")


def every_two(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right): each block of one side with each of the other.

    A task reads its two blocks from where they were written, so both sides should be.
    """
    return left.select(F.col("block").alias("left")).hint("shuffle_replicate_nl").crossJoin(
        right.select(F.col("block").alias("right")))


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The rows of both blocks of each pair."""
    for batch in batches:
        for pair in zip(batch.column("left"), batch.column("right"), strict=True):
            left, right = (pa.ipc.open_stream(block.as_buffer()).read_all().combine_chunks() for block in pair)
            yield left, right
