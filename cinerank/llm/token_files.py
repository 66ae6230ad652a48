"""Token ids in compact binary files: patched frame-of-reference blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.storage import sized, small
from cinerank.llm.tokenizing import encode
from cinerank.llm.words import chunks

BLOCK = 256
SEGMENT_BYTES = 4 << 20
SHARE_PACKED = 0.95
SEGMENT = ("shard int, segment int, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
           "minima binary, widths binary, starts binary, packed binary, "
           "exception_positions binary, exception_values binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Pack unsigned 32-bit ids in blocks of 256.

    A block keeps the ids' distances from its minimum, in as many bits as 95%
    of them need.  Longer distances are exceptions: their positions and values
    are listed apart.  ``starts`` holds each block's first byte in ``packed``,
    so that any block can be read alone.
    """
    n = len(ids)
    blocks = np.concatenate((ids, np.repeat(ids[-1:], -n % BLOCK))).astype(np.uint32).reshape(-1, BLOCK)
    minima = blocks.min(axis=1) if n else np.zeros(0, np.uint32)
    apart = blocks - minima[:, None]
    rank = int(BLOCK * SHARE_PACKED)
    typical = np.partition(apart, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    packed = np.zeros(starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        planes = [np.packbits((apart[rows] >> np.uint32(bit)) & np.uint32(1) != 0, axis=1) for bit in range(width)]
        packed[starts[rows][:, None] + np.arange(width * BLOCK // 8)] = np.concatenate(planes, axis=1)
    positions = np.flatnonzero((apart.astype(np.uint64) >> widths[:, None].astype(np.uint64)).reshape(-1))
    return {"minima": minima.tobytes(), "widths": widths.tobytes(), "starts": starts[:-1].tobytes(),
            "packed": packed.tobytes(), "exception_positions": positions.astype(np.int64).tobytes(),
            "exception_values": apart.reshape(-1)[positions].tobytes()}


def unpack(segment: dict[str, bytes], n: int, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a run of blocks (all by default) of a segment that holds ``n`` ids."""
    blocks = slice(first_block, last_block)
    minima = np.frombuffer(segment["minima"], np.uint32)[blocks]
    widths = np.frombuffer(segment["widths"], np.uint8)[blocks]
    starts = np.frombuffer(segment["starts"], np.int64)[blocks]
    packed = np.frombuffer(segment["packed"], np.uint8)
    apart = np.zeros((len(minima), BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        planes = packed[starts[rows][:, None] + np.arange(width * BLOCK // 8)].reshape(len(rows), width, BLOCK // 8)
        found = np.zeros((len(rows), BLOCK), dtype=np.uint32)
        for bit in range(width):
            found |= np.unpackbits(planes[:, bit], axis=1).astype(np.uint32) << np.uint32(bit)
        apart[rows] = found
    positions = np.frombuffer(segment["exception_positions"], np.int64) - first_block * BLOCK
    inside = (positions >= 0) & (positions < apart.size)
    apart.reshape(-1)[positions[inside]] = np.frombuffer(segment["exception_values"], np.uint32)[inside]
    return (apart + minima[:, None]).reshape(-1)[:n - first_block * BLOCK]


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        types = {"shard": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()),
                 "doc_tokens": pa.list_(pa.int64()), "n_ids": pa.int64()}
        for number, batch in enumerate(chunks(batches, size=SEGMENT_BYTES)):
            texts = [encode(tokenizer, t.as_py()) + end for t in batch.column("text")]
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            row = {"shard": batch.column("shard")[0].as_py(), "segment": number, "n_ids": len(ids),
                   "doc_ids": batch.column("doc_id").to_pylist(), "doc_tokens": [len(t) // 4 for t in texts]} | pack(ids)
            yield pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.binary())) for k, v in row.items()],
                                             names=list(row))
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all texts and write their ids to ``path`` in ascending doc_id order.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored.  ``end_id`` closes each document, so a null or empty text is that
    id alone.  Rows without doc_id come first; rows that share one are ordered by
    a hash of their texts.  Each file is a shard of consecutive documents, made
    of segments of about 4 MB of text whose blocks can be read alone.  Spark's
    commit of the files makes a retried task harmless.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    shards = docs.repartitionByRange(sized(spark), *order).sortWithinPartitions(*order)
    shards = shards.select("doc_id", "text", F.spark_partition_id().alias("shard"))
    shards.mapInArrow(_segments(tokenizer, end_id), SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            segment = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids = unpack(segment, segment["n_ids"]).astype("<u4")
            ends = np.cumsum([0, *segment["doc_tokens"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment["doc_ids"], pa.int64()), pa.array(ends[:-1] + segment["before"]),
                 pa.array(segment["doc_tokens"], pa.int64()),
                 pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Where a segment starts
    follows from the sizes of the segments before it: first within its shard,
    then over shards, one row each.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.sum("n").over(_before().orderBy("shard")).alias("shard_start"))
    sizes = segments.select("shard", "segment", F.sum("n_ids").over(
        _before("shard").orderBy("segment")).alias("segment_start"))
    starts = sizes.join(shards, "shard").select(
        "shard", "segment", (F.coalesce("shard_start", F.lit(0)) + F.coalesce("segment_start", F.lit(0))).alias("before"))
    return segments.join(small(starts), ["shard", "segment"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary")


def _before(*keys: str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
