"""Shards of related documents: texts with like words are dealt to the same shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import chunks, mixed, word_hashes

WIDTH = 512
SAMPLED_TEXTS = 8_000
MOST_GROUPS = 4_096
SAMPLED_PER_GROUP = 16
_VECTOR = "size long, vector binary"


def content_vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """One row per text: the rarity of its words, added up in hashed columns with hashed signs.

    ``rarity`` has one whole number per hashed term.  Sums of whole numbers do
    not depend on their order, so a task that runs again deals texts as before.
    """
    words, first = word_hashes(texts)
    terms = words % np.uint64(len(rarity))
    hashes = mixed(np.arange(1, len(rarity) + 1, dtype=np.uint64))
    columns = (hashes % np.uint64(WIDTH)).astype(np.int64)
    signed = np.where(hashes >> np.uint64(63), rarity, -rarity).astype(np.float64)
    owners = np.repeat(np.arange(len(texts), dtype=np.int64) * WIDTH, np.diff(first))
    return np.bincount(owners + columns[terms], signed[terms], len(texts) * WIDTH).reshape(len(texts), WIDTH)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def centres(vectors: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Directions of up to ``count`` groups: the largest group is halved until there are enough or all are alike."""
    vectors = _directions(vectors).astype(np.float32)
    open_groups, done = [np.arange(len(vectors))], []
    while open_groups and len(open_groups) + len(done) < count:
        group = open_groups.pop(int(np.argmax([sizes[g].sum() for g in open_groups])))
        own = vectors[group]
        one = own[np.argmin(own @ own.sum(axis=0))]
        pair = np.stack([one, own[np.argmin(own @ one)]])
        for _ in range(8):
            side = (own @ (pair[0] - pair[1])) > 0
            if side.all() or not side.any():
                break
            pair = _directions(np.stack([own[side].sum(axis=0), own[~side].sum(axis=0)]))
        if side.all() or not side.any():
            done.append(group)
        else:
            open_groups += [group[side], group[~side]]
    return np.rint(1000 * _directions(np.stack([vectors[g].sum(axis=0) for g in open_groups + done]))).astype(np.float64)


@dataclass
class Dealing:
    """Groups of like texts and their shards; a group larger than a shard has several."""

    rarity: np.ndarray
    centres: np.ndarray
    shards: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rarity: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, count: int) -> Dealing:
        found = centres(vectors, sizes, min(count, MOST_GROUPS))
        held = np.bincount((vectors @ found.T).argmax(axis=1), sizes, len(found))
        shards = np.maximum(1, np.rint(count * held / max(1, sizes.sum()))).astype(np.int64)
        return cls(rarity, found, shards, np.cumsum(shards) - shards)

    @property
    def count(self) -> int:
        return int(self.shards.sum())

    def shard(self, texts: pa.Array, salts: np.ndarray) -> np.ndarray:
        vectors = content_vectors(texts, self.rarity)
        group = (vectors @ self.centres.T).argmax(axis=1)
        return np.where(vectors.any(axis=1), self.starts[group] + salts % self.shards[group], salts % self.count)


def _sampled(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            vectors = content_vectors(batch.column("text"), rarity.value).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                                              pa.array([v.tobytes() for v in vectors], pa.binary())], names=["size", "vector"])
    return run


def _dealt(dealing):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            shards = dealing.value.shard(batch.column("text"), batch.column("salt").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(shards, pa.int32())],
                                             names=["doc_id", "text", "shard"])
    return run


def deal_by_content(documents: DataFrame, rarity: np.ndarray, total: int, count: int) -> DataFrame:
    """Deal ``doc_id`` and ``text`` to about ``count`` partitions of like size, related texts together.

    ``rarity`` weighs each hashed term and ``total`` is the number of
    documents.  The groups are found on a sample.  The result also has
    ``shard``, the number of the partition.
    """
    context = documents.sparkSession.sparkContext
    rarity = np.rint(16 * rarity).astype(np.int64)
    salted = documents.withColumn("salt", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))
    if count == 1:
        return documents.withColumn("shard", F.lit(0)).repartition(1)
    step = max(1, total // max(SAMPLED_TEXTS, SAMPLED_PER_GROUP * min(count, MOST_GROUPS)))
    sample = salted.where(F.col("salt") % step == 0).select("text").mapInArrow(
        _sampled(context.broadcast(rarity)), _VECTOR).collect()
    vectors = np.array([np.frombuffer(r.vector, np.float32) for r in sample]).reshape(len(sample), WIDTH)
    if not vectors.any():
        return documents.repartition(count, F.xxhash64("doc_id", "text")).withColumn("shard", F.spark_partition_id())
    dealing = Dealing.of(rarity, vectors, np.array([r.size for r in sample]), count)
    dealt = salted.mapInArrow(_dealt(context.broadcast(dealing)), "doc_id long, text string, shard int")
    return dealt.repartitionById(dealing.count, F.col("shard"))
