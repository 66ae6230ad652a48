"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.storage import sized, small, written
from cinerank.llm.words import chunks, mixed, shingle_sets, word_hashes

ROWS = 6
MISSED = 1e-4
BLOCK_SHINGLES = 100_000


def bands_for(percent: int) -> int:
    """Bands of six minima so that a pair at the threshold shares none with a chance of at most 1 in 10,000."""
    return int(np.ceil(np.log(MISSED) / np.log1p(-(percent / 100) ** ROWS)))


def minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row per non-empty set: the smallest value of each of ``count`` universal hash functions."""
    random = np.random.Generator(np.random.PCG64(5))
    factors = random.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, count, dtype=np.uint64)
    sets = [s for s in sets if len(s)]
    out = np.empty((len(sets), count), dtype=np.uint32)
    if sets:
        values = np.concatenate(sets)
        starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
        for k in range(count):
            out[:, k] = np.minimum.reduceat(((values * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32),
                                            starts)
    return out


def _signatures(bands: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(*word_hashes(batch.column("text")), width)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            mins = minima(sets, bands * ROWS).astype(np.uint64).reshape(-1, bands, ROWS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), mins.shape[:2])
            for r in range(ROWS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + mins[:, :, r])
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * bands))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["id", "n_shingles", "set_key", "bands"])
    return run


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs at or above the similarity would, and no more.

    Signatures are compared first; pairs that could reach the threshold and are
    not connected yet are confirmed on the full sets through an inverted index.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    count = 120
    signatures = minima(sets, count)
    least = count * percent / 100 - 5 * np.sqrt(count * percent / 100 * (1 - percent / 100))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    postings = owners[np.argsort(terms, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(np.bincount(terms))))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(len(sets))
    links = []
    for a in range(len(sets) - 1):
        likely = np.flatnonzero(group[a + 1:] != group[a]) + a + 1
        likely = likely[(signatures[likely] == signatures[a]).sum(axis=1) >= least]
        if not len(likely):
            continue
        own = terms[offsets[a]:offsets[a + 1]]
        common = np.bincount(np.concatenate([postings[begins[t]:begins[t + 1]] for t in own]), minlength=len(sets))
        for b in likely[100 * common[likely] >= percent * (sizes[a] + sizes[likely] - common[likely])].tolist():
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                links.append((a, b))
    return links


def _confirmed(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = links_within(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[a] for a, _ in pairs], pa.int64()), pa.array([ids[b] for _, b in pairs], pa.int64())],
                names=["a", "b"])

        for batch in chunks(batches):
            found = shingle_sets(*word_hashes(batch.column("text")), width)
            keys = zip(*(batch.column(c).to_pylist() for c in ("component", "i", "j")), strict=True)
            for k, i, s in zip(keys, batch.column("id").to_pylist(), found, strict=True):
                if k != key:
                    yield links()
                    key, ids, sets = k, [], []
                if len(s):
                    ids.append(i)
                    sets.append(s)
        yield links()
    return run


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored.  The result has one row per input row: ``doc_id``, ``n_shingles``
    (distinct shingles of ``width`` words; the whole text when it has fewer
    words), ``component_id`` (the smallest doc_id reachable over links) and
    ``kept`` (true for the document that stands for its group).  A null or
    blank text has no shingles and no links.  Rows that share a doc_id count as
    one document if they have words.  A row without doc_id takes part in no
    group; its component is null and it is kept.

    Equal sets are made one class first.  Classes that share a band of minima
    form candidate groups, whose texts meet in tasks of bounded size: a large
    group is cut into blocks and every two blocks meet.  Each task returns at
    most one link per text, never all pairs.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = written(docs.mapInArrow(
        _signatures(bands_for(percent), width),
        "id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = signed.where("id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = written(classes, "classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    groups = connected_components(banded.join(buckets.select("band", "b"), "band").select(F.col("id").alias("a"), "b"))
    groups = written(groups, "groups")

    sizes = groups.join(classes, F.col("node") == F.col("id")).groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = written(groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks"), "members")
    met = (docs.join(small(members), "id")
           .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .where("other != own OR blocks = 1")
           .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text"))
    met = met.repartition(sized(spark), "component", "i", "j").sortWithinPartitions("component", "i", "j", "id")
    found = connected_components(met.mapInArrow(_confirmed(percent, width), "a long, b long"))

    named = classes.join(found, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return signed.join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
