"""Benchmark passages inside documents, found through unchanged pieces and confirmed by edit distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import chunks, word_hashes

SHORTEST_ITEM = 5
EDITS = 0.2
ITEMS_PER_PASS = 20_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def allowed_edits(item: np.ndarray) -> int:
    return int(EDITS * len(item))


def windows(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each width up to ``longest``, a hash of the words that start at every place."""
    hashes = words
    for width in range(1, longest + 1):
        if width > 1:
            hashes = hashes[:-1] * _FACTOR + words[width - 1:]
        yield width, hashes


@dataclass
class Pieces:
    """The items' pieces of one width, by hash: the item of each and its place there.

    An item that may have k edits is cut into k + 1 pieces.  Each edit touches
    one piece at most, so every passage within k edits holds a piece unchanged.
    """

    filter: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, found: list[tuple[np.uint64, int, int]]) -> Pieces:
        hashes, items, offsets = (np.array(c, t) for c, t in zip(zip(*found, strict=True), (np.uint64, int, int), strict=True))
        order = np.argsort(hashes, kind="stable")
        known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(known, hashes[order], items[order], offsets[order])

    def inside(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place, item, place in the item) of each window that equals a piece."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.hashes, hashes[at])
        last = np.searchsorted(self.hashes, hashes[at], side="right")
        like = first < last
        for place, a, b in zip(at[like].tolist(), first[like].tolist(), last[like].tolist(), strict=True):
            for k in range(a, b):
                yield place, int(self.items[k]), int(self.offsets[k])


def pieces(items: list[np.ndarray]) -> dict[int, Pieces]:
    """All items' pieces by their width in words, which is from two to five."""
    found: dict[int, list] = {}
    for number, item in enumerate(items):
        if len(item) >= SHORTEST_ITEM:
            count = allowed_edits(item) + 1
            cuts = [k * len(item) // count for k in range(count + 1)]
            hashes = dict(windows(item, -(-len(item) // count)))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                found.setdefault(b - a, []).append((hashes[b - a][a], number, a))
    return {width: Pieces.of(f) for width, f in found.items()}


def distances(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Word insertions, deletions and changes between an item and each start of a passage, the empty one first."""
    places = np.arange(len(passage) + 1)
    row = places.copy()
    for number, word in enumerate(item, start=1):
        change = np.minimum(row[:-1] + (passage != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate(([number], change)) - places) + places
    return row


def edits(item: np.ndarray, passage: np.ndarray, most: int) -> int | None:
    """Edits between an item and the closest start of a passage; None above ``most``."""
    if np.array_equal(item, passage[:len(item)]):
        return 0
    if np.isin(item, passage).sum() < len(item) - most:
        return None
    fewest = int(distances(item, passage).min())
    return fewest if fewest <= most else None


def matches_in(words: np.ndarray, first: np.ndarray, items: list[np.ndarray],
               known: dict[int, Pieces]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each (text, item) that match: the fewest edits and the passage's first word in the text.

    From each unchanged piece, the rest of the item is compared with the words
    after it and, backwards, with the words before it.
    """
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for width, hashes in windows(words, min(max(known, default=0), len(words))):
        for place, number, offset in known[width].inside(hashes) if width in known else ():
            text = int(np.searchsorted(first, place, side="right")) - 1
            begin, end = int(first[text]), int(first[text + 1])
            if place + width > end or best.get((text, number)) == (0, place - offset):
                continue
            item, most = items[number], allowed_edits(items[number])
            after = edits(item[offset + width:], words[place + width:min(end, place + len(item) - offset + most)], most)
            if after is None:
                continue
            head, back = item[:offset][::-1], words[max(begin, place - offset - most):place][::-1]
            before = edits(head, back, most - after)
            if before is not None:
                start = place - int(np.flatnonzero(distances(head, back) == before)[-1])
                best[text, number] = min(best.get((text, number), (before + after, start)), (before + after, start))
    return {(t, i): (e, int(p - first[t])) for (t, i), (e, p) in best.items()}


def _item_passes(benchmark: DataFrame):
    """The items' ids and words, broadcast in blocks of about 20,000 items."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = 1 + items.count() // ITEMS_PER_PASS
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        if rows:
            words, first = word_hashes(pa.array([r.text for r in rows], pa.string()))
            split = np.split(words, first[1:-1])
            yield benchmark.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], split, pieces(split)))


def _matches(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, parts = known.value
        for batch in chunks(batches):
            found = matches_in(*word_hashes(batch.column("text")), items, parts)
            docs = batch.column("doc_id").take(pa.array([t for t, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array([ids[i] for _, i in found], pa.int64()),
                 pa.array([e for e, _ in found.values()], pa.int64()),
                 pa.array([p for _, p in found.values()], pa.int64()),
                 pa.array([len(items[i]) for _, i in found], pa.int64())],
                names=["doc_id", "item_id", "edits", "first_word", "item_words"])
    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that documents quote, word for word or with few edits.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  The result has one row for each row
    of ``documents`` and item that match: ``doc_id``, ``item_id``, ``edits``
    (word edits, at most a fifth of the item's words), ``first_word`` (where
    the closest passage starts) and ``item_words``.  Null and blank texts match
    nothing.  Items of fewer than five words match nothing either, as such
    strings occur by chance.

    Passages may start at every word of every document, and all of them are
    found, wherever their edits are.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits long, first_word long, item_words long"
    found = documents.sparkSession.createDataFrame([], schema)
    for known in _item_passes(benchmark):
        found = found.union(docs.mapInArrow(_matches(known), schema))
    return found


def _unmatched(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, items, parts = known.value
        for batch in chunks(batches):
            found = {t for t, _ in matches_in(*word_hashes(batch.column("text")), items, parts)}
            yield batch.filter(pa.array([t not in found for t in range(batch.num_rows)], pa.bool_()))
    return run


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose ``text`` matches no benchmark item."""
    for known in _item_passes(benchmark):
        documents = documents.mapInArrow(_unmatched(known), documents.schema)
    return documents
