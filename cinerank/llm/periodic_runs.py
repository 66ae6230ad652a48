"""Runs in texts: stretches of words that repeat with a period, found with an enhanced suffix array.

Many texts are handled at once: their words are numbered so that texts share
no number, and one suffix array covers them all.  A suffix array's LCP
intervals are its groups of suffixes with a common beginning of some depth.
Where two suffixes of a group lie exactly that depth apart and differ after
it, the text repeats itself there: a square, the last one of its run.  Moving
the square to the left as far as the words agree gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import chunks

SPACES = "[\x20\x09-\x0D]+"
SHORTEST = 6
REPEATS = 4
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of an array of texts in order, and for each text the index of its first word (and the end)."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), SPACES)
    words, bounds = lists.flatten(), np.asarray(lists.offsets) - lists.offsets[0].as_py()
    real = np.asarray(pc.not_equal(pc.binary_length(words), 0))
    return words.filter(pa.array(real)), np.concatenate(([0], np.cumsum(real)))[bounds]


def _numbers(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """Words as numbers that are equal for equal words of one text only, with a number of its own after each text."""
    codes = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    texts = len(first) - 1
    owners = np.repeat(np.arange(texts), np.diff(first))
    numbers = np.full(len(codes) + texts, -1, dtype=np.int64)
    numbers[np.arange(len(codes)) + owners] = codes * texts + owners
    ends = first[1:] + np.arange(texts)
    numbers[ends] = (codes.max(initial=0) + 1) * texts + np.arange(texts)
    return numbers


def _runs_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, where its run of equal keys starts."""
    fresh = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    return np.flatnonzero(fresh)[np.cumsum(fresh) - 1]


def suffix_ranks(numbers: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... numbers, until no two are equal.

    Only suffixes that are still equal to others are sorted again.  The last
    ranks are the inverse suffix array.
    """
    order = np.argsort(numbers, kind="stable")
    ranks = np.empty(len(numbers), dtype=np.int32)
    starts = _runs_starts(numbers[order])
    ranks[order] = starts
    levels, width = [ranks], 1
    open_ = order[np.bincount(starts, minlength=len(numbers))[starts] > 1]
    while len(open_):
        keys = ranks[open_].astype(np.int64) * len(numbers) + ranks[open_ + width]
        by_key = np.argsort(keys, kind="stable")
        open_, keys = open_[by_key], keys[by_key]
        starts = _runs_starts(keys)
        groups = _runs_starts(keys // len(numbers))
        ranks = ranks.copy()
        ranks[open_] += (starts - groups).astype(np.int32)
        levels.append(ranks)
        open_ = open_[np.bincount(starts, minlength=len(keys))[starts] > 1]
        width *= 2
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many numbers agree from places a and b on, or before them if ``back``."""
    a, b, n = a.copy(), b.copy(), len(levels[0])
    found = np.zeros(len(a), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        if back:
            inside = (a >= width) & (b >= width)
            same = inside & (levels[level][np.maximum(a - width, 0)] == levels[level][np.maximum(b - width, 0)])
        else:
            inside = (a < n) & (b < n)
            same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        step = np.where(same, width, 0)
        found += step
        a, b = (a - step, b - step) if back else (a + step, b + step)
    return found


def _nearest(lcp: np.ndarray, places: np.ndarray, forward: bool, equal: bool) -> np.ndarray:
    """The nearest place before or after each of ``places`` whose LCP is smaller, or also an equal one.

    Steps of halving width pass stretches whose smallest LCP is large enough.
    """
    minima = [lcp]
    while True:  # minima[k][i]: the smallest of the 2**k values from i on
        half = 1 << (len(minima) - 1)
        last = minima[-1]
        if len(last) <= half or not (last[places[places < len(last)]] > 0).any():
            break
        minima.append(np.minimum(last[:-half], last[half:]))
    at, depth = places + 1 if forward else places, lcp[places]
    for level in range(len(minima) - 1, -1, -1):
        width, low = 1 << level, minima[level]
        start = at if forward else at - width
        inside = (start >= 0) & (start < len(low))
        least = low[np.where(inside, start, 0)]
        passed = inside & ((least > depth) if equal else (least >= depth))
        at = np.where(passed, at + width if forward else at - width, at)
    return at if forward else at - 1


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of many ranges, and the range that each comes from."""
    owners = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owners], owners


def runs_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all maximal runs of at least two periods, in order of start and period."""
    levels = suffix_ranks(numbers)
    ranks = levels[-1].astype(np.int64)
    suffixes = np.empty(len(ranks), dtype=np.int64)
    suffixes[ranks] = np.arange(len(ranks))
    lcp = np.zeros(len(ranks) + 1, dtype=np.int32)  # lcp[i]: of the suffixes at i - 1 and i
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    lcp[near] = _common(levels, suffixes[near - 1], suffixes[near])
    if not len(near):
        return (np.zeros(0, np.int64),) * 3

    # Each border between two children of an LCP interval: the interval, and the children beside the border.
    low, high = _nearest(lcp, near, False, False), _nearest(lcp, near, True, False)
    left, right = _nearest(lcp, near, False, True), _nearest(lcp, near, True, True)
    first = left == low  # the interval's first border also brings the child before it
    child_start = np.concatenate((near, left[first]))
    child_end = np.concatenate((right, near[first]))
    low, high = np.concatenate((low, low[first])), np.concatenate((high, high[first]))
    depth = np.concatenate((lcp[near], lcp[near[first]])).astype(np.int64)

    # All children but the largest of each interval; an interval is known by its start and depth.
    size = child_end - child_start
    order = np.lexsort((-size, depth, low))
    largest = np.concatenate(([True], (low[order][1:] != low[order][:-1]) | (depth[order][1:] != depth[order][:-1])))
    small = order[~largest]
    places, owners = _expanded(child_start[small], size[small])
    owners = small[owners]
    here = suffixes[places]

    squares = []
    for there in (here + depth[owners], here - depth[owners]):
        inside = (there >= 0) & (there < len(ranks))
        rank = ranks[np.where(inside, there, 0)]
        apart = (rank < child_start[owners]) | (rank >= child_end[owners])
        found = inside & apart & (rank >= low[owners]) & (rank < high[owners])
        squares.append((np.minimum(here, there)[found], depth[owners][found]))
    start, period = (np.concatenate(parts) for parts in zip(*squares, strict=True))
    end = start + 2 * period
    start = start - _common(levels, start, start + period, back=True)

    order = np.lexsort((period, end, start))  # a run is also found by multiples of its period
    start, end, period = start[order], end[order], period[order]
    fresh = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))[:len(start)]
    start, end, period = start[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _marked(shortest: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, first = split_words(batch.column("text"))
            texts = len(first) - 1
            start, end, period = runs_of(_numbers(words, first))
            kept = end - start >= np.maximum(shortest, repeats * period)
            start, end, period = start[kept], end[kept], period[kept]
            owner = np.searchsorted(first + np.arange(texts + 1), start, side="right") - 1
            cover = np.zeros(len(words) + 1, dtype=np.int64)  # words after a run's first period go
            np.add.at(cover, start + period - owner, 1)
            np.add.at(cover, end - owner, -1)
            stays = np.cumsum(cover[:-1]) == 0
            lengths = np.concatenate(([0], np.cumsum(stays)))[first]
            left = pa.ListArray.from_arrays(pa.array(lengths.astype(np.int32)), words.filter(pa.array(stays)))
            collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string()))
            values = [pa.array(v) for v in (start - owner - first[owner], end - start, period)]
            runs = pa.StructArray.from_arrays(values, names=["start", "length", "period"])
            bounds = pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, runs),
                                              collapsed.cast(pa.string())], names=["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Each text's runs, and the text with every run cut to its first period.

    A run is a stretch of words whose smallest period is p, that cannot be
    longer on either side, and that has at least ``shortest`` words and
    ``repeats`` periods.  Words are what lies between ASCII white space.
    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored.  The result has ``doc_id``, ``runs`` (an array of ``start``,
    ``length`` and ``period``, in words, by start and period) and ``collapsed``
    (the remaining words, joined by one space).  A null or empty text has no
    runs and collapses to an empty text.  Rows that repeat give as many rows.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_marked(shortest, repeats), FOUND)
