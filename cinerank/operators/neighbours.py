"""Best matches by cosine, without ever shuffling scored pairs.

Documents are dealt to blocks on both sides, and each pair of blocks is scored
in one task.  Both sides of a frequent term are so split.  A task goes through
several blocks in turn and keeps the best of all of them, so what it returns
does not grow with their number, and each block is looked at only for what
beats the earlier ones.  Each vector is shuffled once, to its block, which all
tasks that need it read; after that only short lists are shuffled.

Inside a task, terms that few of its documents hold are added up first.  The
frequent rest of two documents' terms adds at most the product of the rests'
lengths; pairs that stay below the document's k-th best score even with that
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.blocks import every_two, filed, opened
from cinerank.operators.similarity import top_k_per_key

BLOCK = 65536  # documents of one side scored by one task
TURNS = 8  # blocks that a task goes through in turn
KEPT = 1 << 21  # matches a task keeps meanwhile
CELLS = 1 << 19  # scores held at a time inside a task
FREQUENT = 1 / 8  # share of a block's documents that hold a frequent term
SEGMENT = 1024  # documents with frequent terms of like length, ruled out by one limit
STEP = 1e-6  # scores are ranked in these steps


def _postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, and all (document's place, term, weight), by document."""
    lists = table.column("terms").combine_chunks()
    owners = np.repeat(np.arange(len(table)), np.diff(np.asarray(lists.offsets)))
    terms, weights = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "weights"))
    return table.column("id").to_numpy(), owners, terms, weights


def _rare_sums(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray,
               owners: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Each row's scores: products of its terms with the other side's postings of the same terms, added up."""
    sizes = starts[terms + 1] - starts[terms]
    places = np.arange(sizes.sum()) + np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes)
    pairs = np.repeat(rows * shape[1], sizes) + owners[places]
    sums = np.bincount(pairs, np.repeat(weights, sizes) * values[places], shape[0] * shape[1])
    return sums.astype(np.float64, copy=False).reshape(shape)


def _where(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true marks; eight marks are looked at together, so columns come in eights."""
    flat = marks.reshape(-1)
    eights = np.flatnonzero(flat.view(np.uint64))
    within, bit = np.nonzero(flat.reshape(-1, 8)[eights])
    return np.divmod(eights[within] * 8 + bit, marks.shape[1])


def _kth(sums: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th highest score."""
    some = sums[:, ::8]
    if k * 8 > some.shape[1]:
        return np.partition(sums, -k, axis=1)[:, -k]
    # The k-th of some columns is a lower limit; few scores reach it, unless most are equal.
    i, j = _where(sums >= np.maximum(np.partition(some, -k, axis=1)[:, -k], 1e-300)[:, None])
    found = sums[i, j]
    order = np.lexsort((-found, i))
    first = np.searchsorted(i, np.arange(len(sums) + 1))
    enough = np.diff(first) >= k
    least = np.zeros(len(sums))
    least[enough] = found[order][first[:-1][enough] + k - 1]
    return least


def _first(own: np.ndarray, others: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best matches of each document, best first, ties to the smaller other id."""
    ranked = np.lexsort((others, -np.floor(scores / STEP + 0.5), own))
    own, others, scores = own[ranked], others[ranked], scores[ranked]
    kept = np.arange(len(own)) - np.searchsorted(own, own) < k
    return own[kept], others[kept], scores[kept]


def _scored(k: int | None, apart: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, limits = None, None
        for listed, own in opened(batches):  # a task has one block of one's own documents
            left = _postings(own)
            limits = own["above"].to_numpy() if limits is None else limits
            found = _best(left, _postings(listed), k, limits, apart)
            if k is None:
                yield from map(_matched, found)
                continue
            parts = [*([kept] if kept else []), *found]
            kept = _first(*(np.concatenate(columns) for columns in zip(*parts, strict=True)), k)
            place, held = np.unique(kept[0], return_index=True)
            full = np.diff(held, append=len(kept[0])) == k
            limits = limits.copy()
            at = np.searchsorted(left[0], place[full])
            limits[at] = np.maximum(limits[at], kept[2][held[full] + k - 1] - 2 * STEP)
        if kept:
            yield _matched(kept)
    return run


def _matched(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["movie_id", "other_id", "cos_sim"])


def _best(left, right, k: int | None, limits: np.ndarray, apart: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """For each left document, the right ones with the k best scores (all if None) of those above its limit.

    A document is not matched with itself, unless the two sides' ids are ``apart``.
    """
    ids, rows, terms, weights = left
    others, owners, names, values = right
    vocabulary, columns = np.unique(names, return_inverse=True)
    often = np.bincount(columns) > max(8, FREQUENT * len(others))
    place = np.where(often, np.cumsum(often) - 1, -1)

    # Documents are ordered by the length of their frequent part; the width is a whole number of segments.
    length = np.sqrt(np.bincount(owners, np.where(often[columns], values, 0.0) ** 2, len(others)))
    order = np.argsort(-length, kind="stable")
    at = np.empty(len(order), dtype=np.int64)
    at[order] = np.arange(len(order))
    owners = at[owners]
    width = ceil(len(others) / SEGMENT) * SEGMENT
    longest = length[order][::SEGMENT]
    dense = np.zeros((width, int(often.sum())))
    dense[owners[often[columns]], place[columns[often[columns]]]] = values[often[columns]]
    by_term = np.argsort(columns, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(columns))))
    owners, values = owners[by_term], values[by_term]

    known_at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[known_at] == terms
    rows, terms, weights = rows[known], known_at[known], weights[known]
    step = max(1, CELLS // width)
    for first in range(0, len(ids), step):
        here, above = ids[first:first + step], limits[first:first + step]
        part = slice(*np.searchsorted(rows, (first, first + len(here))))
        own, t, w = rows[part] - first, terms[part], weights[part]
        rare = ~often[t]
        sums = _rare_sums(own[rare], t[rare], w[rare], starts, owners, values, (len(here), width))
        if not apart:
            found = np.minimum(np.searchsorted(others, here), len(others) - 1)
            same = np.flatnonzero(others[found] == here)
            sums[same, at[found[same]]] = -np.inf
        rest = np.zeros((len(here), dense.shape[1]))
        rest[own[~rare], place[t[~rare]]] = w[~rare]
        limited = k is not None and k < len(others)
        least = np.maximum(_kth(sums, k) - 2 * STEP, above) if limited else above
        most = np.sqrt((rest ** 2).sum(axis=1))[:, None] * longest * (1 + 1e-9)
        open_ = (sums.reshape(len(here), -1, SEGMENT) >= (least[:, None] - most)[:, :, None]).reshape(sums.shape)
        if np.count_nonzero(open_) > 0.05 * open_.size:
            sums += rest @ dense.T
            if limited:
                least = np.maximum(_kth(sums, k) - 2 * STEP, above)
            i, j = _where((sums > above[:, None]) & (sums >= least[:, None]))
            scores = sums[i, j]
        else:
            i, j = _where(open_)
            scores = sums[i, j] + np.einsum("ij,ij->i", rest[i], dense[j])
            kept = (scores > above[i]) & (scores >= least[i])
            i, j, scores = i[kept], j[kept], scores[kept]
        found = here[i], others[order[j]], scores
        yield _first(*found, k) if limited else found


def packed(vectors: DataFrame, id_col: str = "movie_id", term_col: str = "term") -> DataFrame:
    """(id, terms, weights): each document's postings in one row, written once."""
    whole = vectors.groupBy(F.col(id_col).alias("id")).agg(
        F.collect_list(F.struct(F.xxhash64(term_col).alias("term"), "weight")).alias("p"))
    return whole.select("id", F.col("p.term").alias("terms"), F.col("p.weight").alias("weights")).checkpoint()


def matches(own: DataFrame, listed: DataFrame, k: int | None, above: float = 0.0, block: int = BLOCK,
            apart: bool = True) -> DataFrame:
    """(movie_id, other_id, cos_sim, rank): the ``k`` best of the ``listed`` documents for each of one's ``own``.

    Both are :func:`packed`.  Scores are ranked as in :func:`top_k_per_key`.
    Without ``k`` all pairs above the limit are returned, unranked.  Ids that
    are equal on both sides mean the same document unless they are ``apart``.
    A column ``above`` of one's own documents gives each a limit of its own.
    """
    if "above" not in own.columns:
        own = own.withColumn("above", F.lit(float(above)))
    cores = own.sparkSession.sparkContext.defaultParallelism
    others = max(1, ceil(listed.count() / block))
    # All pairs above a limit are no fewer for blocks taken in turn, so then each two blocks have a task of their own.
    tasks, size = (others, block) if k is None else (ceil(others / TURNS), min(block, max(1, KEPT // k)))
    # Few documents are still dealt to every core.
    parts = max(ceil(own.count() / size), ceil((4 if k is None else 2) * cores / tasks))
    pairs = every_two(filed(listed, others).checkpoint().coalesce(tasks), filed(own, parts).checkpoint())
    best = pairs.mapInArrow(_scored(k, apart), "movie_id long, other_id long, cos_sim double")
    return best if k is None else top_k_per_key(best, "movie_id", "other_id", k)


def nearest(vectors: DataFrame, k: int | None, sources: DataFrame | None = None, term_col: str = "term",
            above: float = 0.0, block: int = BLOCK, among: DataFrame | None = None) -> DataFrame:
    """(movie_id, other_id, cos_sim, rank) of each document's ``k`` best other documents with a cosine above a limit.

    ``vectors`` are postings (movie_id, term, weight) of unit length.  ``sources``
    (movie_id) restricts the documents that get a list, and ``among`` (movie_id)
    those that may be in one; a column ``above`` of the sources gives each a limit
    of its own.  Otherwise as :func:`matches`.
    """
    whole = packed(vectors, term_col=term_col)

    def only(ids: DataFrame | None) -> DataFrame:
        if ids is None:
            return whole
        if "above" in ids.columns:
            return whole.join(ids.groupBy(F.col("movie_id").alias("id")).agg(F.min("above").alias("above")), "id")
        return whole.join(ids.select(F.col("movie_id").alias("id")).distinct(), "id", "left_semi")

    return matches(only(sources), only(among), k, above, block, apart=False)
