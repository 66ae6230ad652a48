"""Training sequences filled with lexically related documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.related import deal_by_content
from cinerank.llm.storage import VECTORS, summed_vectors, vector_rows
from cinerank.llm.tokenizing import encode
from cinerank.llm.words import chunks, word_hashes

TERMS = 1 << 18
SLICES = 64
QUERY_TERMS = 16
BEST = 64  # neighbours sorted at once; few windows take more
SHARD_BYTES = 64 << 20
K1, B = 1.2, 0.75
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order as text * TERMS + term, their counts, and each text's words."""
    words, first = word_hashes(texts)
    owners = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(first))
    pairs, counts = np.unique(owners * TERMS + (words % np.uint64(TERMS)).astype(np.int64), return_counts=True)
    return pairs, counts.astype(np.int32), np.diff(first)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, totals = np.zeros(TERMS, dtype=np.int64), np.zeros(3, dtype=np.int64)
    for batch in chunks(batches):
        pairs, _, lengths = _terms(batch.column("text"))
        found += np.bincount(pairs % TERMS, minlength=TERMS)
        totals += [len(lengths), lengths.sum(), pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0]
    yield vector_rows(dict(enumerate([*found.reshape(SLICES, -1), totals])))


def corpus_statistics(texts: DataFrame) -> tuple[np.ndarray, int, int, int]:
    """How many documents hold each hashed term, and the counts of documents, words and bytes, over all texts.

    Tasks return vectors of a fixed size, which are added up in slices.
    """
    parts = summed_vectors(texts.mapInArrow(_document_frequencies, VECTORS))
    if not parts:
        return np.zeros(TERMS, dtype=np.int64), 0, 0, 0
    return np.concatenate([parts[i] for i in range(SLICES)]), *parts[SLICES].tolist()


def rarities(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of each hashed term, higher for terms in fewer documents."""
    return np.log1p((documents - frequencies + 0.5) / (frequencies + 0.5))


def weighed(pairs: np.ndarray, counts: np.ndarray, lengths: np.ndarray, rarity: np.ndarray,
            average: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms, weightiest first, their BM25 weights, and how many terms each text has."""
    owners, terms = np.divmod(pairs, TERMS)
    weights = rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / average)[owners])
    order = np.lexsort((-weights, owners))
    return terms[order].astype(np.int32), weights[order].astype(np.float32), np.bincount(owners, minlength=len(lengths))


class Neighbours:
    """A BM25 inverted index of one shard's documents, asked by document.

    ``parts`` holds the :func:`weighed` terms of consecutive documents.  Each
    part is filed and let go by itself, so nothing as large as the index is
    held beside it; the list is empty afterwards.
    """

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        held = np.zeros(TERMS, dtype=np.int64)
        for terms, _, _ in parts:
            held += np.bincount(terms, minlength=TERMS)
        held[held == 1] = 0  # a term of one document leads to no other
        self.starts = np.concatenate(([0], np.cumsum(held)))
        self.query_terms, self.owners = (np.empty(self.starts[-1], dtype=np.int32) for _ in range(2))
        self.weights = np.empty(self.starts[-1], dtype=np.float32)
        sizes, free, done, self.size = [np.zeros(1, dtype=np.int64)], self.starts[:-1].copy(), 0, 0
        parts.reverse()
        while parts:
            terms, weights, own = parts.pop()
            owners = np.repeat(np.arange(len(own)), own)
            shared = held[terms] > 0
            terms, weights, owners = terms[shared], weights[shared], owners[shared]
            self.query_terms[done:done + len(terms)] = terms
            sizes.append(np.bincount(owners, minlength=len(own)))
            by_term = np.argsort(terms, kind="stable")
            found = np.bincount(terms, minlength=TERMS)
            places = np.arange(len(terms)) + np.repeat(free - np.cumsum(found) + found, found)
            self.owners[places], self.weights[places] = owners[by_term] + self.size, weights[by_term]
            free += found
            done += len(terms)
            self.size += len(own)
        self.query_starts = np.cumsum(np.concatenate(sizes))

    def of(self, document: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share terms with the document, best score first.

        The document's weightiest terms are asked first, and its next ones when
        all that share those are used.
        """
        first, last = self.query_starts[document:document + 2].tolist()
        for start in range(first, last, QUERY_TERMS):
            spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.query_terms[start:min(last, start + QUERY_TERMS)]]
            owners, weights = (np.concatenate([values[s] for s in spans]) for values in (self.owners, self.weights))
            scores = np.bincount(owners, weights, self.size)
            found = np.flatnonzero((scores > 0) & unused)
            least = np.partition(scores[found], -BEST)[-BEST] if len(found) > BEST else 0
            for part in (found[scores[found] >= least], found[scores[found] < least]):
                for other in part[np.argsort(-scores[part], kind="stable")].tolist():
                    if unused[other]:
                        yield other


def fill(sizes: np.ndarray, neighbours: Neighbours, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut documents of ``sizes`` tokens into (document, start, length, sequence, offset).

    A document first fills whole windows by itself.  What is left of it seeds a
    window that its unused neighbours fill, best first; the last one is cut and
    its rest stays unused.  When no neighbour is left, the next unused document
    goes on.  The shard's last tokens form sequences whose lengths are powers
    of two, so that none needs padding.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    sequence = 0
    for document in np.flatnonzero(sizes >= window).tolist():
        while sizes[document] - taken[document] >= window:
            yield document, int(taken[document]), window, sequence, 0
            taken[document] += window
            sequence += 1
    unused = taken < sizes
    left = int((sizes - taken).sum())
    order = np.argsort(taken - sizes, kind="stable").tolist()
    place = 0
    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        left -= room
        offset, related = 0, iter(())
        while offset < room:
            document = next(related, None)
            if document is None:
                while not unused[order[place]]:
                    place += 1
                document = order[place]
                related = neighbours.of(document, unused)
            length = min(room - offset, int(sizes[document] - taken[document]))
            yield document, int(taken[document]), length, sequence, offset
            taken[document] += length
            offset += length
            unused[document] = taken[document] < sizes[document]
        sequence += 1


def compact(ids: bytes) -> np.ndarray:
    """Little-endian 32-bit ids, in two bytes each if all of them fit, as a task holds those of its whole shard."""
    found = np.frombuffer(ids, dtype="<u4")
    return found.astype("<u2") if found.max(initial=0) < 1 << 16 else found


def _packed(tokenizer: str, end_id: int, window: int, statistics):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, documents, words, _ = statistics.value
        end = np.array([end_id], dtype="<u4").tobytes()
        rarity, average = rarities(frequencies, documents), max(1.0, words / max(1, documents))
        ids, texts, terms, shard = [], [], [], 0
        for batch in chunks(batches):
            shard = batch.column("shard")[0].as_py()
            terms.append(weighed(*_terms(batch.column("text")), rarity, average))
            ids += batch.column("doc_id").to_pylist()
            texts += [compact(encode(tokenizer, t.as_py()) + end) for t in batch.column("text")]
        if not ids:
            return
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        index = Neighbours(terms)
        rows = []
        for document, start, length, sequence, offset in fill(sizes, index, window):
            rows.append((ids[document], start, length, int(sizes[document]), (shard << 32) + sequence, offset,
                         texts[document][start:start + length].astype("<u4").tobytes()))
            if len(rows) == 4096:
                yield _pieces(rows)
                rows = []
        yield _pieces(rows)
    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, next to related ones.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Each document's ids are followed by ``end_id``, so a null or
    empty text is that id alone.  The result has one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (the piece's place in the sequence) and ``ids`` (little-endian
    unsigned 32-bit).  Every id lies in exactly one piece.  Rows that repeat
    are packed as often as they occur.

    Documents are dealt by their content to shards of about 64 MB of text, so
    that related ones meet.  Each shard has an inverted index of its own,
    weighted by statistics of all documents, and returns unused neighbours for
    each seed document.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    statistics = corpus_statistics(docs.select("text"))
    frequencies, total, _, size = statistics
    dealt = deal_by_content(docs, rarities(frequencies, total), total, 1 + size // SHARD_BYTES).sortWithinPartitions("doc_id")
    return dealt.mapInArrow(_packed(tokenizer, end_id, window, spark.sparkContext.broadcast(statistics)), PIECES)
