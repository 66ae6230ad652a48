"""An n-gram language model in memory-mapped levels, and the scores of texts under it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.monotone import Monotone
from cinerank.llm.words import chunks, mixed, word_hashes
from cinerank.session import new_run_dir

ORDER = 3
STRENGTHS = (40.0, 8.0)
UNSEEN = 0.1
SHARD_BYTES = 18_000_000
FLUSH_KEYS = 6_000_000
_END = np.uint64(1)
_STEPS = 10.0
_COUNTED = "shard int, head binary, lower binary, upper binary, counts binary"


def _quantised(shares: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 on a logarithmic scale of 256 steps of a tenth."""
    return np.clip(np.rint(-_STEPS * np.log(shares)), 0, 255).astype(np.uint8)


_SHARES = np.exp(-np.arange(256) / _STEPS)


@dataclass
class Level:
    """One level of the trie: the place of its first node in each shard, and its folder."""

    folder: str
    starts: list[int] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.starts[-1]


@dataclass
class Model:
    """Levels by length; level 1 holds the words, level n the words that follow a node of level n - 1."""

    levels: list[Level]
    tokens: int = 0


@lru_cache(maxsize=4096)
def _mapped(folder: str, shard: int) -> tuple[Monotone, np.ndarray, np.ndarray]:
    names = ("head", "lower", "upper", "zeros", "shares", "counts")
    arrays = [np.load(os.path.join(folder, str(shard), f"{n}.npy"), mmap_mode="r") for n in names]
    return Monotone(*arrays[:4]), *arrays[4:]


def _shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(shards)).astype(np.int64)


def _find(level: Level, keys: np.ndarray) -> np.ndarray:
    """The keys' nodes in a level, or -1; each shard's keys are looked up in ascending order."""
    keys, back = np.unique(keys, return_inverse=True)
    shards = _shards_of(keys, len(level.starts) - 1)
    order = np.argsort(shards, kind="stable")
    ends = np.searchsorted(shards[order], np.arange(len(level.starts)))
    nodes = np.full(len(keys), -1, dtype=np.int64)
    for shard in np.unique(shards).tolist():
        own = order[ends[shard]:ends[shard + 1]]
        found = _mapped(level.folder, shard)[0].find(keys[own])
        nodes[own] = np.where(found >= 0, found + level.starts[shard], -1)
    return nodes[back]


def _values(level: Level, nodes: np.ndarray, which: int) -> np.ndarray:
    """A stored value of each node: 1 for its share of its context, 2 for its count."""
    shards = np.searchsorted(level.starts, nodes, side="right") - 1
    order = np.argsort(shards, kind="stable")
    ends = np.searchsorted(shards[order], np.arange(len(level.starts)))
    out = np.zeros(len(nodes), dtype=np.int64)
    for shard in np.unique(shards).tolist():
        own = order[ends[shard]:ends[shard + 1]]
        out[own] = _mapped(level.folder, shard)[which][nodes[own] - level.starts[shard]]
    return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end before and after each text, whether each is a token of it, and the texts' starts."""
    words, first = word_hashes(texts)
    starts = first + 2 * np.arange(len(first))
    hashes = np.full(starts[-1], _END)
    own = np.ones(starts[-1], dtype=bool)
    own[starts[:-1]] = False
    places = np.arange(len(words)) + 2 * np.repeat(np.arange(len(texts)), np.diff(first)) + 1
    hashes[places] = np.maximum(words, _END + np.uint64(1))
    return hashes, own, starts


def _walk(model: Model, hashes: np.ndarray, own: np.ndarray):
    """Follow all tokens through the levels.

    Returns the words' nodes; for each further level the tokens whose context
    is known, those contexts and the tokens' nodes; and the keys of the level
    after the last.  A key is the context's node times the number of words, plus the word.
    """
    nodes = words = _find(model.levels[0], hashes)
    steps = []
    for level in [*model.levels[1:], None]:
        at = np.flatnonzero(own[1:] & (nodes[:-1] >= 0)) + 1
        contexts, known = nodes[at - 1], words[at] >= 0
        keys = contexts[known].astype(np.uint64) * np.uint64(model.levels[0].size) + words[at[known]].astype(np.uint64)
        if level is None:
            return words, steps, keys
        found = np.full(len(at), -1, dtype=np.int64)
        found[known] = _find(level, keys)
        steps.append((at, contexts, found))
        nodes = np.full(len(hashes), -1, dtype=np.int64)
        nodes[at] = found


def _counted(model: Model, shards: int):
    """Count the keys of the next level, in blocks for each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flushed() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            owners = _shards_of(keys, shards)
            order = np.argsort(owners, kind="stable")
            for own in np.split(order, np.searchsorted(owners[order], np.arange(1, shards))):
                if len(own):
                    row = [*Monotone.of(keys[own]).to_bytes(), counts[own].astype(np.uint32).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([owners[own[0]]], pa.int32()), *(pa.array([v]) for v in row)],
                                                     names=["shard", "head", "lower", "upper", "counts"])

        for batch in chunks(batches):
            hashes, own, _ = _tokens(batch.column("text"))
            held.append(_walk(model, hashes, own)[2] if model.levels else hashes[own])
            if sum(map(len, held)) >= FLUSH_KEYS:
                yield from flushed()
        if held:
            yield from flushed()
    return run


def _saved(model: Model, folder: str, last: bool):
    """Merge a shard's counts and write its files; a repeated task finds them written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, shard = [], [], None
        for batch in batches:
            for row in batch.to_pylist():
                shard = row["shard"]
                keys.append(Monotone.from_bytes(row["head"], row["lower"], row["upper"]).values())
                counts.append(np.frombuffer(row["counts"], np.uint32))
        if shard is None:
            return
        keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        length = len(model.levels) + 1
        arrays = Monotone.of(keys).arrays()
        if length == 1:
            arrays |= {"shares": np.zeros(0, np.uint8), "counts": counts}
        else:
            contexts = (keys // np.uint64(model.levels[0].size)).astype(np.int64)
            totals = _context_counts(model, length - 1, contexts)
            strength = STRENGTHS[length - 2]
            arrays |= {"shares": _quantised(counts / (totals + strength)),
                       "counts": np.zeros(0, np.uint8) if last else _quantised(1 / counts)}
        attempt = os.path.join(folder, f".{shard}-{uuid.uuid4().hex}")
        os.makedirs(attempt)
        for name, values in arrays.items():
            np.save(os.path.join(attempt, f"{name}.npy"), values)
        try:
            os.rename(attempt, os.path.join(folder, str(shard)))
        except OSError:
            if not os.path.exists(os.path.join(folder, str(shard))):
                raise
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([len(keys)]),
                                          pa.array([int(counts.sum())])], names=["shard", "nodes", "tokens"])
    return run


def _context_counts(model: Model, length: int, contexts: np.ndarray) -> np.ndarray:
    found = _values(model.levels[length - 1], contexts, 2)
    return found if length == 1 else 1 / _SHARES[found]


def _folder(spark) -> str:
    path = new_run_dir(spark, "language-model")
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if "://" in path:
        raise ValueError("the language model's files are memory-mapped: spark.checkpoint.dir must be a mounted folder")
    return path


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Count the n-grams of all texts, up to three words long, and write them as a trie.

    ``texts`` has ``text``; a null text counts as empty.  Letters A-Z count as
    lower case, words are separated by ASCII spaces, and each text ends with an
    end token.  The levels lie in the folder that spark.checkpoint.dir names,
    which must be mounted on every machine.  Each level is split by a hash of
    whole n-grams, so a very frequent word spreads over all its shards, and
    equal n-grams are added up before they are shuffled.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col("text").cast("string").alias("text"))
    model, folder = Model([]), _folder(spark)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(12, size // SHARD_BYTES)
    for length in range(1, order + 1):
        level = Level(os.path.join(folder, str(length)))
        counted = texts.mapInArrow(_counted(model, shards), _COUNTED).repartitionById(shards, F.col("shard"))
        rows = counted.mapInArrow(_saved(model, level.folder, length == order), "shard int, nodes long, tokens long").collect()
        nodes = {r.shard: r.nodes for r in rows}
        level.starts = np.cumsum([0, *(nodes.get(s, 0) for s in range(shards))]).tolist()
        if length == 1:
            model.tokens = sum(r.tokens for r in rows)
        elif level.size and level.size * model.levels[0].size >= 1 << 64:
            raise ValueError("too many n-grams for 64-bit keys; train a shorter order")
        if not level.size:
            break
        model.levels.append(level)
    return model


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = model.levels[0].size if model.levels else 0
        floor = model.tokens + UNSEEN * (vocabulary + 1)
        for batch in chunks(batches):
            hashes, own, starts = _tokens(batch.column("text"))
            counts, steps = np.zeros(len(hashes)), []
            if model.levels:
                words, steps, _ = _walk(model, hashes, own)
                counts[words >= 0] = _values(model.levels[0], words[words >= 0], 2)
            base = (counts + UNSEEN) / floor
            chances = base.copy()
            for length, (at, contexts, nodes) in enumerate(steps, start=2):
                strength = STRENGTHS[length - 2]
                shares = np.zeros(len(at))
                shares[nodes >= 0] = _SHARES[_values(model.levels[length - 1], nodes[nodes >= 0], 1)]
                # what a context's counts leave over goes to the shorter context's estimate
                rest = strength / (_context_counts(model, length - 1, contexts) + strength)
                chances[at] = np.minimum(1.0, shares + rest * chances[at])
            sums = [np.add.reduceat(np.where(own, v, 0.0), starts[:-1])
                    for v in (np.ones(len(own)), counts > 0, np.log10(base), np.log10(chances))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in sums[:2]), *(pa.array(v) for v in sums[2:])],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: its log10 probability under the model and, as ``base_score``, under its word counts alone.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  The
    result has one row per input row: ``doc_id``, ``n_tokens`` (the end
    included), ``n_known`` (tokens seen in training), ``base_score`` and
    ``score``.  A null or blank text is an end token.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_scored(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
