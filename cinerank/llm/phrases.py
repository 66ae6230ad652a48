"""Phrases whose words keep company: counted by dynamic itemset counting, then scored against their parts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.storage import small, sorted_buckets, written
from cinerank.llm.words import chunks, mixed, slice_hashes, text_bytes

LONGEST = 4  # words; a phrase's last two bits hold their number less one
SHARDS = 2  # more would start long phrases earlier, but rewrite the counts more often
FILTER_BITS = 25
MERGED_CHUNKS = 16
SPELLED_FIRST = 8  # one in so many texts is searched first; few phrases that occur 30 times are in none of these
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]] = True
_BLANKS = np.zeros(256, dtype=bool)
_BLANKS[[0x20, 0x09]] = True
COUNTS = "phrase long, count long"
SPELLED = "phrase long, lang string, text string, words long"


class Words:
    """The words of a batch of texts: where they lie, their hashes (by language), and which follow each other."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        ends = _ENDS[self.data]
        word = ~(ends | _BLANKS[self.data])
        edge = np.zeros(len(word) + 1, dtype=bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
        self.ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
        self.owners = np.searchsorted(offsets, self.starts, side="right") - 1
        languages = batch.column("lang_hash").to_numpy().astype(np.uint64)[self.owners]
        self.hashes = mixed(slice_hashes(self.data, self.starts, self.ends) + languages) & ~np.uint64(3)
        passed = np.concatenate(([0], np.cumsum(ends)))
        self.followed = np.zeros(len(self.starts), dtype=bool)
        if len(self.starts):
            self.followed[:-1] = (passed[self.ends[:-1]] == passed[self.starts[1:]]) & (self.owners[1:] == self.owners[:-1])

    def longer(self, places: np.ndarray, phrases: np.ndarray, words: int) -> np.ndarray:
        """Hashes of the phrases of ``words`` words at some places, from those of one word less."""
        last = self.hashes[places + words - 1]
        return mixed(phrases * np.uint64(0x9E3779B97F4A7C15) + last) & ~np.uint64(3) | np.uint64(words - 1)

    def texts(self, places: np.ndarray, words: int) -> pa.Array:
        """The phrases of ``words`` words at some places, in lower case and with one space between words."""
        at = (places[:, None] + np.arange(words)).ravel()
        sizes = self.ends[at] - self.starts[at] + 1  # with a space after each word
        after = np.cumsum(sizes)
        letters = np.arange(sizes.sum()) + np.repeat(self.starts[at] - after + sizes, sizes)
        letters = self.data[np.minimum(letters, len(self.data) - 1)]
        letters[after - 1] = ord(" ")
        offsets = np.concatenate(([0], after[words - 1::words])).astype(np.int32)
        found = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(letters))
        return pc.ascii_rtrim(pc.ascii_lower(found), " ")


def _in(reached: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    bits = phrases >> np.uint64(64 - FILTER_BITS)
    return (reached[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) != 0


def _active(words: Words, reached: np.ndarray, before: np.ndarray | None) -> Iterator[np.ndarray]:
    """Occurrences of all phrases that are active now and were not when this shard was last scanned.

    A phrase is active when both phrases of one word less inside it, its beginning and its end, are frequent.
    """
    if before is None:
        yield words.hashes
    places, phrases = np.arange(len(words.hashes)), words.hashes
    counted = np.full(len(places), before is not None)
    for length in range(2, LONGEST + 1):
        now = np.zeros(len(words.hashes) + 1, dtype=bool)
        now[places] = _in(reached, phrases)
        then = np.zeros_like(now)
        if before is not None:
            then[places] = counted & _in(before, phrases)
        both = now[places] & now[places + 1] & words.followed[places]
        counted = (then[places] & then[places + 1])[both]
        places, phrases = places[both], words.longer(places[both], phrases[both], length)
        yield phrases[~counted]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    phrases, counts = np.concatenate([p for p, _ in parts]), np.concatenate([c.astype(np.int32) for _, c in parts])
    order = np.argsort(phrases)
    phrases, counts = phrases[order], counts[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(phrases)), bool), phrases[1:] != phrases[:-1])))
    sums = np.add.reduceat(counts, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(phrases[first].view(np.int64)), pa.array(sums)], names=["phrase", "count"])


def _counted(reached, before):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, filters = [], (_bits(reached.value), before and _bits(before.value))
        for batch in chunks(batches):
            found = _active(Words(batch), *filters)
            parts.append(np.unique(np.concatenate(list(found)), return_counts=True))
            if len(parts) == MERGED_CHUNKS:
                yield _summed(parts)
                parts = []
        if parts:
            yield _summed(parts)
    return run


def _spelled(wanted):
    """The text of each wanted phrase, once per few chunks, and each language's number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, known = _bits(wanted.value), np.zeros(0, dtype=np.uint64)
        for number, batch in enumerate(chunks(batches)):
            if number % MERGED_CHUNKS == 0:
                known = np.zeros(0, dtype=np.uint64)
            words, languages = Words(batch), batch.column("lang")
            total = pa.table({"lang": languages, "n": np.bincount(words.owners, minlength=len(languages))}).group_by(
                "lang").aggregate([("n", "sum")]).combine_chunks()
            yield _spellings(None, total["lang"].combine_chunks(), None, total["n_sum"].to_numpy())
            places, phrases = np.arange(len(words.hashes)), words.hashes
            for length in range(1, LONGEST + 1):
                if length > 1:
                    on = words.followed[places + length - 2]
                    places, phrases = places[on], words.longer(places[on], phrases[on], length)
                held = np.flatnonzero(_in(marks, phrases))  # a longer phrase may be wanted where its beginning is not
                fresh, first = np.unique(phrases[held], return_index=True)
                new = ~np.isin(fresh, known)
                known = np.concatenate((known, fresh[new]))
                at = places[held[first[new]]]
                yield _spellings(fresh[new].view(np.int64), languages.take(pa.array(words.owners[at])),
                                 words.texts(at, length), np.full(len(at), length))
    return run


def _spellings(phrases: np.ndarray | None, languages: pa.Array, texts: pa.Array | None, words: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(words), pa.int64()) if phrases is None else pa.array(phrases), languages.cast(pa.string()),
         pa.nulls(len(words), pa.string()) if texts is None else texts, pa.array(words, pa.int64())],
        names=["phrase", "lang", "text", "words"])


def _filter_of(phrases: DataFrame) -> bytes:
    """A bit for each phrase's hash, in a compressed vector of fixed size; Spark gathers the bits of each 64-bit part."""
    bit = F.shiftrightunsigned("phrase", 64 - FILTER_BITS)
    parts = phrases.groupBy(F.shiftright(bit, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(phrase, {64 - FILTER_BITS}) & 63))")).alias("bits")).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    found[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return pa.compress(found.tobytes(), "zstd", asbytes=True)


def _bits(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 1 << (FILTER_BITS - 3), "zstd"), dtype=np.uint64)


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """(phrase, count) of all phrases of up to four words that occur at least ``least`` times, by hash.

    The shards are scanned in turn, again and again.  A scan counts words and
    every longer phrase that is active: both phrases of one word less inside
    it have been found often enough by then.  Phrases of all lengths are so
    counted side by side, each until it has met every shard once.  Tasks tell
    active phrases by a bit vector of fixed size; a phrase that passes by
    chance cannot be frequent, as one of its parts is not.
    """
    spark = texts.sparkSession
    state = spark.createDataFrame([], "phrase long, count long, since int")
    filters = []
    for step in range(LONGEST * SHARDS):
        reached = (F.col("count") >= least) & (F.col("phrase").bitwiseAND(3) < LONGEST - 1)
        filters.append(spark.sparkContext.broadcast(_filter_of(state.where(reached))))
        before = filters[step - SHARDS] if step >= SHARDS else None
        if before and before.value == filters[step].value:
            break  # nothing became active in a whole cycle
        found = texts.where(F.col("shard") == step % SHARDS).mapInArrow(_counted(filters[step], before), COUNTS)
        found = found.groupBy("phrase").agg(F.sum("count").alias("found"))
        state = state.join(found, "phrase", "full").select(
            "phrase", (F.coalesce("count", F.lit(0)) + F.coalesce("found", F.lit(0))).alias("count"),
            F.coalesce("since", F.lit(step)).alias("since"))
        unfinished = F.col("since") > step - SHARDS + 1
        state = sorted_buckets(state.where((F.col("count") >= least) | unfinished), "phrase", "phrase-counts")
    return state.where(F.col("count") >= least).select("phrase", "count")


def spellings(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """(phrase, lang, text, n, length) of the frequent phrases, and each language's words ``n`` where ``phrase`` is null.

    A part of the texts holds nearly all phrases that occur often.  The other
    texts are searched only for those that are missing there, so that a phrase
    is not written out and moved again from everywhere it occurs.
    """
    first = F.pmod(F.xxhash64("text"), F.lit(SPELLED_FIRST)) == 0

    def found(part: Column, wanted: DataFrame) -> DataFrame:
        marks = texts.sparkSession.sparkContext.broadcast(_filter_of(wanted))
        return written(texts.where(part).mapInArrow(_spelled(marks), SPELLED).groupBy("phrase", "lang", "text").agg(
            F.sum("words").alias("n"), F.max("words").cast("int").alias("length")), "phrase-spellings")

    some = found(first, frequent)
    others = found(~first, frequent.join(some, "phrase", "left_anti"))
    return some.unionByName(others)


def _part(first: int | Column, words: int | Column) -> Column:
    """Some words of a phrase, as text."""
    return F.array_join(F.slice(F.split("text", " "), first, words), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, and a null text is empty.  Letters A-Z are lower-cased.  Phrases lie within
    pieces between punctuation marks or line ends.  A phrase that occurs ``a``
    times, at least ``least``, is cut in two where floor(2,000,000 * a / (l + r)) is
    lowest, with ``l`` and ``r`` the parts' own counts; that is its ``score``.
    Phrases inside a longer one that has at least ``covered`` percent of their
    occurrences are left out.  The result has each language's ``top`` phrases,
    by score, count and text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``.  Rows that repeat count as often as they occur.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int")
    texts = written(documents.select(lang.alias("lang"), F.col("text").cast("string").alias("text"), shard.alias("shard"))
                    .withColumn("lang_hash", F.xxhash64("lang")), "phrase-texts", "shard")
    frequent = frequent_phrases(texts, least)
    spelled = spellings(texts, frequent)
    totals = spelled.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    found = spelled.where("phrase IS NOT NULL").select("phrase", "lang", "text", "length").distinct()
    counted = written(frequent.join(found, "phrase").select("lang", "text", F.col("count").alias("a"), "length"), "phrases")

    candidates, cut = counted.where("length > 1"), F.col("cut")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "text", "a", "cut", _part(F.lit(1), cut).alias("first"), _part(cut + 1, F.col("length") - cut).alias("rest"))
    parts = small(counted.select("lang", "text", "a"))
    cuts = cuts.join(parts.select("lang", F.col("text").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("text").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0)) div (l + r)")
    scored = cuts.groupBy("lang", "text", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inside = reduce(DataFrame.union, [
        candidates.where(F.col("length") > max(size, start + size - 2)).select(
            "lang", _part(F.lit(start), F.lit(size)).alias("text"), "a")
        for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)])
    longer = inside.groupBy("lang", "text").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "text"], "left").where(
        F.col("longer").isNull() | (F.expr("CAST(longer AS DECIMAL(20, 0)) * 100") < F.expr("CAST(a AS DECIMAL(20, 0))") * covered))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "text")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "lowest.l", "lowest.r", "n", "lowest.score")
