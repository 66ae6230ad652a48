"""Token ids, counts, files and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.llm.packing import TERMS, Neighbours, compact, corpus_statistics, pack_documents, rarities, weighed
from cinerank.llm.related import deal_by_content
from cinerank.llm.token_counts import count_tokens
from cinerank.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files
from cinerank.llm.tokenizing import encode, tokenizer_path

# Made up for the test: texts with odd spacing, contractions, digits, other scripts and a special token's string.
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "it's we'll  THEY'RE", "x<|endoftext|>y z", "<|endoftext|>",
       "né ñandú, été. ½ ²", "日本語 テスト", " x  y \x85z", "é àb", "12 345,6 7.8", "🙂 🙂🙂 a🙂", "\x1c a \x1c",
       "word " * 3000, "z" * 5000, "ǅ ʰ ª", "a,b c, d. e., f"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_equals_library(library):
    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "The", "ñ", "'s", "1", ".", ",", "<|endoftext|>", "\xa0", "é"])
                    | st.text(max_size=4)).map("".join))
    def check(text):
        assert np.frombuffer(encode(tokenizer_path("byte_bpe_50k.json"), text), "<u4").tolist() == library(text)

    for text in ODD:
        assert np.frombuffer(encode(tokenizer_path("byte_bpe_50k.json"), text), "<u4").tolist() == library(text)
    check()


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=900))
@settings(max_examples=100, deadline=None)
def test_pack_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    segment = pack(ids)
    assert np.array_equal(unpack(segment, len(ids)), ids)
    if len(ids) > BLOCK:
        assert np.array_equal(unpack(segment, min(len(ids), 2 * BLOCK), 1, 2), ids[BLOCK:2 * BLOCK])


def rows():
    return [(None, "no id"), *[(1000 - i, t) for i, t in enumerate(ODD)], (990, ODD[10])]


SCHEMA = "doc_id long, text string"


def test_token_files_round_trip(spark, library, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(rows(), SCHEMA), scratch + "/a", path)
    got = sorted(read_token_files(spark, scratch + "/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows()), key=lambda i: (i is not None, i))
    assert np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist() == [r.start for r in got]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (str(i), library(t) + [0]) for i, t in rows())
    write_token_files(spark.createDataFrame([], SCHEMA), scratch + "/b", path)
    assert read_token_files(spark, scratch + "/b").collect() == []


def test_counts_equal_library(spark, library):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = sorted(map(tuple, count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).collect()), key=str)
    want = [(i, len((t or "").encode()), len(library(t)), len(library(t)) > 512) for i, t in rows()]
    assert got == sorted(want, key=str)
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.n_tokens for r in count_tokens(docs, path).where("doc_id = 991").collect()} == {len(pieces.encode(ODD[9]))}
    assert count_tokens(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).collect() == []


def test_sequences_hold_every_id_once_without_padding(spark, library):
    rnd = random.Random(1)
    topics = [[f"{t}{i}" for i in range(40)] for t in "abcd"]
    table = rows() + [(i, " ".join(rnd.choices(topics[i % 4], k=rnd.randrange(200)))) for i in range(300)]
    got = pack_documents(spark.createDataFrame(table, SCHEMA), tokenizer_path("byte_bpe_50k.json"), window=256).collect()
    sequences, texts = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length and r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    for i, text in table:
        if i != 990:
            parts = sorted(texts[i])
            assert sum((p[3] for p in parts), []) == library(text) + [1]
            assert parts[0][2] == sum(p[1] for p in parts)
    assert sum(p[1] for p in texts[990]) == 2 * len(library(ODD[10]) + [1])


def test_neighbours_share_a_sequence(spark):
    """Pairs of documents about one made-up subject meet more often than chance would have it."""
    table = [(i, " ".join([f"s{i // 2}"] * 3 + [f"s{i // 2}x"] * 3 + [f"n{i}y{k}" for k in range(6)])) for i in range(200)]
    docs = spark.createDataFrame(table, SCHEMA).coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    got = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), window=128).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    places = {}
    for r in got:
        places.setdefault(r.doc_id // 2, []).append(r.sequence_id)
    assert sum(len(set(p)) < len(p) for p in places.values()) > 60


def test_neighbours_meet_whatever_the_number_of_partitions(spark):
    table = [(i, " ".join([f"s{i % 100}"] * 3 + [f"s{i % 100}x"] * 3 + [f"n{i}y{k}" for k in range(6)])) for i in range(200)]
    got = pack_documents(spark.createDataFrame(table, SCHEMA), tokenizer_path("byte_bpe_50k.json"), window=128).collect()
    places = {}
    for r in got:
        places.setdefault(r.doc_id % 100, []).append(r.sequence_id)
    assert sum(len(set(p)) < len(p) for p in places.values()) > 60


def test_related_documents_share_a_shard_and_copies_are_spread(spark):
    """Made-up documents of 40 subjects, and one document repeated under 400 ids."""
    rnd = random.Random(3)
    subjects = [[f"s{s}w{i}" for i in range(30)] for s in range(40)]
    table = [(i, " ".join(rnd.choices(subjects[i % 40], k=40) + rnd.choices("abcdefgh", k=40))) for i in range(800)]
    table += [(1000 + i, "one text that many ids have " * 8) for i in range(400)]
    docs = spark.createDataFrame([*table, (5000, None), (5001, "")], SCHEMA)
    frequencies, total, _, _ = corpus_statistics(docs.select("text"))
    rows = deal_by_content(docs, rarities(frequencies, total), total, 8).withColumn("at", F.spark_partition_id()).collect()
    assert sorted((r.doc_id, r.text) for r in rows if r.text) == sorted((i, t) for i, t in table)
    assert len(rows) == 1202 and all(r.at == r.shard for r in rows)
    shard = {r.doc_id: r.shard for r in rows}
    together = [shard[i] == shard[i + 40] for i in range(760)]
    assert sum(together) > 0.7 * len(together)
    assert max(Counter(shard.values()).values()) < 3 * 1202 / 8 and len({shard[1000 + i] for i in range(400)}) > 1


def test_neighbours_by_further_terms_follow_those_by_the_weightiest():
    held = [range(40), range(35, 40), range(10)]
    pairs = np.array([d * TERMS + t for d, terms in enumerate(held) for t in terms])
    counts = np.array([40 - p % TERMS for p in pairs])
    rarity = rarities(np.bincount(pairs % TERMS, minlength=TERMS), 100)
    index = Neighbours([weighed(pairs, counts, np.array([820, 15, 355]), rarity, 400.0)])
    assert list(index.of(0, np.array([False, True, True]))) == [2, 1]


def test_index_of_parts_files_every_shared_term():
    """Random made-up documents, filed in parts, against BM25 sums over all terms in plain Python."""
    rnd = np.random.default_rng(5)
    documents = [np.unique(rnd.integers(0, 40, rnd.integers(0, 12)), return_counts=True) for _ in range(60)]
    lengths = np.array([int(c.sum()) for _, c in documents])
    rarity, parts, expected = rnd.random(TERMS) + 0.1, [], {}
    for start in range(0, 60, 7):
        own = documents[start:start + 7]
        pairs = np.concatenate([i * TERMS + t for i, (t, _) in enumerate(own)]).astype(np.int64)
        parts.append(weighed(pairs, np.concatenate([c for _, c in own]), lengths[start:start + 7], rarity, 6.0))
    for d, (terms, counts) in enumerate(documents):
        for t, n in zip(terms.tolist(), counts.tolist()):
            expected.setdefault(t, {})[d] = rarity[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * lengths[d] / 6.0))
    index = Neighbours(parts)
    for t in range(40):
        span = slice(index.starts[t], index.starts[t + 1])
        want = expected.get(t, {}) if len(expected.get(t, {})) > 1 else {}
        assert dict(zip(index.owners[span].tolist(), index.weights[span].tolist())) == pytest.approx(want, rel=1e-5)
    for d, (terms, _) in enumerate(documents):
        asked = index.query_terms[index.query_starts[d]:index.query_starts[d + 1]].tolist()
        shared = [t for t in terms.tolist() if len(expected[t]) > 1]
        assert asked == sorted(shared, key=lambda t: -expected[t][d])


def test_ids_are_held_in_two_bytes_where_they_fit():
    for ids, size in (([], 2), ([1, 65_535], 2), ([1, 65_536], 4)):
        held = compact(np.array(ids, dtype="<u4").tobytes())
        assert (held.tolist(), held.itemsize) == (ids, size)


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path("x").startswith(os.environ["TOKENIZER_DIR"])
