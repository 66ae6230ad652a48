"""Tokenizer, n-grams, idf and hashed buckets on small inputs built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinerank.functions.text import remove_stop_words, stop_words, tokenize, word_ngrams
from cinerank.operators import text as tx


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed integer (a brute-force reference)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket_of(term: str, n: int = 1 << 14) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def test_tokenizer_keeps_punctuation_and_skips_empty(spark):
    df = spark.createDataFrame([(1, "Hello, И  World!"), (2, ""), (3, None), (4, "a b\tc\x0bd")],
                               "id long, text string")
    got = {r["id"]: r["t"] for r in df.select("id", tokenize(F.col("text")).alias("t")).collect()}
    assert got[1] == ["hello,", "и", "world!"]
    assert got[2] == []
    assert got[3] == []
    # A no-break space does not split; a vertical tab does.
    assert got[4] == ["a b", "c", "d"]


def test_stop_words_keep_order_and_repeats(spark):
    words = stop_words("russian")
    assert len(words) == 151 and "и" in words
    df = spark.createDataFrame([(["мир", "и", "мир,", "и", "мир"],)], "t array<string>")
    out = df.select(remove_stop_words(F.col("t"), ("и", "мир")).alias("k")).first()["k"]
    assert out == ["мир,"]


def test_bigrams_need_two_tokens(spark):
    df = spark.createDataFrame([(["one"],), ([],), (["a", "b", "c"],)], "t array<string>")
    got = [r["g"] for r in df.select(word_ngrams(F.col("t"), 2).alias("g")).collect()]
    assert got == [[], [], ["a b", "b c"]]


def test_idf_with_minimum_document_frequency(spark):
    # 8 documents; term x in all 8, y in 5, z in 4.
    docs = []
    for i in range(8):
        words = ["x"] + (["y"] if i < 5 else []) + (["z"] if i < 4 else [])
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "movie_id long, text string")
    idf = {r["term"]: r["idf"] for r in tx.fit_idf(df, words=()).collect()}
    assert idf["x"] == 0.0
    assert math.isclose(idf["y"], math.log(9 / 6), rel_tol=1e-12)
    assert idf["z"] == 0.0


def test_hashed_buckets_match_murmur3(spark):
    terms = ["a", "abc", "abcd", "фильм", "red ring", "é", "жёлтый,"]
    df = spark.createDataFrame([(i, [t]) for i, t in enumerate(terms)], "movie_id long, terms array<string>")
    got = {r["movie_id"]: r["bucket"] for r in tx.hashed_bucket_counts(df).collect()}
    assert [got[i] for i in range(len(terms))] == [bucket_of(t) for t in terms]
    assert [got[i] for i in range(5)] == [8803, 7784, 9676, 5578, 11952]


def test_hashed_counts_sum_collisions(spark):
    df = spark.createDataFrame([(1, ["a", "a", "b"])], "movie_id long, terms array<string>")
    got = {r["bucket"]: r["tf"] for r in tx.hashed_bucket_counts(df).collect()}
    assert got == ({bucket_of("a"): 2, bucket_of("b"): 1} if bucket_of("a") != bucket_of("b")
                   else {bucket_of("a"): 3})


def test_unit_weights_have_unit_length(spark):
    docs = spark.createDataFrame([(i, f"w{i % 3} common w{i % 2} extra{i % 5}") for i in range(30)],
                                 "movie_id long, text string")
    idf, vectors = tx.corpus_vectors(docs, words=())
    norms = vectors.groupBy("movie_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in norms)
    assert vectors.filter(F.col("weight") <= 0).count() == 0


def test_lemmatize_replaces_known_forms(spark):
    tokens = spark.createDataFrame([(1, ["фильмы", "про", "котов"]), (2, [])], "movie_id long, tokens array<string>")
    lemmas = spark.createDataFrame([("фильмы", "фильм"), ("котов", "кот")], "form string, lemma string")
    got = {r["movie_id"]: r["tokens"] for r in tx.lemmatize_tokens(tokens, lemmas).collect()}
    assert got == {1: ["фильм", "про", "кот"], 2: []}


def test_salted_hot_terms_give_the_same_cosines(spark):
    from cinerank.operators.similarity import cosine_from, cosine_within

    docs = spark.createDataFrame([(i, f"common w{i % 4} x{i % 3} y{i % 7}") for i in range(40)],
                                 "movie_id long, text string")
    _, vectors = tx.corpus_vectors(docs, words=(), min_doc_freq=1)
    plain = {(r["movie_id"], r["other_id"]): r["cos_sim"] for r in cosine_within(vectors).collect()}
    salted = {(r["movie_id"], r["other_id"]): r["cos_sim"] for r in cosine_within(vectors, block=3).collect()}
    assert plain.keys() == salted.keys() and plain
    assert all(math.isclose(plain[k], salted[k], rel_tol=1e-12) for k in plain)
    assert all(plain[(a, b)] == plain[(b, a)] for a, b in plain)
    sources = spark.createDataFrame([(1,), (5,)], "movie_id long")
    part = {(r["movie_id"], r["other_id"]): r["cos_sim"] for r in cosine_from(sources, vectors, block=3).collect()}
    assert part == {k: v for k, v in plain.items() if k[0] in (1, 5)} or all(
        math.isclose(part[k], plain[k], rel_tol=1e-12) for k in part)
    assert set(part) == {k for k in plain if k[0] in (1, 5)}


def test_refreshed_idf_equals_a_full_fit(spark):
    """Documents that are new, gone, changed, null and repeated words; terms that rise above the threshold or vanish."""
    from cinerank.operators import text as tx

    schema = "movie_id long, text string"
    before = spark.createDataFrame([(1, "a b b c"), (2, "a b"), (3, "a gone"), (4, None), (5, "b c d")], schema)
    after = spark.createDataFrame([(1, "a b b c"), (2, "a d d"), (4, "c a"), (5, None), (6, "d new")], schema)
    for n in (1, 2):
        saved = tx.fit_idf(before, n, words=(), min_doc_freq=2)
        got = tx.refreshed_idf(saved, before, after, n, (), 2)
        want = tx.fit_idf(after, n, words=(), min_doc_freq=2)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
        assert got.schema["df"].dataType == want.schema["df"].dataType
        emptied = tx.refreshed_idf(saved, before, before.limit(0), n, (), 2)
        assert emptied.collect() == []


def test_refreshed_model_is_found_by_a_later_load(spark, sf_small, scratch):
    from cinerank.plans import text_jobs
    from cinerank.plans.context import Catalog

    tables = {name: Catalog(spark, sf_small)[name] for name in ("movie_details", "movie_credits", "movie_keywords")}
    before = Catalog(spark, tables=tables | {"movie_details": tables["movie_details"].filter("id % 5 != 0")})
    after = Catalog(spark, tables=tables)
    refreshed = text_jobs.refresh_text_model(spark, before, after, "content", f"{scratch}/models")
    loaded, _ = text_jobs.load_or_fit(spark, after, "content", f"{scratch}/models")
    assert loaded.inputFiles() == refreshed.inputFiles() != []
    fitted, _ = text_jobs.load_or_fit(spark, after, "content", f"{scratch}/fitted")
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, fitted.collect()))
