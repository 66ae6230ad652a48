"""Phrase fingerprints and the toxicity classifier on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cinerank.llm.fingerprints import fingerprint, phrase_lengths, similarity
from cinerank.llm.toxicity import toxicity, train


def words(rnd, k):
    return " ".join("".join(rnd.choices(["ka", "lo", "mi", "ren", "tu", "os"], k=rnd.randrange(1, 5))) for _ in range(k))


def test_phrases_are_new_and_cover_the_text():
    text = "abababababcabcabc"
    ends = np.cumsum(phrase_lengths(text)).tolist()
    phrases = [text[a:b] for a, b in zip([0, *ends], ends)]
    assert phrases == ["a", "b", "ab", "aba", "ba", "bc", "abc"]


def test_similar_texts_have_similar_fingerprints(spark):
    rnd = random.Random(6)
    base = words(rnd, 300)
    edited, other = base[:1300] + words(rnd, 40), words(rnd, 300)
    rows = [(1, base, base), (2, base, edited), (3, base, other), (4, None, ""), (5, None, base)]
    got = {r.id: r.s for r in spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", similarity("a", "b").alias("s")).collect()}
    assert got[1] == got[4] == 1 and got[5] == 0 and 0.5 < got[2] < 1 and got[3] < got[2] - 0.2
    assert spark.createDataFrame([("x",)], "a string").select(F.length(fingerprint("a"))).first()[0] == 512


def test_classifier_finds_marked_words_in_new_texts(spark):
    rnd = random.Random(7)
    bad = ["vrukko", "zzarpel", "quxxit"]

    def row(i):
        toxic = int(i % 5 == 0)
        text = words(rnd, rnd.choice([20, 200])).split()
        for _ in range(2 * toxic):
            text.insert(rnd.randrange(len(text)), rnd.choice(bad))
        return i, " ".join(text), toxic

    table = spark.createDataFrame([row(i) for i in range(900)] + [(-1, None, 0), (-2, "x", None)], "id long, text string, toxic int")
    model = train(table.where("id < 600"))
    got = table.where("id >= 600 OR id < 0").select("id", "toxic", toxicity(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.98 * len(got)
    assert train(table.limit(0)).scores(pa.array(["a", None])).tolist() == [0.5, 0.5]
