"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> set:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(rows, percent: int) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    best = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(best[a], best[b])
            changed |= best[a] != m or best[b] != m
            best[a] = best[b] = m
    return {i: (len(sets[i]), best[i]) for i in sets}


def made_up_corpus():
    """Texts made up for the test: chains of small edits, exact copies, unrelated and odd texts."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(25):
        text = rnd.choices(words, k=rnd.choice([8, 60, 200, 400]))
        for _ in range(rnd.choice([1, 2, 9])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rnd.choice([0, 1, 2])):
                text[rnd.randrange(len(text))] = rnd.choice(words)
    rows += [None, "", " \t\n", "one", "One", "one two three four", "a b c d e", "a b c d e", "A\tb\nc d  e", "\xa0 x", "é É"]
    rnd.shuffle(rows)
    return list(enumerate(rows, start=5))


def test_groups_equal_brute_force(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn(
        "component", F.lit(1))
    for percent in (85, 80):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
        assert got == smallest_reachable(rows, percent)


def test_large_group_meets_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("cinerank.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    rows = made_up_corpus()
    got = {r.doc_id: r.component_id for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: c for i, (_, c) in smallest_reachable(rows, 85).items()}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f"), (None, None)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (7, 2, 4, False),
                          (None, 0, None, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 99), (99, 99), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
