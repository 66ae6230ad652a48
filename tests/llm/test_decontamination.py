"""Benchmark passages planted in made-up documents."""

from __future__ import annotations

import random

import numpy as np

from cinerank.llm.decontamination import benchmark_matches, edits, without_benchmark


def distance(a, b) -> int:
    """Edit distance between ``a`` and the closest start of ``b``, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_edits_equal_the_textbook_table():
    rnd = random.Random(2)
    for _ in range(300):
        a = np.array(rnd.choices(range(6), k=rnd.randrange(1, 12)), np.uint64)
        b = np.array(rnd.choices(range(6), k=rnd.randrange(0, 14)), np.uint64)
        want = distance(a.tolist(), b.tolist())
        assert edits(a, b, 4) == (want if want <= 4 else None)


def test_finds_planted_passages_and_leaves_clean_documents(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [rnd.choices(words, k=rnd.choice([5, 9, 14, 40, 70])) for _ in range(40)]
    benchmark = [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "w1 w2")]
    docs, exact, edited = [(900, None), (901, " \n"), (None, " ".join(items[0]))], {(None, 0)}, set()
    for d in range(400):
        text = rnd.choices(words, k=rnd.choice([0, 5, 300]))
        if d % 4 == 0:
            i = rnd.randrange(40)
            passage = list(items[i])
            if d % 8 == 0 and len(passage) >= 14:
                passage[rnd.randrange(len(passage))] = "changed"
                del passage[rnd.randrange(len(passage))]
                edited.add((d, i))
            else:
                exact.add((d, i))
            at = rnd.randrange(len(text) + 1)
            text[at:at] = [w.upper() for w in passage]
        docs.append((d, "\n ".join(text)))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    items_table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(documents, items_table).collect()}
    assert {k for k, e in got.items() if e == 0} == exact
    assert set(got) <= exact | edited and len(set(got) & edited) >= 0.9 * len(edited)
    kept = without_benchmark(documents.selectExpr("text", "doc_id", "1 AS item_id"), items_table)
    assert kept.columns == ["text", "doc_id", "item_id"]
    found = {d for d, _ in got}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in found)
    assert benchmark_matches(documents, items_table.limit(0)).collect() == []
    assert without_benchmark(documents.limit(0), items_table).collect() == []


def test_finds_every_passage_up_to_a_fifth_of_edits(spark):
    """Made-up passages that lack their beginning, or have as many edits as allowed, anywhere."""
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [rnd.choices(words, k=rnd.choice([5, 9, 15, 37, 60])) for _ in range(60)]
    docs, most = [], {}
    for d in range(600):
        item = items[d % 60]
        passage, most[d] = list(item), len(item) // 5
        if d % 3 == 0:
            del passage[:most[d]]
        elif d % 3 == 1:
            passage[:most[d]] = ["changed"] * most[d]
        else:
            for _ in range(most[d]):
                at = rnd.randrange(len(passage))
                passage[at:at + rnd.randrange(2)] = rnd.choice([[], ["changed"]])
        docs.append((d, " ".join(rnd.choices(words, k=rnd.randrange(50)) + passage + rnd.choices(words, k=rnd.randrange(50)))))
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()}
    assert set(got) == {(d, d % 60) for d, _ in docs}
    assert all(e <= most[d] for (d, _), e in got.items())
