"""Repeated lines, periodic runs and phrases, each compared with a plain Python computation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cinerank.llm import phrases
from cinerank.llm.periodic_runs import periodic_runs
from cinerank.llm.repeated_lines import LineRuns, without_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "\n\n", " \t ", "É\né", "the end " * 3000, "a\x0bb\x0cc", "x"]


def _table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    types = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{types}").repartition(3)


def _runs(words, shortest, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items() if b - a >= max(shortest, repeats * p))


def test_lines_of_many_documents_are_dropped_from_all(spark):
    random.seed(5)
    menu = ["Home | About", " home | about\t", "Licence É", "", "Contact"]
    texts = ["\n".join(random.choice([*menu, f"own {i} {n}"]) for n in range(random.randint(1, 9))) for i in range(60)] + ODD
    held = Counter()
    for text in texts:
        held.update({line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")} - {""})
    got = {r.doc_id: r for r in without_repeated_lines(_table(spark, texts), min_documents=10).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[line.strip(" \t\n\x0b\x0c\r").translate(LOWER)] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_batches_of_lines_add_up_over_levels(spark):
    runs = LineRuns(spark, enough=3)
    for batch in ([1, 2, 2], [2, 3], [3, 1], [1, 4, None], [5]):
        runs.add(spark.createDataFrame([(line,) for line in batch], "line long"))
    assert {r.line for r in runs.repeated().collect()} == {1, 2}
    assert [len(level) for level in runs.levels] == [1, 0, 1]


def test_repeated_lines_of_an_empty_table(spark):
    assert without_repeated_lines(_table(spark, [])).collect() == []


def test_runs_match_a_plain_search(spark):
    random.seed(6)
    texts = list(ODD)
    for _ in range(150):
        words = random.choices("abcA"[:random.randint(1, 4)], k=random.randint(0, 30))
        texts.append(" ".join(words + words[-random.randint(1, 5):] * random.randint(0, 8) + ["z"] * random.randint(0, 2)))
    for shortest, repeats in ((6, 4), (2, 2)):
        got = {r.doc_id: r for r in periodic_runs(_table(spark, texts), shortest, repeats).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
            runs = [(0, 6000, 2)] if len(words) == 6000 else _runs(words, shortest, repeats)
            assert [(r.start, r.length, r.period) for r in got[i].runs] == runs
            cut = {place for start, length, period in runs for place in range(start + period, start + length)}
            assert got[i].collapsed == " ".join(w for place, w in enumerate(words) if place not in cut)


def _best_phrases(texts, langs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs, strict=True):
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    best = set()
    for lang, held in counts.items():
        found = {p: a for p, a in held.items() if a >= least and len(p) > 1}
        inside = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * held[p[i:i + size]]}
        rows = []
        for phrase, a in found.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * a // (held[phrase[:k]] + held[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), held[phrase[:cut]], held[phrase[cut:]]))
        best |= {(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1)}
    return best


def test_phrases_match_a_plain_count(spark):
    random.seed(7)
    said = ["New York City", "new york", "as soon as possible", "red", "green", "É t", "blue. sky", "of the", "the"]
    texts = [random.choice(" ,") .join(random.choices(said, k=random.randint(0, 12))) for _ in range(200)] + ODD
    langs = [random.choice(["en", "de", None]) for _ in texts]
    got = phrases.collocations(_table(spark, texts, lang=langs), least=8, top=15).collect()
    assert {tuple(r) for r in got} == _best_phrases(texts, langs, 8, 15)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(_table(spark, [], lang=[])).collect() == []


def test_each_phrase_is_spelled_from_one_part_of_the_texts(spark):
    # Made-up texts: all words are in many texts, and each phrase of two words is in one text only.
    texts = [f"red. w{i % 20}. {i}" for i in range(800)] + [f"red W{i} \t" * 30 for i in range(20)]
    table = _table(spark, texts).selectExpr("text", "'en' AS lang", "1L AS lang_hash", "int(doc_id % 2) AS shard")
    frequent = phrases.frequent_phrases(table, 30)
    found = phrases.spellings(table, frequent).where("phrase IS NOT NULL").join(frequent, "phrase").collect()
    assert sorted(r.text for r in found) == sorted(["red", *(f"w{i}" for i in range(20)), *(f"red w{i}" for i in range(20))])
