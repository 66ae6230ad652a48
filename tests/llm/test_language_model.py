"""The coded sequences, and the language model against plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cinerank.llm.language_model import STRENGTHS, score, train
from cinerank.llm.monotone import Monotone


def test_monotone_finds_the_last_value_of_a_full_word():
    for count in range(1, 70):
        for most in range(count, count + 140):
            ordered = np.array([*range(count - 1), most], dtype=np.uint64)
            assert Monotone.of(ordered).find(ordered).tolist() == list(range(count))


@given(st.sets(st.integers(0, 2**64 - 1) | st.integers(0, 500) | st.integers(2**40, 2**40 + 900), min_size=1, max_size=600))
@settings(max_examples=200, deadline=None)
def test_monotone_finds_every_value_and_no_other(values):
    ordered = np.array(sorted(values), dtype=np.uint64)
    coded = Monotone.of(ordered)
    assert np.array_equal(coded.values(), ordered)
    assert np.array_equal(Monotone.from_bytes(*coded.to_bytes()).values(), ordered)
    assert coded.find(ordered).tolist() == list(range(len(ordered)))
    others = [v for v in [*(int(x) + 1 for x in ordered), 0, 2**63, 2**64 - 1] if v < 2**64 and v not in values]
    assert set(coded.find(np.array(others, dtype=np.uint64)).tolist()) <= {-1}


def test_monotone_holds_large_sequences():
    values = np.unique(np.random.default_rng(1).integers(0, 2**50, 200_000, dtype=np.uint64))
    coded = Monotone.of(values)
    assert np.array_equal(coded.find(values), np.arange(len(values)))
    assert sum(a.nbytes for a in coded.arrays().values()) < 4.9 * len(values)


def chances(texts):
    """Unquantised chances of each token of a text, from plain counts."""
    tokens = [["</s>", *(t or "").split(), "</s>"] for t in texts]
    one, two, three = Counter(), Counter(), Counter()
    for t in tokens:
        one.update(t[1:])
        two.update(zip(t, t[1:]))
        three.update(zip(t, t[1:], t[2:]))
    total, vocabulary = sum(one.values()), len(one)

    def of(text):
        t = ["</s>", *(text or "").split(), "</s>"]
        out = []
        for i in range(1, len(t)):
            base = p = (one[t[i]] + 0.1) / (total + 0.1 * (vocabulary + 1))
            if one[t[i - 1]]:
                p = (two[t[i - 1], t[i]] + STRENGTHS[0] * p) / (one[t[i - 1]] + STRENGTHS[0])
            if i > 1 and two[t[i - 2], t[i - 1]]:
                p = (three[t[i - 2], t[i - 1], t[i]] + STRENGTHS[1] * p) / (two[t[i - 2], t[i - 1]] + STRENGTHS[1])
            out.append((base, p, one[t[i]] > 0))
        return out
    return of, total


def test_scores_equal_plain_counting(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]

    def text():
        out = [rnd.choice(words)]
        while rnd.random() < 0.97:
            out.append(words[(words.index(out[-1]) * 7 + rnd.choice([1, 1, 1, 2, 5])) % 60])
        return " ".join(out)

    seen = [text() for _ in range(150)] + [None, "", "w1"]
    new = [text() for _ in range(30)] + [None, " ", "unseen words w3 w4"]
    model = train(spark.createDataFrame([(t,) for t in seen], "text string"))
    of, total = chances(seen)
    assert model.tokens == total
    got = score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string").selectExpr(
        "upper(text) AS text", "doc_id", "1 AS score"), model).collect()
    assert len(got) == len(new)
    for r in got:
        want = of(new[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(want), sum(w[2] for w in want))
        assert math.isclose(r.base_score, sum(math.log10(w[0]) for w in want), rel_tol=1e-9)
        assert abs(r.score - sum(math.log10(w[1]) for w in want)) < 0.03 * len(want)
    assert sum(r.score for r in got) > sum(r.base_score for r in got) * 0.8
    empty = train(spark.createDataFrame([], "text string"))
    assert [(r.n_tokens, r.n_known) for r in score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"),
                                                 empty).collect()] == [(3, 0)]
