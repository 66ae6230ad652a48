"""Neighbour lists scored block by block, and recommendations from their beginnings, against all cosines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators.blocks import every_two, filed
from cinerank.operators.neighbours import _scored, nearest, packed
from cinerank.operators.recommend import best_per_seed, recommend_for_users
from cinerank.operators.similarity import cosine_within, top_k_per_key


@pytest.fixture(scope="module")
def vectors(spark):
    random.seed(3)
    rows = []
    for movie in range(150):
        terms = {"common", *random.choices("abcdefghijklmnopqrst", k=random.randint(1, 6))}
        weights = {t: random.choice([1.0, 2.0, 3.0]) * (0.3 if t == "common" else 1) for t in sorted(terms)}
        length = sum(w * w for w in weights.values()) ** 0.5
        rows += [(movie, t, w / length) for t, w in weights.items()]
    return spark.createDataFrame([*rows, (900, "alone", 1.0)], "movie_id long, term string, weight double").checkpoint()


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("block", [8192, 40])
def test_lists_equal_those_from_all_cosines(vectors, block):
    edges = cosine_within(vectors)
    for k in (1, 8, 500):
        assert (_rows(nearest(vectors, k, block=block), "movie_id", "rank", "other_id")
                == _rows(top_k_per_key(edges, "movie_id", "other_id", k), "movie_id", "rank", "other_id"))


def test_a_task_returns_no_more_for_more_blocks(vectors):
    documents = packed(vectors)
    pairs = every_two(filed(documents, 5).coalesce(1), filed(documents.withColumn("above", F.lit(0.0)), 1))
    best = pairs.mapInArrow(_scored(3, False), "movie_id long, other_id long, cos_sim double")
    assert (_rows(best, "movie_id", "other_id")
            == _rows(top_k_per_key(cosine_within(vectors), "movie_id", "other_id", 3), "movie_id", "other_id"))


def test_pairs_above_a_limit_from_some_sources(spark, vectors):
    sources = spark.createDataFrame([(1,), (1,), (5,), (900,), (12345,)], "movie_id long")
    above = cosine_within(vectors).filter("cos_sim > 0.5").join(sources.distinct(), "movie_id")
    assert (_rows(nearest(vectors, None, sources, above=0.5, block=40), "movie_id", "other_id")
            == _rows(above, "movie_id", "other_id"))


def test_no_vectors_have_no_neighbours(vectors):
    assert nearest(vectors.limit(0), 8).count() == 0


@pytest.mark.parametrize("depth", [3, 20])
def test_short_lists_recommend_the_same_as_all_cosines(spark, vectors, depth):
    random.seed(4)
    seeds = spark.createDataFrame([(u, random.randint(0, 160)) for u in range(40) for _ in range(random.randint(1, 6))],
                                  "user_id long, movie_id long").distinct().checkpoint()
    got = best_per_seed(seeds, lambda sources, k: nearest(vectors, k, sources), top_per_seed=4, depth=depth)
    none = seeds.filter(F.lit(False))
    want = recommend_for_users(seeds, none, cosine_within(vectors), top_per_seed=4)
    assert _rows(got, "user_id", "movie_id", "seed_id") == _rows(want, "user_id", "movie_id", "seed_id")


def test_unlike_seeds_need_no_deep_lists(spark):
    # Seed 0's neighbours are all close and seed 1's all far, so the end of seed 0's list hides those of seed 1.
    edges = [(0, 100 + i, 0.9 - i * 1e-4, i + 1) for i in range(60)] + [(1, 300 + i, 0.2 - i * 1e-4, i + 1) for i in range(60)]
    edges = spark.createDataFrame(edges, "movie_id long, other_id long, cos_sim double, rank int")
    asked = []

    def neighbours(sources, k):
        asked.append(k)
        found = edges.join(sources.drop("user_id").distinct(), "movie_id")
        return found.filter(f"rank <= {k}") if k else found.filter("cos_sim > above").drop("above")

    seeds = spark.createDataFrame([(7, 0), (7, 1)], "user_id long, movie_id long")
    got = best_per_seed(seeds, neighbours, top_per_seed=4, depth=20)
    want = [(7, first + i, seed) for seed, first in ((0, 100), (1, 300)) for i in range(4)]
    assert _rows(got, "user_id", "movie_id", "seed_id") == want
    assert asked == [20, None]


def test_vectors_are_not_copied_for_every_block(vectors, capsys):
    found = nearest(vectors, None, block=40)
    found.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan
    assert "Exchange" not in plan
    assert _rows(found, "movie_id", "other_id") == _rows(cosine_within(vectors), "movie_id", "other_id")
