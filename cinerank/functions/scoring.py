"""Scores: the weighted rating and rounding for stable rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to this many decimals before ranking and thresholds, so
# rankings do not depend on the order in which sums were added up.
SCORE_DECIMALS = 6


def weighted_rating(v: Column, r: Column, m: Column, c: Column) -> Column:
    """v/(v+m)*R + m/(v+m)*C; null when v or R is null or v+m is 0."""
    v = v.cast("double")
    m = m.cast("double")
    total = v + m
    return F.try_divide(v, total) * r + F.try_divide(m, total) * c


def rank_score(c: Column) -> Column:
    return F.round(c, SCORE_DECIMALS)


def dense_cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length numeric arrays; 0 when either has zero length.

    Computed with higher-order functions (``zip_with`` and ``aggregate``), so it
    stays a native expression.
    """
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    nb = F.sqrt(F.aggregate(F.transform(b, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    return F.coalesce(F.try_divide(dot, na * nb), F.lit(0.0))
