"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.storage import VECTORS, summed_vectors, vector_rows
from cinerank.llm.words import chunks, text_bytes

ORDERS = (4, 5)
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
FIT_PAIRS = 1 << 20  # (row, n-gram) pairs of one slice of a fitting step
SLICES = 32
FIT_ROWS = 12_000
STEPS = 150
PENALTY = 1e-4
CERTAIN = 4.0


def _letters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of each letter as one 32-bit number, with A-Z in lower case."""
    letters = data[starts].astype(np.uint32)
    letters[(letters >= ord("A")) & (letters <= ord("Z"))] += 32
    sizes = np.diff(np.append(starts, len(data)))
    for place in range(1, 4):
        longer = np.flatnonzero(sizes > place)
        letters[longer] = letters[longer] << np.uint32(8) | data[starts[longer] + place]
    return letters


def ngrams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed character n-grams of each text, and where each text's begin (and the end).

    With ``wanted``, a boolean for each feature, the others are left out.
    """
    data, offsets = text_bytes(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    letters = _letters(data, starts)
    number = np.uint32 if len(texts) <= 1 << (32 - FEATURE_BITS) else np.uint64
    owners = np.repeat(np.arange(len(texts), dtype=number), np.diff(np.searchsorted(starts, offsets)))
    found, step = [np.zeros(0, number)], np.uint32(0x9E3779B1)
    sums = letters
    for order in range(2, ORDERS[-1] + 1):
        sums = sums[:-1] * step + letters[order - 1:]
        if order in ORDERS and len(sums):
            mixed = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * order)
            features = (mixed ^ (mixed >> np.uint32(13))) >> np.uint32(32 - FEATURE_BITS)
            inside = owners[:len(features)] == owners[order - 1:]
            if wanted is not None:
                inside &= wanted[features]
            found.append(owners[:len(features)][inside] << number(FEATURE_BITS) | features[inside])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.concatenate((np.ones(min(1, len(pairs)), bool), pairs[1:] != pairs[:-1]))]
    sizes = np.bincount((pairs >> number(FEATURE_BITS)).astype(np.int64), minlength=len(texts))
    return (pairs & number(FEATURES - 1)).astype(np.int32), np.concatenate(([0], np.cumsum(sizes)))


@dataclass
class Classifier:
    """Weights of the hashed n-grams and the constant; its size does not depend on the data."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of being toxic."""
        features, first = ngrams(texts, self.weights != 0)
        sums = np.concatenate(([0.0], np.cumsum(self.weights[features], dtype=np.float64)))
        return 1 / (1 + np.exp(-np.clip(self.constant + sums[first[1:]] - sums[first[:-1]], -500, 500)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    for batch in chunks(batches):
        features, first = ngrams(batch.column("text"))
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False) == 1, np.diff(first))
        of_toxic = np.bincount(features[toxic], minlength=FEATURES)
        counts += [np.bincount(features, minlength=FEATURES) - of_toxic, of_toxic]
    yield vector_rows(dict(enumerate(counts.reshape(2 * SLICES, -1))))


def _fitted(ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = ratios.value
        columns, sizes, labels = [], [], []
        for batch in chunks(batches):
            features, first = ngrams(batch.column("text"), scale != 0)
            columns.append(features)
            sizes.append(np.diff(first))
            labels.append(batch.column("toxic").to_numpy(zero_copy_only=False))
        if labels:
            weights, constant = fit(np.concatenate(columns), np.concatenate(sizes), np.concatenate(labels), scale)
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()]), pa.array([constant])],
                                             names=["weights", "constant"])
    return run


def fit(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on present n-grams times ``scale``, by gradient steps with adaptive rates."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + FIT_PAIRS, FIT_PAIRS)).clip(0, len(sizes)))
    cuts = np.unique(np.concatenate(([0], cuts, [len(sizes)])))
    slices = [(slice(a, b), features[ends[a]:ends[b]], np.repeat(np.arange(b - a, dtype=np.int32), sizes[a:b]))
              for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    parameters = np.zeros(FEATURES + 1)
    parameters[-1] = np.log(share / (1 - share))
    speed, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        scaled, slope = parameters[:-1] * scale, np.zeros(FEATURES + 1)
        for part, columns, rows in slices:
            margins = np.bincount(rows, scaled[columns], part.stop - part.start) + parameters[-1]
            errors = 1 / (1 + np.exp(-np.clip(margins, -500, 500))) - labels[part]
            slope[:-1] += np.bincount(columns, errors[rows], FEATURES)
            slope[-1] += errors.sum()
        slope[:-1] *= scale
        slope /= len(sizes)
        slope[:-1] += PENALTY * parameters[:-1]
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        parameters -= 0.04 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weights = parameters[:-1] * scale
    weights[np.abs(weights) < 1e-4] = 0
    return weights, float(parameters[-1])


def log_count_ratios(clean: np.ndarray, toxic: np.ndarray, clean_count: int, toxic_count: int) -> np.ndarray:
    """Naive Bayes log-count ratios of the n-grams; 0 where the classes differ by less than chance explains."""
    share = (clean + toxic) / max(1, clean_count + toxic_count)
    error = np.sqrt(share * (1 - share) * (1 / max(1, clean_count) + 1 / max(1, toxic_count)))
    apart = np.abs(toxic / max(1, toxic_count) - clean / max(1, clean_count)) > CERTAIN * error
    ratios = np.log((toxic + 1) / (toxic + 1).sum()) - np.log((clean + 1) / (clean + 1).sum())
    return np.where(apart, ratios, 0.0)


def train(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Classifier:
    """Learn from rows with ``text`` and ``toxic`` (0 or 1); rows with another label are left out.

    The log-count ratios come from all labelled rows.  The linear weights are
    fitted, in one task, on a random sample of about ``fit_rows`` rows.  Without
    any labelled row, every text scores 0.5.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.where("toxic IN (0, 1)")
    count, toxic_count = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not count:
        return Classifier(np.zeros(FEATURES), 0.0)
    parts = summed_vectors(rows.mapInArrow(_class_counts, VECTORS))
    counts = np.concatenate([parts[i] for i in range(2 * SLICES)]).reshape(2, -1)
    ratios = log_count_ratios(*counts, count - toxic_count, toxic_count)
    share = min(1.0, fit_rows / count)
    sample = rows.sample(share, seed=7).repartition(1)
    found = sample.mapInArrow(_fitted(spark.sparkContext.broadcast(ratios)), "weights binary, constant double").first()
    if found is None:
        return Classifier(np.zeros(FEATURES), 0.0)
    return Classifier(np.frombuffer(found.weights, "<f4"), found.constant)


def toxicity(classifier: Classifier, text: Column | str) -> Column:
    """Each text's probability of being toxic; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        return pd.Series(np.concatenate([classifier.scores(b.column("text")) for b in chunks([batch])] or [np.zeros(0)]))

    return score(text)
