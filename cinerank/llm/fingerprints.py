"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cinerank.llm.words import chunks, slice_hashes, text_bytes

MINIMA = 128
_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)


def phrase_lengths(text: str) -> list[int]:
    """Lengths of the phrases of a text: each is the shortest string from there that no earlier phrase equals.

    What is left at the end, if an earlier phrase equals it, is no phrase.
    """
    seen, lengths, phrase = set(), [], ""
    add, append = seen.add, lengths.append
    for letter in text:
        phrase += letter
        if phrase not in seen:
            add(phrase)
            append(len(phrase))
            phrase = ""
    return lengths


def signatures(texts: pa.Array) -> np.ndarray:
    """For each text, the smallest value of each hash function over its phrases, in 16 bits."""
    data, offsets = text_bytes(texts)
    whole = data.tobytes().lower().decode("latin-1")  # one letter for each byte
    lengths = [np.array(phrase_lengths(whole[a:b]), dtype=np.int64)
               for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    counts = [len(own) for own in lengths]
    out = np.full((len(texts), MINIMA), 0xFFFF, dtype=">u2")
    if sum(counts):
        filled = np.flatnonzero(counts)
        first = np.concatenate(([0], np.cumsum(counts)))[filled]
        ends = np.concatenate([a + np.cumsum(own) for a, own in zip(offsets[:-1], lengths, strict=True)])
        starts = ends - np.concatenate(lengths)
        hashes = slice_hashes(data, starts, ends)
        for k in range(MINIMA):
            values = ((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32)).astype(np.uint32)
            out[filled, k] = np.minimum.reduceat(values, first) & 0xFFFF
    return out


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """A text's fingerprint, 512 hexadecimal digits; a null text has that of an empty one.

    The text is cut into phrases as a Lempel-Ziv compressor does, over bytes
    with letters A-Z in lower case.  The smallest hashes of the set of phrases
    stand for it, so texts that share much of their phrases have similar
    fingerprints and equal texts have equal ones.
    """
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    return pd.Series([row.tobytes().hex() for b in chunks([batch]) for row in signatures(b.column("text"))], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal minima of two fingerprints, from 0 to 1; estimates the share of common phrases.  Null if one is null."""
    both = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if both.any():
        left, right = (np.frombuffer("".join(s[both]).encode(), dtype="S4").reshape(-1, MINIMA) for s in (a, b))
        out[both] = (left == right).mean(axis=1)
    return pd.Series(out).astype(object).where(both, None)


def similarity(a: Column | str, b: Column | str) -> Column:
    """Likeness of two texts by their fingerprints."""
    return likeness(fingerprint(a), fingerprint(b))
