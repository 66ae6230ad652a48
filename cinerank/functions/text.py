"""Text expressions: normalized keys, tokens, stop-word removal and word n-grams.

All of them are native Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

import os
import zipfile
from functools import lru_cache
from pathlib import Path

import pyspark
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the tokenizer and the key normalizers understand it: space,
# tab, line feed, vertical tab, form feed and carriage return.  The no-break
# space is not white space.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"
_EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_case(c: Column) -> Column:
    """Lower-case each code point by itself: a final sigma and a dotted capital I get no special form."""
    return F.lower(F.translate(c, "Σİ", "σi"))


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (the no-break space stays)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def search_key(c: Column | str) -> Column:
    """Lower-cased, edge-stripped text; null when nothing is left."""
    key = strip_white_space(lower_case(_col(c)))
    return F.when(key != "", key)


def title_key(c: Column | str) -> Column:
    """Lower-cased, edge-stripped text with inner runs of white space made one space."""
    key = F.regexp_replace(strip_white_space(lower_case(_col(c))), f"{WHITE_SPACE}+", " ")
    return F.when(key != "", key)


def tokenize(c: Column | str) -> Column:
    """Lower-case, split at runs of white space and drop empty tokens.

    Punctuation stays attached to its word.  A null text gives no tokens.
    """
    text = F.coalesce(_col(c), F.lit(""))
    return F.array_remove(F.split(lower_case(text), f"{WHITE_SPACE}+"), "")


@lru_cache(maxsize=8)
def stop_words(language: str = "russian") -> tuple[str, ...]:
    """Spark's built-in stop-word list for a language (the Snowball lists).

    The list is read from the resource file that ships inside Spark's MLlib
    jar, so no running JVM is needed; a running session is the fallback.
    """
    resource = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
    for folder in _spark_homes():
        for jar in sorted(folder.glob("jars/spark-mllib_*.jar")):
            with zipfile.ZipFile(jar) as z:
                if resource in z.namelist():
                    return tuple(w for w in z.read(resource).decode("utf-8").split("\n") if w.strip())
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def _spark_homes() -> list[Path]:
    """Folders that may hold Spark's jars: SPARK_HOME, and those above PySpark's code, which may lie in a zip file."""
    named = [Path(os.environ["SPARK_HOME"])] if os.environ.get("SPARK_HOME") else []
    return [*named, *Path(pyspark.__file__).parents]


def remove_stop_words(tokens: Column | str, words: tuple[str, ...] | list[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats."""
    words = list(words)
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(*words))


def word_ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Space-joined n-grams of consecutive tokens; fewer than n tokens give none."""
    arr = _col(tokens)
    if n == 1:
        return arr
    if n != 2:
        count = F.size(arr) - (n - 1)
        return F.when(
            count > 0,
            F.transform(F.sequence(F.lit(1), count),
                        lambda i: F.array_join(F.slice(arr, i, n), " ")),
        ).otherwise(F.array().cast("array<string>"))
    count = F.size(arr) - 1
    return F.when(
        count > 0,
        F.zip_with(F.slice(arr, 1, count), F.slice(arr, 2, count),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def literal_contains(haystack: Column, needle: Column) -> Column:
    """Literal substring test: % and _ are ordinary characters."""
    return F.instr(haystack, needle) > 0
