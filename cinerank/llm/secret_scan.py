"""Secrets in texts: known shapes, and strings whose characters look random."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
# Shapes of credentials: a value assigned to a telling name, a cloud access key id, a long hexadecimal string.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
SHORTEST_ASSIGNED = 12

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Character classes and the bits per character above which 20 characters of the class look random.
CLASSES = (("^[0-9]+$", 3.2), ("^[0-9a-fA-F]+$", 3.0), ("", 3.6))
# Strings that look random but are no secrets: UUIDs, ordered alphabets and digits, placeholders; also paths of words.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:0123456789|abcdefghij|example|placeholder|xxxx)"
JOINTS = r"[+/_=-]+"
CAMEL = r"(?<=[a-z])(?=[A-Z][a-z]{2})"

_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Places of all matches, from the lengths of the matches and of what lies between them."""
    def found() -> Column:
        between = F.transform(F.split(text, pattern, -1), F.length)
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        kept = keep(text, matches) if keep else F.transform(matches, lambda m: F.lit(True))
        steps = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"),
                             F.transform(matches, F.length).alias("size"), kept.alias("kept"))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

        def step(done: Column, s: Column) -> Column:
            start = done["at"] + s["gap"]
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + s["size"]).alias("end"))
            return F.struct((start + s["size"]).alias("at"),
                            F.when(s["kept"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

        return F.aggregate(steps, empty, step)["spans"]

    return F.when(text.rlike(pattern), found()).otherwise(F.array().cast(f"array<{_SPAN}>"))


def highest_entropy(candidate: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any 20 characters in a row.

    The window's character counts and their sum of n*log2(n) change by the one
    character that enters and the one that leaves.
    """
    codes = F.transform(F.split(candidate, ""), lambda c: F.when(c != "", F.instr(F.lit(ALPHABET), c)).otherwise(0))
    codes = F.filter(codes, lambda c: c > 0)

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(s: Column, pair: Column) -> Column:
        at, enters, leaves = s["at"] + 1, pair["enters"], F.coalesce(pair["leaves"], F.lit(0))
        more = F.element_at(s["counts"], enters)
        less = F.when(leaves > 0, F.element_at(s["counts"], F.greatest(leaves, F.lit(1)))).otherwise(0)
        total = F.when(enters == leaves, s["total"]).otherwise(
            s["total"] + weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
        counts = F.transform(s["counts"], lambda n, i: n + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int"))
        entropy = F.when(at >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct(at.alias("at"), counts.alias("counts"), total.alias("total"), F.greatest(s["best"], entropy).alias("best"))

    start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    late = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), codes), 1, F.size(codes))
    return F.aggregate(F.arrays_zip(codes.alias("enters"), late.alias("leaves")), start, step)["best"]


def _made_of_words(candidate: Column) -> Column:
    """Whether all parts between joints are numbers, versions or words.

    A word is in one case, capitalized or in camel case, and has a vowel if it
    is longer than four letters.  Parts are tested one by one, as one pattern
    for them all would recurse with their number.
    """
    def word(part: Column) -> Column:
        cases = F.forall(F.split(part, CAMEL), lambda w: w.rlike("^(?:[A-Z]{1,12}|[A-Z]?[a-z]{1,12})$"))
        return ((F.length(part) <= 4) | part.rlike("[AEIOUYaeiouy]")) & cases

    return F.forall(F.split(candidate, JOINTS), lambda p: p.rlike("^(?:[0-9]{1,12}|v[0-9]{1,3})?$") | word(p))


def _looks_random(text: Column, matches: Column) -> Column:
    def random(m: Column) -> Column:
        least = reduce(lambda rest, c: F.when(m.rlike(c[0]), c[1]).otherwise(rest), reversed(CLASSES[:-1]),
                       F.lit(CLASSES[-1][1]))
        return F.when(m.rlike(ALLOWED) | _made_of_words(m), False).otherwise(highest_entropy(m) >= least)

    return F.transform(matches, random)


def secret_spans(text: Column | str) -> Column:
    """All secrets in a text, as an array of (start, kind, end) by start and kind.

    Places count code points from 0 and the end is exclusive; ``kind`` is a
    place in :data:`KINDS`.  Matches of one kind never overlap; those of
    different kinds may.  A null or empty text has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")
    long_enough = (lambda t, m: F.transform(F.regexp_extract_all(t, F.lit(ASSIGN), F.lit(2)),
                                            lambda v: F.length(v) >= SHORTEST_ASSIGNED))
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, long_enough), _spans(text, ACCESS, 1), _spans(text, HEX, 2),
                                 _spans(text, CANDIDATE, 3, _looks_random)))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by a mark; a text without spans stays as it is."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["text"]).otherwise(
            F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda d: F.concat(
        d["text"], F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)
