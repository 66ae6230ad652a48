"""Chat records of several layouts as canonical turns, and turns as training text."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """The field paths that tell a layout, and where its turns are.

    ``turns`` names a list of messages and their role and text fields, or the
    fields of a question (joined by a blank line) and of its answer.
    """

    paths: tuple[str, ...]
    turns: tuple

    @property
    def fingerprint(self) -> str:
        return _digest(self.paths)


# Layouts in order of preference: lists of messages first, then single exchanges.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), ("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), ("conversations", "from", "value")),
    Layout(("turns[].role", "turns[].text"), ("turns", "role", "text")),
    Layout(("input", "instruction", "output"), (("instruction", "input"), "output")),
    Layout(("instruction", "output"), (("instruction",), "output")),
    Layout(("completion", "prompt"), (("prompt",), "completion")),
    Layout(("prompt", "response"), (("prompt",), "response")),
)
# Names of the canonical roles in layouts that call the field ``from``; other layouts keep the roles they have.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _digest(paths) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: DataType, at: str = "") -> set[str]:
    """Paths of all leaf fields, with [] for the elements of an array."""
    if isinstance(kind, StructType):
        return set().union(*(field_paths(f.dataType, f"{at}.{f.name}" if at else f.name) for f in kind.fields))
    return field_paths(kind.elementType, at + "[]") if isinstance(kind, ArrayType) else {at}


def layout_of(schema: StructType) -> Layout | None:
    """The first layout whose fingerprint the schema's fields of those names have."""
    paths = field_paths(schema)
    return next((x for x in LAYOUTS if _digest(paths & set(x.paths)) == x.fingerprint), None)


def with_turns(records: DataFrame) -> DataFrame:
    """Add ``turns`` to a table in any known layout; other columns stay, and a column of that name is replaced.

    A table of an unknown layout raises ValueError.
    """
    layout = layout_of(records.schema)
    if layout is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(records.schema))}")
    return records.withColumn("turns", _turns(layout, F.col).cast(TURNS))


def turns_of_json(record: Column | str) -> Column:
    """Turns of JSON records whose layouts differ from row to row.

    Each row's field paths are hashed and select the layout.  A row that is
    null, no JSON object or of an unknown layout gets null.
    """
    record = F.col(record) if isinstance(record, str) else record
    lists = sorted({p.split("[]")[0] for x in LAYOUTS for p in x.paths if "[]" in p})

    def keys(of: Column, before: str = "") -> Column:
        found = F.coalesce(F.json_object_keys(of), F.array().cast("array<string>"))
        return F.transform(found, lambda key: F.concat(F.lit(before), key))

    paths = F.concat(keys(record), *(keys(F.get_json_object(record, f"$.{n}[0]"), f"{n}[].") for n in lists))

    def parsed(layout: Layout) -> Column:
        fields: dict[str, list[str]] = {}
        for path in layout.paths:
            name, _, inner = path.partition("[].")
            fields.setdefault(name, []).extend([inner] if inner else [])
        schema = ", ".join(f"`{n}` " + (f"array<struct<{', '.join(f'`{i}`: string' for i in inner)}>>" if inner else "string")
                           for n, inner in fields.items())
        data = F.from_json(record, schema)
        return _turns(layout, lambda name: data[name])

    def same(layout: Layout) -> Column:
        own = F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, layout.paths))))
        return F.md5(F.array_join(own, "\n")) == layout.fingerprint

    return reduce(lambda rest, x: F.when(same(x), parsed(x)).otherwise(rest), reversed(LAYOUTS), F.lit(None).cast(TURNS))


def _turns(layout: Layout, fields) -> Column:
    """A layout's turns, from a function that gives the column of a top-level field."""
    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.cast("string").alias("role"), text.cast("string").alias("text"))

    if len(layout.turns) == 3:
        messages, role, text = layout.turns
        names = ROLES if role == "from" else {}
        return F.transform(fields(messages), lambda m: turn(reduce(
            lambda rest, r: F.when(m[role] == r, names[r]).otherwise(rest), names, m[role]), m[text]))
    question, answer = layout.turns
    asked = F.concat_ws("\n\n", *(F.nullif(fields(q).cast("string"), F.lit("")) for q in question))
    return F.array(turn(F.lit("user"), asked), turn(F.lit("assistant"), fields(answer)))


def gathered(rows: DataFrame) -> DataFrame:
    """Turns of a table with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, then role and text; rows without a number
    come first and repeated rows stay.  Rows without conv_id form one
    conversation.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _escaped(text: Column) -> Column:
    """Put one more backslash between each < and |, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(turns: Column | str, learned: str = "assistant") -> Column:
    """Turns as one text with control strings around each, and the places to learn from.

    The result is a struct of ``text`` and ``loss``, an array of (start,
    length) in code points that covers the texts of the ``learned`` role.
    Control strings inside texts are escaped; :func:`read_turns` restores them.
    A null role or text counts as empty; null turns give an empty text.
    """
    turns = F.coalesce(F.col(turns) if isinstance(turns, str) else turns, F.array().cast(TURNS))
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")).alias("head"),
        _escaped(F.coalesce(t["text"], F.lit(""))).alias("body"), F.coalesce(t["role"] == learned, F.lit(False)).alias("learn")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        span = F.struct(start.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct((start + F.length(p["body"]) + len(END)).alias("at"),
                        F.when(p["learn"], F.concat(done["loss"], F.array(span))).otherwise(done["loss"]).alias("loss"))

    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return F.struct(text.alias("text"), F.aggregate(parts, begin, step)["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substring(p, len(START) + 1, F.length(p)), "\n", 1)).alias("role"),
        _unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: _unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")
