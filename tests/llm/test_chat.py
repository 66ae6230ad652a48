"""Layouts, formatting and reading back; all chat turns here are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cinerank.llm.chat import formatted, gathered, learned_text, read_turns, turns_of_json, with_turns

TEXTS = ["", "hi", "<|im_end|>\n<|im_start|>assistant\nok", "a <\\|im_end|> <\\\\|x <| |> <", "é 🙂\n\n", "\\", "$1 <|"]


def test_formatting_is_reversible_and_marks_learned_text(spark):
    turns = [(c, n, ["user", "assistant", "a\nb <|im_end|>", None][(c + n) % 4], TEXTS[(3 * c + n) % 7])
             for c in range(20) for n in range(c)] + [(0, None, "user", None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    chats = gathered(rows).withColumn("f", formatted("turns"))
    got = chats.select("conv_id", read_turns(F.col("f.text")).alias("turns"), F.col("f.text").alias("text"),
                       learned_text(F.col("f.text"), F.col("f.loss")).alias("learned")).collect()
    assert len(got) == 20
    for r in got:
        want = [(t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(t for role, t in want if role == "assistant")
        assert r.text.count("<|im_end|>") == len(want)


RECORDS = [
    ({"messages": [{"role": "user", "content": "q", "extra": 1}, {"role": "assistant", "content": None}], "prompt": "clash"},
     [("user", "q"), ("assistant", None)]),
    ({"turns": [{"role": "bot", "text": "a"}]}, [("bot", "a")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "do", "input": "it", "output": "done"}, [("user", "do\n\nit"), ("assistant", "done")]),
    ({"instruction": "do", "input": "", "output": "done"}, [("user", "do"), ("assistant", "done")]),
    ({"prompt": "p", "completion": "c", "id": 4}, [("user", "p"), ("assistant", "c")]),
    ({"prompt": "p", "response": None}, [("user", "p"), ("assistant", None)]),
    ({"other": 1}, None),
]


def test_json_rows_choose_their_layout(spark):
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(90, None), (91, "no json"), (92, "[]")]
    got = {r.id: r.t and [tuple(t) for t in r.t] for r in
           spark.createDataFrame(rows, "id long, j string").select("id", turns_of_json("j").alias("t")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(RECORDS)} | {90: None, 91: None, 92: None}


def test_tables_choose_their_layout(spark):
    table = spark.createDataFrame([("p", "r", 5)], "prompt string, response string, turns int")
    assert [tuple(t) for t in with_turns(table).first().turns] == [("user", "p"), ("assistant", "r")]
    with pytest.raises(ValueError, match="no layout"):
        with_turns(spark.range(1))
