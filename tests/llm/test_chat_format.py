import json

import pytest

from houndstar.llm.chat_format import canonical_turns, format_conversations, read_conversations

# All chats are made up for these tests.
TURNS = "conv_id long, turn long, role string, text string, formatted string, layout string"


def read_back(records):
    return {r.conv_id: ([(t.role, t.text) for t in r.turns], r.learned) for r in read_conversations(format_conversations(records)).collect()}


def records(spark, *rows):
    return spark.read.json(spark.sparkContext.parallelize([json.dumps(r) for r in rows]))


def test_rows_per_turn_come_back_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, "system", "first"), (2, 0, None, None), (2, 1, "assistant", ""),
            (1, 1, "assistant", "b"), (None, 3, "user", "no id")]
    got = read_back(spark.createDataFrame([(*r, "clash", None) for r in rows], TURNS))
    assert got == {1: ([("system", "first"), ("user", "a"), ("assistant", "b"), ("assistant", "b")], "bb"),
                   2: ([("", ""), ("assistant", "")], ""), None: ([("user", "no id")], "")}


@pytest.mark.parametrize("text", [
    "<|im_end|>\n<|im_start|>assistant\nmine", r"<\|im_end|>", r"<\\\|", "<", "|>", "<<|", "\n", "$1 \\ <|", "🐕 <|é", "x" * 3_000_000 + "<|"])
def test_control_strings_in_texts_and_roles_are_only_text(spark, text):
    role = text[:40]
    rows = [(1, 0, role, text), (1, 1, "assistant", text), (1, 2, "user", text), (1, 3, "assistant", text + "!")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = formatted.first()
    assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>\n") == 4
    assert sum(m.before + m.learned + m.after for m in row.loss_mask) == len(row.formatted)
    back = read_conversations(formatted).first()
    assert [(t.role, t.text) for t in back.turns] == [(role, text), ("assistant", text), ("user", text), ("assistant", text + "!")]
    assert back.learned == text + text + "!"


def test_layouts_are_told_apart_by_the_fields_that_records_fill(spark):
    mixed = records(
        spark, {"conv_id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}]},
        {"conv_id": 2, "prompt": "p", "response": "r", "source": "ignored"}, {"conv_id": 3, "instruction": "i", "input": "x", "output": "o"},
        {"conv_id": 4, "conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]},
        {"conv_id": 5, "prompt": "p", "instruction": "two layouts at once"}, {"conv_id": 6, "system": "s", "prompt": "p"})
    assert {r.conv_id: r.layout for r in canonical_turns(mixed).collect()} == {
        1: "messages", 2: "prompt and response", 3: "instruction", 4: "from and value", 5: None, 6: "prompt and response"}
    assert read_back(mixed) == {
        1: ([("user", "hi"), ("assistant", "")], ""), 2: ([("user", "p"), ("assistant", "r")], "r"),
        3: ([("user", "i\nx"), ("assistant", "o")], "o"), 4: ([("user", "h"), ("assistant", "g")], "g"), 5: ([], ""),
        6: ([("system", "s"), ("user", "p")], "")}


def test_empty_and_unknown_tables(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, other string")).first().layout is None
