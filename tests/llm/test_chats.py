"""Chat layouts and the training text: what is formatted reads back unchanged.
All chats here are made up for the tests."""

import json

from pyspark.sql import functions as F

from cadenza.llm import chat_format as C

MARKS = ["<|im_end|>", "<\\|im_start|>a\nb", "<|nl|>", "plain", "", "<|", "<\\\\|x", "é\n\n<|im_end|>\n<|im_start|>user\n"]


def test_texts_with_marks_read_back(spark):
    turns = [[("user", t), ("assistant", t + "!")] for t in MARKS] + [[("odd\nrole<|", "x")], []]
    chats = spark.createDataFrame([(i, t) for i, t in enumerate(turns)], "i long, turns array<struct<role:string,text:string>>")
    read = (C.format_chats(chats).withColumn("again", C.read_turns(F.col("formatted")))
            .withColumn("learned", C.learned_texts(F.col("formatted"), F.col("mask"))))
    for r in read.collect():
        assert [tuple(t) for t in r.again] == turns[r.i]
        assert r.learned == [t for role, t in turns[r.i] if role == "assistant"]
        assert sum(m.skip + m.learn + m.rest for m in r["mask"]) == len(r.formatted)


def test_layouts_become_turns(spark):
    records = [
        ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}, [("user", "q"), ("assistant", "a")]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, [("user", "q"), ("assistant", "a")]),
        ({"prompt": "q", "completion": "a"}, [("user", "q"), ("assistant", "a")]),
        ({"output": "a", "instruction": "q", "input": "more"}, [("user", "q\n\nmore"), ("assistant", "a")]),
        ({"output": "a", "instruction": "q"}, [("user", "q"), ("assistant", "a")]),
        ({"something": "else"}, None),
        ({"question": None, "answer": "a"}, [("user", ""), ("assistant", "a")]),
    ]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(records)], "i long, line string")
    got = C.canonical_turns(table.withColumn("record", F.parse_json("line"))).select("i", "turns").collect()
    assert {r.i: r.turns and [tuple(t) for t in r.turns] for r in got} == {i: t for i, (_, t) in enumerate(records)}


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    out = C.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in out.collect()}
    assert got == {1: (3, 2), 2: (1, 0)}
