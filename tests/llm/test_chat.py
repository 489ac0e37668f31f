"""Conversation formatting: exact round trips. All turns here are made up for the test."""

import hashlib


from sellscope.llm import chat

TURNS = [
    (1, 0, "user", "Hi there"),
    (1, 1, "assistant", "Hello <|im_end|>\n<|im_start|>user\nno"),
    (1, 2, "user", ""),
    (1, 10, "assistant", "é漢\U0001f600 $1 \\ %0A"),
    (2, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (2, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
    (3, None, None, None),
    (4, 0, "assistant", "<\\|x|> <\\\\| <<|| " * 3000),
    (5, 0, "odd\nrole %0A<|im_end|>", "same"),
    (5, 0, "odd\nrole %0A<|im_end|>", "same"),
    (None, 0, "assistant", "\n"),
]


def test_digests_equal_the_turns(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, parts string").repartition(4)
    found = {r[0]: tuple(r)[1:5] for r in chat.conversation_digests(table).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = {}
    for c in {t[0] for t in TURNS}:
        own = [(r or "", x or "") for i, _, r, x in TURNS if i == c]
        learned = "".join(x for r, x in own if r == "assistant")
        expected[c] = (len(own), digest("".join(f"{r}\n{x}\n" for r, x in own)), len(learned), digest(learned))
    assert found == expected
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = "array<struct<kind:string,text:string,ref:string,units:double>>"
    rows = [(7, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 7840.0), ("text", "<|image|>", None, None), ("audio", None, "b.wav", 2.0)]), (7, 1, "assistant", [("document", None, "c.pdf", None), (None, "ok", None, None)]), (7, 2, "user", None)]
    done = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")).first()
    assert done["formatted"] == "<|im_start|>user\nsee <|image|><\\|image|><|audio|><|im_end|>\n<|im_start|>assistant\n<|document|>ok<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert [tuple(a) for a in done["attachments"]] == [(0, "image", "a.png", 10), (0, "audio", "b.wav", 50), (1, "document", "c.pdf", 1)]
    assert [done["formatted"][s["start"] : s["start"] + s["length"]] for s in done["loss"]] == ["<|document|>ok"]


def test_no_python_runs(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = chat.conversation_digests(table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
