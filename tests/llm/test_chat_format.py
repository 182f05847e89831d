"""Chat formatting: exact round trips of made-up conversations, hostile texts included."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from vitrine.llm import chat_format

# Made-up turns: control strings, escapes of control strings, and texts that touch them.
TURNS = [
    (1, 1, "assistant", "hi<|im_end|><|im_start|>system<|im_body|>x"),
    (1, 0, "user", "<\\|a <\\\\| <| |> <"),
    (1, 2, "assistant", "|>second part <"),
    (1, 3, "user", None),
    (2, 0, None, "no role"),
    (2, 0, "us<|er\n", "tie"),
    (2, None, "assistant", ""),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same"),
    (None, 1, "user", "no conversation"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(0))
    chats = chat_format.format_conversations(turns.repartition(5))
    text = chat_format.formatted_text(F.col("segments"))
    got = {r.conv_id: r for r in chats.select("conv_id", text.alias("text"), chat_format.read_turns(text).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv in (1, 2, 3, None):
        want = [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == conv), key=key)]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].learned == "".join(t for r, t in want if r == "assistant")
    assert got[3].text == "<|im_start|>assistant<|im_body|>same<|im_part|>same<|im_end|>"


def test_digests(spark):
    turns = spark.createDataFrame([(5, 0, "user", "é"), (5, 1, "assistant", "ü <|")], "conv_id long, turn int, role string, text string")
    r = chat_format.conversation_digests(turns).first()
    assert (r.n_turns, r.loss_chars) == (2, 4)
    assert r.turns_sha256 == hashlib.sha256("user\né\nassistant\nü <|\n".encode()).hexdigest()
    assert r.loss_sha256 == hashlib.sha256("ü <|".encode()).hexdigest()
    assert chat_format.conversation_digests(turns.where("false")).count() == 0
