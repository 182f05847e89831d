"""Conversations as template text with a loss mask.

The turns of a conversation are collected and sorted, and neighbours of the same role become
one message. Every piece of text stands between control strings, which all begin with
``<|``. Inside roles and texts, ``<|`` is written ``<\\|`` and can be restored, so no text can
end its own turn or begin another.

A formatted conversation is a list of segments; their texts, one after another, are what a
model reads, and ``loss`` marks those it learns to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT_PART, END = "<|im_start|>", "<|im_body|>", "<|im_part|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, loss).

    ``turns`` has a row per turn: conv_id, turn, role and text. Turns are ordered by ``turn``,
    NULL first, then by role and text; repeated rows are turns of their own. A NULL role or
    text counts as empty. Turns without a conv_id form one conversation. Other columns are
    ignored; an empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        earlier = F.get("turns", i - 1)["role"]
        header = F.concat(F.lit(START), escape(turn["role"]), F.lit(BODY))
        control = (
            F.when(i == 0, header)
            .when(earlier == turn["role"], F.lit(NEXT_PART))
            .otherwise(F.concat(F.lit(END), header))
        )
        return F.array(
            F.struct(control.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return chats.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    literal = lambda mark: mark.replace("|", r"\|")
    messages = F.filter(F.split(text, literal(END)), lambda m: m != "")
    parts = lambda m: F.split(F.substring_index(m, BODY, -1), literal(NEXT_PART))
    role = lambda m: unescape(F.substring(F.substring_index(m, BODY, 1), len(START) + 1, 2**31 - 1))
    turns = lambda m: F.transform(parts(m), lambda t: F.struct(role(m).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: number and digest of its turns, length and
    digest of the text under the loss mask, and length of the formatted text."""
    chats = format_conversations(turns)
    chats = chats.select("conv_id", formatted_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    chats = chats.withColumn("turns", read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
