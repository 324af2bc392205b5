"""Rebuild conversations from event logs and render them for training.

A log holds one row per event: a ``message`` starts a text, a ``delta``
appends streamed text, an ``edit`` or a ``regeneration`` replaces what stood
before.  Events are folded in sequence order into final messages, and the
messages are rendered with a turn template.  Control strings inside texts and
roles are escaped, so the template's own marks are the only ones in the output
and the messages can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings with a meaning to chat models. A text may contain any of them.
CONTROL_STRINGS = (
    TURN, SEPARATOR, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_REST = "(?=" + "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character.

    A string that already has backslashes there gets one more, so
    :func:`unescape` restores every text.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: conv_id, seq (of the first event), role, text.

    ``events`` has conv_id, message_id, seq, kind, role, text.  A null text is
    empty, and an unknown kind acts as ``message``.  Events with equal seq are taken in
    the order of kind, role and text.  The role is that of the first event.
    """
    folded = F.aggregate(
        "events",
        F.lit(""),
        lambda text, e: F.when(e["kind"] == "delta", F.concat(text, e["text"])).otherwise(e["text"]),
    )
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    return (
        events.repartition("conv_id")
        .groupBy("conv_id", "message_id")
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
        .select("conv_id", F.col("events")[0]["seq"].alias("seq"), F.col("events")[0]["role"].alias("role"), folded.alias("text"))
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``segments`` (text, in_loss) in order.

    The formatted conversation is the concatenation of the segments.  Only the
    texts of ``trained_role`` are marked for the loss, without the template
    around them.  A null role is rendered as an empty one.  Messages with equal seq are
    ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), "text")))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda m: F.array(
                F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("in_loss")),
                F.struct(escape(m["text"]).alias("text"), (m["role"] == trained_role).alias("in_loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
            ),
        )
    )
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The original texts under the loss mask, joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a rendered conversation."""
    pieces = F.filter(F.split(formatted, re.escape(END)), lambda p: p != "")

    def turn(piece: Column) -> Column:
        halves = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), re.escape(SEPARATOR), 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(pieces, turn)


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log of one event per row."""
    return conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message_id"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def format_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, from the output alone, what was stored.

    conv_id, n_turns, a hash over all roles and texts, length and hash of the text under
    the loss mask, and the length of the formatted conversation.
    """
    rendered = render(fold_events(conversation_events(conversations)))
    read_back = rendered.select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss")
    ).withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
