"""Chat logs as events, folded into final messages and rendered as training text.

A conversation's log holds one event per row: ``message`` starts a message with some text, ``delta``
appends streamed text, ``edit`` replaces all of it, and ``regenerate`` starts the answer over.
Events are partitioned by conversation and message and sorted by sequence, so a conversation with
very many events is folded by several tasks; only finished messages are put together at the end.

Rendered turns look like this, with control strings inside texts and roles escaped reversibly:

    [INST]user\\nquestion[/INST]<s>answer</s>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Control strings of the template: around a prompt, and around an answer.
PROMPT, PROMPT_END, ANSWER, ANSWER_END = "[INST]", "[/INST]", "<s>", "</s>"
#: Kinds of events that discard the message's earlier text.
RESTARTS = ("message", "edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log (conv_id, message, seq, kind, role, text).

    A message's text begins with its last event that is not a delta and goes on with all later
    deltas; its role is the last one given.  Null texts count as empty.  Events with equal ``seq``
    are ordered by kind, text and role; an empty log gives no message.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i).otherwise(0))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    live = F.slice("log", F.array_max(restarts) + 1, F.size("log"))
    return log.select(
        "conv_id",
        "message",
        F.get(F.reverse(roles), F.lit(0)).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column) -> Column:
    """A text in which no control string occurs; ``unescaped`` gives the text back."""
    return F.regexp_replace(
        F.regexp_replace(text, r"\\", r"\\\\"), r"(<|\[)(?=/?(?:s>|INST\]))", r"$1\\"
    )


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row (conv_id, formatted, segments) per conversation of ``messages`` (see ``fold_events``).

    ``segments`` cuts the formatted text into pieces with a flag ``loss``: true exactly for the
    escaped texts of the assistant.  A null role is rendered as an empty one.
    """
    text = escaped(F.coalesce("text", F.lit("")))
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", "\\\\\n")
    piece = lambda value, loss=False: F.struct(value.alias("text"), F.lit(loss).alias("loss"))
    answer = F.array(piece(F.lit(ANSWER)), piece(text, True), piece(F.lit(ANSWER_END)))
    prompt = F.array(piece(F.concat(F.lit(PROMPT), role, F.lit("\n"), text, F.lit(PROMPT_END))))
    turn = F.when(F.col("role") == ASSISTANT, answer).otherwise(prompt)
    turns = F.array_sort(F.collect_list(F.struct("message", turn.alias("pieces"))))
    joined = messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["pieces"])).alias("segments"))
    return joined.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, with all escapes undone."""
    found = F.regexp_extract_all(formatted, F.lit(r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"), F.lit(0))
    header = r"(?s)^\[INST\]((?:[^\\\n]++|\\.)*+)\n(.*)\[/INST\]$"
    return F.transform(
        found,
        lambda turn: F.when(
            turn.startswith(ANSWER),
            F.struct(F.lit(ASSISTANT).alias("role"), unescaped(F.regexp_extract(turn, r"(?s)^<s>(.*)</s>$", 1)).alias("text")),
        ).otherwise(
            F.struct(
                unescaped(F.regexp_extract(turn, header, 1)).alias("role"),
                unescaped(F.regexp_extract(turn, header, 2)).alias("text"),
            )
        ),
    )


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, with escapes undone."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """What each rendered conversation says when it is read back: numbers and digests of turns and loss text."""
    rendered = render_conversations(fold_events(events))
    read = rendered.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
