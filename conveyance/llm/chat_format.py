"""Chat turns as training text, with a mark on the parts to learn from.

A conversation becomes a list of segments whose texts, joined, are its formatted text::

    ### user:
    How are you?</turn>### assistant:
    Well.</turn>And you?</turn>

Neighbouring turns of one role share a heading. Segments marked ``learned`` hold what the
model is trained to write and nothing else. A backslash breaks up every ``###`` and
``</turn>`` inside the texts, so these mark turns only and the turns can be read back exactly.
All work is done by Spark expressions; its cost grows in proportion to a conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING, END, ROLE_END = "###", "</turn>", ":\n"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|#(?=##)|<(?=/turn>)", r"$0\\")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column, learned: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(learned).alias("learned"))


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id`` and ``segments`` (``text``, ``learned``) of each conversation, one row each.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` and puts the rows in order of ``turn``; rows
    without a turn number come first, those that share one are ordered by role, then text, and
    repeated rows all stay. Null roles and texts count as empty. Rows without a ``conv_id`` form
    one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns, firsts = F.col("turns"), F.col("firsts")
    changes = sorted_turns.withColumn("firsts", F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"])))
    nexts = F.concat(F.slice(firsts, F.lit(2), F.size(firsts)), F.array(F.size(turns)))
    messages = changes.select("conv_id", F.zip_with(firsts, nexts, lambda first, after: F.struct(
        turns[first]["role"].alias("role"),
        F.transform(F.slice(turns, first + 1, after - first), lambda t: _escaped(t["text"])).alias("texts"))).alias("messages"))

    def segments(message: Column) -> Column:
        role = F.regexp_replace(_escaped(message["role"]), ":(?=\n)", r"$0\\")
        heading = F.concat(F.lit(HEADING + " "), role, F.lit(ROLE_END))
        learned = F.flatten(F.transform(message["texts"], lambda text: F.array(_segment(text, True), _segment(F.lit(END), False))))
        plain = F.concat(heading, F.array_join(message["texts"], END), F.lit(END))
        return (F.when(message["role"] == learned_role, F.concat(F.array(_segment(heading, False)), learned))
                .otherwise(F.array(_segment(plain, False))))

    return messages.select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What the model is trained to write, as it stood in the turns."""
    return _unescaped(F.array_join(F.filter(segments, lambda s: s["learned"])["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made of."""
    def texts(body: Column) -> Column:
        pieces = F.split(body, END, -1)
        return F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turns(message: Column) -> Column:
        # The one-element array lets the role be cut off once, not once a turn.
        return F.flatten(F.transform(F.array(F.split(message, ROLE_END, 2)), lambda parts: F.transform(
            texts(parts[1]), lambda text: F.struct(_unescaped(parts[0]).alias("role"), _unescaped(text).alias("text")))))

    messages = F.split(formatted, HEADING + " ", -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def summarise(formatted: DataFrame) -> DataFrame:
    """Describe formatted conversations by what can be read back from them.

    Per ``conv_id``: ``n_turns``; ``turns_sha256``, the digest of each turn's role and text, both
    followed by a line break; length and digest of the learned text (``loss_chars``,
    ``loss_sha256``); and ``formatted_chars``. Equal digests mean equal conversations, so the
    result can be held against the source.
    """
    whole = formatted.select("conv_id", formatted_text(F.col("segments")).alias("whole"), learned_text(F.col("segments")).alias("learned"))
    read = whole.select("conv_id", "learned", F.length("whole").cast("long").alias("formatted_chars"), read_turns(F.col("whole")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
