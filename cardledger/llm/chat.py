"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The template's marks: a turn opens with its role; texts of one role in a row share one turn.
OPEN, TEXT, NEXT, CLOSE = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the first character of a string that some chat template or tokenizer treats as control.
CONTROL_REST = r"\|\w+\|>|/?s>|/?INST\]|</?SYS>>"
#: An invisible character put after the first one of a control string keeps it plain text.
SHIELD = "⁠"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make control strings inside a text inert; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, rf"([<\[])({SHIELD}*)({CONTROL_REST})", f"$1{SHIELD}$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[]){SHIELD}({SHIELD}*)({CONTROL_REST})", "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns run by number; equal
    numbers by role, then text.  Null roles and texts are empty strings.
    Neighbouring turns of one role are merged under one heading, with a mark
    between their texts.  ``loss_spans`` has the start (from 0) and length, in
    characters of ``formatted``, of each assistant text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumns({
        "place": F.row_number().over(order), "body": escape(F.col("text")),
        "opens": ~F.col("role").eqNullSafe(F.lag("role").over(order)), "closes": ~F.col("role").eqNullSafe(F.lead("role").over(order))})
    rows = rows.withColumns({
        "head": F.when(F.col("opens"), F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(TEXT))).otherwise(NEXT),
        "tail": F.when(F.col("closes"), CLOSE).otherwise("")})
    sizes = F.length("head") + F.length("body") + F.length("tail")
    start = F.sum(sizes).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("tail") - F.length("body")
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    pieces = rows.select("conv_id", F.struct("place", F.concat("head", "body", "tail").alias("piece"), F.when(F.col("role") == TRAINED_ROLE, span).alias("span")).alias("turn"))
    sorted_turns = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return sorted_turns.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    def turns_of(block: Column) -> Column:
        halves = F.split(F.substring(block, len(OPEN) + 1, 1 << 30), re.escape(TEXT), 2)
        return F.transform(F.split(halves[1], re.escape(NEXT), -1), lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, re.escape(CLOSE), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text says when read back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The loss columns cover the texts under the loss spans.
    """
    made = format_conversations(turns)
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
