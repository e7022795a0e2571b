"""Turning conversations into training examples, one for each assistant reply, with built-in functions only.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed. Texts and roles are
escaped so that neither can hold a marker, and the functions at the end read examples back exactly.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# What is replaced in texts, in this order, and in roles, which end at a line feed.
TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", "&#10;"))


def expand_prefix_targets(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """One example per turn of ``target_role``, with all earlier turns as context and only that reply trainable.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``conv_id``,
    ``n_turns`` (in the example), ``is_last``, the formatted ``text`` and its loss mask, which is the code points from
    ``loss_start`` (from 0) up to ``loss_end``. With ``keep_unanswered``, a conversation that does not end with a
    reply also gets an example of all its turns, with an empty mask.

    Null texts and roles are empty. Turns without a number come last, ties go by role and text, repeated rows are
    turns of their own, and rows without a ``conv_id`` are left out. The last example of a conversation is all of it
    in one value, so one conversation must fit in a task's memory; its examples are produced one at a time.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    closing = f"{END}\n"
    written = turns.withColumn(
        "body", _replace(F.col("text"), TEXT_ESCAPES)
    ).withColumn(
        "piece",
        F.concat(
            F.lit(START),
            _replace(F.col("role"), ROLE_ESCAPES),
            F.lit("\n"),
            "body",
            F.lit(closing),
        ),
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    placed = written.select(
        "conv_id",
        "piece",
        F.row_number().over(in_order).alias("n_turns"),
        F.lead(F.lit(False), default=True).over(in_order).alias("is_last"),
        F.sum(F.length("piece"))
        .over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        F.when(F.col("role") == target_role, F.length("body")).alias("trainable"),
    )
    is_example = F.col("trainable").isNotNull() | (
        F.col("is_last") & F.lit(keep_unanswered)
    )
    transcripts = placed.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"], ""
        ).alias("transcript"),
        F.collect_list(
            F.when(is_example, F.struct("n_turns", "is_last", "end", "trainable"))
        ).alias("examples"),
    )
    loss_end = F.col("end") - len(closing)
    return transcripts.select("conv_id", "transcript", F.inline("examples")).select(
        "conv_id",
        "n_turns",
        "is_last",
        F.substring("transcript", 1, F.col("end")).alias("text"),
        (loss_end - F.coalesce("trainable", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted example, as they were before escaping."""

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        role = F.substring(piece, len(START) + 1, cut - len(START) - 1)
        body = F.substr(piece, cut + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, re.escape(END) + "\n"), ""), turn)


def extract_target(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """What lies under the loss mask of a formatted example, as it was before escaping."""
    return _unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def _replace(text: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, pair: F.replace(so_far, *map(F.lit, pair)), pairs, text
    )


def _unescape(text: Column) -> Column:
    return _replace(
        text, [(escaped, plain) for plain, escaped in reversed(ROLE_ESCAPES)]
    )
