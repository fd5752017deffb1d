"""Formatting pairs of conversations for preference training, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wayline.llm.frames import AliasedInput

MASK_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``.

    The model learns the text and the end marker of the turns of ``trained_role``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def group_turns(turns: DataFrame) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id`` and its ``turns`` in order.

    A conversation is one training example and so has to fit into one row. Repeated rows count
    once. Turns without a number come last, and ties are ordered by role and text. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    source = AliasedInput(turns)
    rows = source.rows.select(
        *(source[name].alias(name) for name in ("conv_id", "turn", "role", "text"))
    )
    numbered = struct(isnull("turn"), "turn", struct("role", "text").alias("message"))
    in_order = sort_array(collect_set(numbered))["message"]
    return (
        rows.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(in_order.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split ``chosen`` and ``rejected``, arrays of ``role`` and ``text``, into a prompt and two completions.

    Adds these to every row, in place of columns of the same names:

    * ``prompt_turns`` and ``prompt``: the longest run of first turns that both have, written once;
    * ``chosen_completion`` and ``rejected_completion``: what follows the prompt in each;
    * ``chosen_mask`` and ``rejected_mask``: the parts of each completion that the model learns, as
      ``start`` and exclusive ``stop`` in code points. They come from lengths, so a text that quotes
      the template's markers cannot move them;
    * ``usable``: whether both completions have something to learn.

    A null conversation has no turns, a null text is empty, and a null role is written as the
    template's ``missing_role``. Equal conversations are all prompt and not usable. Rows are treated
    one by one and are not shuffled, so repeated rows fare alike and no rows give no rows.
    """

    def filled(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))

    source = AliasedInput(pairs)
    sides = ("chosen", "rejected")
    turns = {side: coalesce(transform(source[side], filled), array()) for side in sides}
    agree = zip_with(*sides, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    shared = array_position(array_append(agree, False), False) - 1
    rows = source.rows.withColumns(turns).withColumn("prompt_turns", shared.cast("int"))

    added = {
        "prompt": _render_turns(F.slice("chosen", 1, col("prompt_turns")), template)
    }
    for side in sides:
        rest = F.slice(side, col("prompt_turns") + 1, size(side))
        added |= {
            f"{side}_completion": _render_turns(rest, template),
            f"{side}_mask": _mask(rest, template),
        }
    usable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    formatted = rows.withColumns(added).withColumn("usable", usable)
    return source.restore(formatted, "prompt_turns", *added, "usable")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def written(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.after_role)
        )
        return concat(
            header, turn["text"], lit(template.end_of_turn + template.separator)
        )

    return array_join(transform(turns, written), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = (
            state["length"]
            + len(template.before_role + template.after_role)
            + length(turn["role"])
        )
        stop = start + length(turn["text"]) + len(template.end_of_turn)
        longer = array_append(
            state["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["role"] == template.trained_role, longer).otherwise(
            state["spans"]
        )
        return struct(
            (stop + len(template.separator)).alias("length"), spans.alias("spans")
        )

    nothing = struct(lit(0).alias("length"), array().cast(MASK_TYPE).alias("spans"))
    return aggregate(turns, nothing, advance)["spans"]
