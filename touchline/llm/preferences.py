"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of
each form its completion, with a loss mask that restricts training to the assistant's text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    expr,
    greatest,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

TURNS_PER_SEGMENT = 1024
SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``between_turns``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    learning_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Pair conversations (``conv_id``, ``turn``, ``role``, ``text``) by id and render them with the chat template.

    Each output row has ``conv_id``, ``segment``, ``n_prompt_turns``, ``prompt``, the completions ``chosen``
    and ``rejected``, and ``chosen_mask`` and ``rejected_mask``. A mask lists the ``start`` and ``end`` of
    each assistant text including its end marker, as code point offsets into the completion (end exclusive).
    ``is_trainable`` is true if the conversations differ and both completions contain an assistant turn.

    Both conversations must use the same turn numbers for their common turns. A pair produces one row,
    segment 0, unless its turn numbers reach ``turns_per_segment``. Longer pairs are split across rows
    to bound the row size; concatenate the segments to get the full prompt and completions.

    Duplicate rows are removed, and distinct rows with the same turn number are ordered by role and text.
    Null turn numbers sort first, null text is treated as empty, null roles become ``missing_role``, and
    null ids are grouped into one conversation. An unmatched conversation has an empty prompt and one
    empty completion. Text is never truncated, other columns are ignored, and empty inputs return no rows.
    """
    turns = _normalize_turns(chosen, True, template).union(
        _normalize_turns(rejected, False, template)
    )
    turns = turns.withColumn(
        "segment", expr(f"greatest(turn, 0) DIV {turns_per_segment:d}")
    )
    segment_keys = ["pair", "segment"]

    # Find where each pair diverges using hashes, so the full text is shuffled only once.
    hashed_turns = turns.withColumn("text", unhex(md5("text")))
    segment_summary = _collect_turns_by_side(hashed_turns, segment_keys).select(
        *segment_keys,
        _common_prefix_length().alias("n_common"),
        *map(_get_roles, SIDES),
    )
    pair_window = Window.partitionBy("pair")
    is_divergent = col("n_common") < greatest(*map(size, SIDES))
    first_divergent_segment = F.min(when(is_divergent, col("segment"))).over(
        pair_window
    )
    n_prompt_turns = col("n_prompt_turns")

    def has_trainable_turn(side: str) -> Column:
        return F.max(
            array_contains(_skip_turns(side, n_prompt_turns), template.learning_role)
        ).over(pair_window)

    prompt_splits = segment_summary.withColumn(
        "n_prompt_turns",
        when(col("segment") > first_divergent_segment, 0).otherwise(col("n_common")),
    )
    prompt_splits = prompt_splits.select(
        *segment_keys,
        n_prompt_turns,
        (has_trainable_turn("chosen") & has_trainable_turn("rejected")).alias(
            "is_trainable"
        ),
    )
    return (
        _collect_turns_by_side(turns, segment_keys)
        .join(prompt_splits, segment_keys)
        .select(
            "pair.conv_id",
            "segment",
            n_prompt_turns,
            _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias(
                "prompt"
            ),
            *(
                _render_turns(_skip_turns(side, n_prompt_turns), template).alias(side)
                for side in SIDES
            ),
            *(
                _mask(_skip_turns(side, n_prompt_turns), template).alias(f"{side}_mask")
                for side in SIDES
            ),
            "is_trainable",
        )
    )


def build_token_mask(starts: Column, ends: Column, mask: Column) -> Column:
    """Return whether each completion token overlaps a mask span, given the tokens' code point offsets."""

    def overlaps_mask(start: Column, end: Column) -> Column:
        return exists(mask, lambda span: (start < span["end"]) & (end > span["start"]))

    return zip_with(starts, ends, overlaps_mask)


def _normalize_turns(
    conversations: DataFrame, is_chosen: bool, template: ChatTemplate
) -> DataFrame:
    return conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("pair"),
        lit(is_chosen).alias("is_chosen"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _collect_turns_by_side(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each segment's distinct turns into the sorted arrays ``chosen`` and ``rejected``."""
    turn = struct("turn", "role", "text")
    is_chosen = col("is_chosen")
    return turns.groupBy(*keys).agg(
        sort_array(collect_set(when(is_chosen, turn))).alias("chosen"),
        sort_array(collect_set(when(~is_chosen, turn))).alias("rejected"),
    )


def _common_prefix_length() -> Column:
    turns_match = zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return (array_position(array_append(turns_match, False), False) - 1).cast("int")


def _get_roles(side: str) -> Column:
    return col(side)["role"].alias(side)


def _skip_turns(side: str, n_turns: Column) -> Column:
    return F.slice(side, n_turns + 1, size(side))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.end_of_turn + template.between_turns)
    return array_join(
        transform(
            turns,
            lambda turn: concat(_render_header(turn, template), turn["text"], suffix),
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.end_of_turn)
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(turn["role"] == template.learning_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.between_turns)).alias("length"), spans.alias("spans")
        )

    initial_state = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial_state, add_turn)["spans"]
