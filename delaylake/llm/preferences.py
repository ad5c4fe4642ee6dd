"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, in which only the assistant's text contributes to the loss.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.documents import text_or_empty
from delaylake.llm.frames import stepwise
from delaylake.llm.vocabulary import Vocabulary
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import snapshot

SIDES = ("chosen", "rejected")

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start + role + after_role + text + end + between``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) on ``conv_id``.

    Each output row has the ``prompt`` and its turn count ``prompt_turns``; the ``chosen`` and
    ``rejected`` completions; and each completion's loss spans, as ``start`` and ``end`` code point
    offsets into it. A span covers an assistant's text and its end marker. ``is_usable`` is true if
    both sides have a span, which excludes identical and one-sided pairs. ``has_marks`` flags texts
    that contain the template's start or end marker. To bound row size, each range of
    ``turns_per_part`` turn numbers gets its own row; concatenate the rows in ``part`` order to
    reconstruct the full pair.

    Turns are ordered by number, then role and text, and compared by role and text. Duplicate rows
    count once. A null text defaults to empty, a null role to ``missing_role`` and a null number to
    0. Turns with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    with stepwise(chosen.sparkSession):
        parts = snapshot(
            _split_shared_prefixes(chosen, rejected, template, turns_per_part)
        )
        divergence_points = Lookup.store(_find_divergence_points(parts, template))
    is_after_divergence = F.coalesce(F.col("part") > F.col("fork_part"), F.lit(False))
    shared = F.col("shared")
    empty_turns = F.slice(shared, 1, 0)
    completion_prefix = F.when(is_after_divergence, shared).otherwise(empty_turns)
    pairs = divergence_points.joined_to(parts, ["conv_id"]).select(
        "conv_id",
        "part",
        "is_usable",
        F.when(is_after_divergence, empty_turns).otherwise(shared).alias("prompt"),
        *(F.concat(completion_prefix, side).alias(side) for side in SIDES),
    )

    def contains_marker(turn: Column) -> Column:
        checks = [
            turn["text"].contains(marker)
            for marker in (template.start, template.end)
            if marker
        ]
        return F.array_contains(F.array(F.lit(False), *checks), True)

    return pairs.select(
        "conv_id",
        "part",
        F.size("prompt").alias("prompt_turns"),
        *(_render_turns(name, template).alias(name) for name in ("prompt", *SIDES)),
        *(_loss_spans(side, template).alias(f"{side}_spans") for side in SIDES),
        "is_usable",
        F.exists(F.concat("prompt", *SIDES), contains_marker).alias("has_marks"),
    )


def tokenize_preferences(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prompt_ids``, and for each side ``<side>_ids`` and the loss mask ``<side>_mask``.

    The text is split at span boundaries before encoding, so no token is partially masked.
    """

    @F.arrow_udf("ids array<int>, mask array<boolean>")
    def encode_with_mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        ids, masks = [], []
        for text, loss_spans in zip(texts.to_pylist(), spans.to_pylist()):
            boundaries = [
                0,
                *(span[field] for span in loss_spans for field in ("start", "end")),
                len(text),
            ]
            segments = [
                vocabulary.encode(text[start:end])
                for start, end in pairwise(boundaries)
            ]
            ids.append(np.concatenate(segments))
            masks.append(
                np.repeat(np.arange(len(segments)) % 2 == 1, list(map(len, segments)))
            )
        columns = [
            pa.array(ids, pa.list_(pa.int32())),
            pa.array(masks, pa.list_(pa.bool_())),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "mask"])

    tokenized = pairs.withColumns(
        {"prompt_ids": encode_with_mask("prompt", F.array().cast(_SPANS_TYPE))["ids"]}
        | {f"{side}_ids": encode_with_mask(side, f"{side}_spans") for side in SIDES}
    )
    return tokenized.withColumns(
        {
            f"{side}_{name}": F.col(f"{side}_ids")[name]
            for side in SIDES
            for name in ("ids", "mask")
        }
    )


def _split_shared_prefixes(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Split each part into its common prefix (``shared``) and each side's remaining turns."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    role = F.coalesce("role", F.lit(template.missing_role))
    turn = F.struct(
        turn_number.alias("number"), role.alias("role"), text_or_empty().alias("text")
    )
    part = F.floor(turn_number / turns_per_part).alias("part")
    chosen_turns, rejected_turns = (
        turns.select("conv_id", part, F.lit(side).alias("side"), turn.alias("turn"))
        for side, turns in zip(SIDES, (chosen, rejected))
    )

    def collect_sorted_turns(side: str) -> Column:
        turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        )
        return F.transform(turns, lambda turn: turn.dropFields("number")).alias(side)

    turns_equal = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    return (
        chosen_turns.union(rejected_turns)
        .filter("conv_id IS NOT NULL")
        .groupBy("conv_id", "part")
        .agg(*map(collect_sorted_turns, SIDES))
        .withColumn("fork", F.array_position(turns_equal, False).cast("int"))
        .select(
            "conv_id",
            "part",
            F.slice("chosen", 1, F.col("fork") - 1).alias("shared"),
            *(F.slice(side, F.col("fork"), F.size(side)).alias(side) for side in SIDES),
        )
    )


def _find_divergence_points(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the first part in which each pair's sides differ, and the pair's ``is_usable`` flag."""

    def last_trained_part(turns_col: str) -> Column:
        has_trained_role = F.array_contains(
            F.col(turns_col)["role"], template.trained_role
        )
        return F.max(F.when(has_trained_role, F.col("part")))

    divergence_part = F.min(
        F.when(F.size("chosen") + F.size("rejected") > 0, F.col("part"))
    )
    both_have_spans = (
        last_trained_part("chosen").isNotNull()
        & last_trained_part("rejected").isNotNull()
    )
    is_usable = F.coalesce(
        both_have_spans | (last_trained_part("shared") > divergence_part), F.lit(False)
    )
    return parts.groupBy("conv_id").agg(
        divergence_part.alias("fork_part"), is_usable.alias("is_usable")
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.start), turn["role"], F.lit(template.after_role))


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end + template.between)
    rendered = F.transform(
        turns_col,
        lambda turn: F.concat(_render_header(turn, template), turn["text"], suffix),
    )
    return F.array_join(rendered, "")


def _loss_spans(turns_col: str, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.end)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.between)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(turns_col, initial, add_turn)["spans"]
