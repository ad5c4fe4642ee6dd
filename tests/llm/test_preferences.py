"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import compress
from os.path import commonprefix

import pytest

from delaylake.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from tests.builders import make_df, values
from tests.llm.corpora import generate_text, with_clashing_columns

COMPACT_TEMPLATE = ChatTemplate(start="<", after_role=":", end=">", between=" ")


def make_turns_df(spark, *rows):
    return make_df(
        spark, list(rows), "conv_id long, turn long, role string, text string"
    )


def render_expected(conversation):
    return "".join(f"<{role}:{text}> " for role, text in conversation)


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_random_pairs_match_brute_force(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns(min_turns):
        count = rng.randint(min_turns, 4)
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["é😀", ""]))
            for _ in range(count)
        ]

    prompts = [generate_turns(1) for _ in range(200)]
    pairs = [[prompt + generate_turns(0) for _ in SIDES] for prompt in prompts]
    rows_by_side = (
        [
            (conv_id, index, *turn)
            for conv_id, pair in enumerate(pairs)
            for index, turn in enumerate(pair[side])
        ]
        for side in range(2)
    )
    side_dfs = [
        make_turns_df(spark, *rng.sample(rows, len(rows))) for rows in rows_by_side
    ]
    parts = defaultdict(list)
    for row in (
        format_preferences(*side_dfs, COMPACT_TEMPLATE, turns_per_part)
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)

    for conv_id, pair in enumerate(pairs):
        prefix_length, rows = len(commonprefix(pair)), parts[conv_id]
        completions = [side[prefix_length:] for side in pair]
        responses = [
            [f"{text}>" for role, text in turns if role == "assistant"]
            for turns in completions
        ]
        assert "".join(row.prompt for row in rows) == render_expected(
            pair[0][:prefix_length]
        )
        assert sum(row.prompt_turns for row in rows) == prefix_length
        assert {row.is_usable for row in rows} == {all(responses)}
        for name, side, expected in zip(SIDES, pair, responses):
            assert "".join(row[name] for row in rows) == render_expected(
                side[prefix_length:]
            )
            assert [
                row[name][start:end]
                for row in rows
                for start, end in row[f"{name}_spans"]
            ] == expected


def test_tokens_round_trip_and_mask_selects_only_assistant_responses(
    spark, vocabulary, tokenizer
):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Name a colour.")]
    chosen_df = make_turns_df(spark, *prompt_turns, (1, 2, "assistant", "\nRed."))
    rejected_turns = [
        (1, 2, "assistant", "Loud"),
        (1, 3, "user", "No."),
        (1, 4, "assistant", generate_text(0, 9000)),
    ]
    pair = tokenize_preferences(
        format_preferences(
            chosen_df, make_turns_df(spark, *prompt_turns, *rejected_turns)
        ),
        vocabulary,
    )
    [pair] = pair.collect()

    assert pair.chosen == "<|im_start|>assistant\n\nRed.<|im_end|>\n"
    for name in ("prompt", *SIDES):
        assert tokenizer.decode(pair[f"{name}_ids"]) == pair[name]
    target_ids = [
        list(compress(pair[f"{side}_ids"], pair[f"{side}_mask"])) for side in SIDES
    ]
    assert tokenizer.decode_batch(target_ids) == [
        "\nRed.<|im_end|>",
        f"Loud<|im_end|>{generate_text(0, 9000)}<|im_end|>",
    ]


def test_formats_edge_case_turns(spark):
    chosen_df = make_turns_df(
        spark,
        *[(1, None, None, None)] * 2,
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (2, 0, "assistant", "x > y"),
        (None, 0, "user", "lost"),
    )
    rejected_df = make_turns_df(
        spark, (1, 0, "unknown", ""), (1, 1, "assistant", "a"), (1, 2, "assistant", "c")
    )
    pairs_df = format_preferences(
        with_clashing_columns(chosen_df), rejected_df, COMPACT_TEMPLATE
    )
    assert values(pairs_df, "conv_id", "prompt", *SIDES, "is_usable", "has_marks") == [
        (
            1,
            "<unknown:> <assistant:a> ",
            "<assistant:b> ",
            "<assistant:c> ",
            True,
            False,
        ),
        (2, "", "<assistant:x > y> ", "", False, True),
    ]


def test_empty_input_returns_no_pairs(spark, vocabulary):
    pairs_df = format_preferences(make_turns_df(spark), make_turns_df(spark))
    assert tokenize_preferences(pairs_df, vocabulary).collect() == []
