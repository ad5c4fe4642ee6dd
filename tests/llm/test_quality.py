"""Tests for suffix array repeat detection (against brute force) and the quality rules that use it."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake.llm.arrays import lengths_to_offsets
from delaylake.llm.quality import QualityRules, assess_quality, filter_by_quality
from delaylake.llm.suffix_array import covered_by_repeats, longest_repeat_lengths
from tests.builders import values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    plan_of,
    generate_text,
    collect_sorted,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4), st.integers(1, 6)
)
def test_repeat_lengths_and_coverage_match_brute_force(sequences, min_length):
    expected = [
        max(
            (len(commonprefix([s[i:], s[j:]])) for j in range(len(s)) if j != i),
            default=0,
        )
        for s in sequences
        for i in range(len(s))
    ]
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    repeat_lengths = longest_repeat_lengths(
        symbols, lengths_to_offsets(np.array([len(s) for s in sequences], np.int64))
    )
    assert repeat_lengths.tolist() == expected

    spans = (
        range(start, start + length)
        for start, length in enumerate(expected)
        if length >= min_length
    )
    assert set(
        np.flatnonzero(covered_by_repeats(repeat_lengths, min_length))
    ) == set().union(*spans)


def test_quality_thresholds_are_inclusive(spark):
    def make_text_with_repeat(length, total):
        return " ".join(
            [
                generate_text(1, length),
                generate_text(2, total - 2 * length),
                generate_text(1, length),
            ]
        )

    texts = [
        *(generate_text(0, 50), generate_text(0, 49)),
        *(
            make_text_with_repeat(20, 100),
            make_text_with_repeat(21, 100),
            make_text_with_repeat(26, 100),
        ),
        *(make_text_with_repeat(200, 5000), make_text_with_repeat(201, 5000)),
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)))
    assert values(
        quality_df, "doc_id", "covered_words", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 0, 0, False, True),
        (1, 0, 0, True, False),
        (2, 40, 20, False, True),
        (3, 42, 21, False, False),
        (4, 52, 26, True, False),
        (5, 400, 200, False, True),
        (6, 402, 201, False, False),
    ]


def test_text_shared_across_documents_is_not_a_repeat(spark):
    quality_df = assess_quality(
        documents(spark, enumerate([generate_text(0)] * 4)).coalesce(1)
    )
    assert values(quality_df, "longest_repeat", "kept") == [(0, True)] * 4


def test_computes_metrics_for_all_slices_of_large_batch(spark):
    texts = [
        f"{generate_text(0, 1000)} " * 200,
        generate_text(1),
        "a b " * 600_000,
        None,
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)).coalesce(1))
    assert values(quality_df, "doc_id", "n_words", "longest_repeat") == [
        (0, 200_000, 199_000),
        (1, 80, 0),
        (2, 1_200_000, 1_199_998),
        (3, 0, 0),
    ]


def test_filter_preserves_all_columns_without_shuffle(odd_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert [row[0] for row in collect_sorted(filtered_df)] == [
        None,
        None,
        -5,
        0,
        7,
        7,
        7,
        14,
        2**63 - 1,
    ]
    assert {row[5:] for row in collect_sorted(filtered_df)} == {CLASHING_COLUMNS}
    assert (
        "Exchange" not in plan_of(filtered_df)
        and plan_of(filtered_df).count("ArrowEvalPython") == 1
    )
    assert filter_by_quality(odd_docs, QualityRules(min_words=1000)).count() == 1
