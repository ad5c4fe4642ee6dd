"""Quality rules that reject short and repetitive documents.

Each task builds a suffix array over the words of a batch of documents and derives the maximal
repeats from its longest-common-prefix intervals. Documents are evaluated independently, so there is
no shuffle, and a failed task can simply be retried.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from delaylake.llm.arrays import (
    Words,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
)
from delaylake.llm.documents import WORD_PATTERN
from delaylake.llm.suffix_array import covered_by_repeats, longest_repeat_lengths
from delaylake.llm.tasks import sliced_udf

SYMBOL_PATTERN = "[#*$%&|<>]"

_WINDOW_WORDS = 3
_ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_words long, longest_repeat long
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them
    in repeated word trigrams. The repetition rules apply to maximal repeats of at least
    ``min_repeat_words`` words: together they may cover up to ``max_covered_percent`` of the words,
    first occurrences included, and none may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_covered_percent: int = 40
    max_repeat_words: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the ``doc_id``, quality metrics and pass/fail flags for each row of ``docs``.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``SYMBOL_PATTERN`` matches)
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in trigrams that occur twice or more
    - ``covered_words``, ``longest_repeat``: words in the union of the long repeats, and in the
      longest repeat overall
    - ``base_failed``, and ``kept`` if the document passes both the base and the repetition rules

    Words are compared exactly, and texts are never truncated. A null or empty text scores 0 on every
    metric and fails as too short. Duplicate rows and rows with a null id are evaluated normally.
    """
    return docs.select("doc_id", _assessment_column(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(_assessment_column(rules)["kept"])


def _assessment_column(rules: QualityRules) -> Column:
    return sliced_udf(
        lambda texts: _assess_texts(texts.fill_null(""), rules), _ASSESSMENT_SCHEMA
    )("text")


def _assess_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words.of(texts)
    n_words = np.diff(words.offsets)

    def sum_per_doc(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.offsets)

    repeat_lengths = longest_repeat_lengths(words.codes, words.offsets)
    n_repeat_words = sum_per_doc(covered_by_repeats(repeat_lengths, _WINDOW_WORDS))
    covered_words = sum_per_doc(
        covered_by_repeats(repeat_lengths, rules.min_repeat_words)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, offsets_to_segment_ids(words.offsets), repeat_lengths)

    too_short = n_words < rules.min_words
    base_failed = too_short | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )
    too_repetitive = 100 * covered_words > rules.max_covered_percent * n_words
    metrics = {
        "n_words": n_words,
        "word_chars": sum_per_doc(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(
            base_failed | too_repetitive | (longest_repeat > rules.max_repeat_words)
        ),
        "covered_words": covered_words,
        "longest_repeat": longest_repeat,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    has_word = pc.match_substring_regex(encoded.dictionary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(
        (offsets_to_segment_ids(lines.offsets.to_numpy()) * n_distinct + codes)[
            has_word[codes]
        ]
    )
    return np.bincount(keys[~run_start_mask(keys)] // n_distinct, minlength=len(texts))
