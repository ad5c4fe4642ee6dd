"""Tests for line deduplication: injected template lines are removed and prose is preserved."""

import random

import pytest

from delaylake.llm import line_templates
from delaylake.llm.line_templates import (
    TemplateRules,
    dedup_lines,
    drop_template_lines,
    find_recurring_templates,
)
from tests.builders import rows_written, values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_null_safe,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)

FOOTER = "Subscribe to our weekly newsletter"


def make_rows_with_footer(doc_ids):
    return [(n, f"{generate_text(n, 9)}\n{FOOTER}") for n in doc_ids]


def test_detects_injected_templates_and_drops_only_their_lines(spark, no_broadcasts):
    rng, rows, expected = random.Random(0), [], []
    for n in range(120):
        name = generate_text(n % 12, 1)
        place = generate_text(100 + n % 10, 1)
        template_lines = [
            f"Posted by {name} from {place} in the travel section",
            f"Last updated {2000 + n}-01-02 at\t{n}:30  sharp\r",
            f"  {FOOTER}",
            "Yes indeed",
        ]
        # The first line shares a leaf with a template, and the last has no constant token.
        content_lines = [
            f"Posted by {generate_text(200 + n, 7)}",
            generate_text(400 + n),
            "",
            f"{n} 7 {n}.5",
        ]
        lines = rng.sample(template_lines + content_lines, 8)
        rows.append((n, "\n".join(lines)))
        cleaned_text = "\n".join(line for line in lines if line in content_lines)
        expected.append((n, cleaned_text, 8, sorted(map(lines.index, template_lines))))
    docs = documents(spark, rows)
    assert collect_sorted(dedup_lines(docs)) == expected
    assert values(find_recurring_templates(docs)) == [
        ("Last updated <*> at <*> sharp", 120),
        ("Posted by <*> from <*> in the travel section", 120),
        (FOOTER, 120),
        ("Yes indeed", 120),
    ]


def test_drops_recurring_short_lines_and_repeated_numbers(spark):
    bodies = [f"{generate_text(n, 2)}\n \n{n} {n}.5" for n in range(5)]
    boilerplate = (
        "Advertisement\nRead more\nPage {0} of 10\n404\nScores by week" + " {0}" * 9
    )
    docs = documents(
        spark, [(n, f"{boilerplate.format(n)}\n{bodies[n]}") for n in range(5)]
    )
    assert collect_sorted(dedup_lines(docs)) == [
        (n, bodies[n], 8, [0, 1, 2, 3, 4]) for n in range(5)
    ]


def test_min_documents_threshold_counts_distinct_texts(spark):
    repeated_footer_row = (4, "\n".join([FOOTER] * 9))
    duplicates = [(10 + n, text) for n, text in make_rows_with_footer(range(3))]
    docs = documents(
        spark, [*make_rows_with_footer(range(3)), repeated_footer_row, *duplicates]
    )
    assert values(dedup_lines(docs), "dropped_lines") == [[]] * 7
    cleaned_df = dedup_lines(docs, TemplateRules(min_documents=4))
    assert set(values(cleaned_df, "text")) == {
        "",
        *(generate_text(n, 9) for n in range(3)),
    }


def test_drops_long_line_shared_by_two_distinct_texts(spark):
    long_line = generate_text(100, 51)
    shorter_line = generate_text(101, 50)
    duplicate_text = generate_text(102, 51)
    shared_line_rows = [
        (n, f"{generate_text(n, 9)}\n{long_line}\n{shorter_line}") for n in range(2)
    ]
    cleaned_df = dedup_lines(
        documents(spark, [*shared_line_rows, (2, duplicate_text), (3, duplicate_text)])
    )
    assert values(cleaned_df, "doc_id", "dropped_lines") == [
        (0, [1]),
        (1, [1]),
        (2, []),
        (3, []),
    ]


def test_preserves_duplicates_differing_only_in_whitespace(spark):
    text = f"{generate_text(0)}\n{generate_text(1, 9)}"
    variants = [text.replace(" ", space) for space in (" ", "  ", "\t", "\v", " \f")]
    rows = list(enumerate([*variants, text.replace("\n", "\r\n\r\n")]))
    assert values(dedup_lines(documents(spark, rows)), "doc_id", "text") == rows


def test_spare_first_preserves_first_document_and_its_duplicates(spark):
    rows = make_rows_with_footer(range(3, 9))
    docs = documents(spark, [*rows, (20, rows[0][1]), (None, f"no id\n{FOOTER}")])
    cleaned_df = dedup_lines(docs, TemplateRules(spare_first=True))
    assert values(cleaned_df.filter(f"contains(text, '{FOOTER}')"), "doc_id") == [3, 20]


def test_wildcard_limit_scales_with_line_length(spark):
    token_counts = [(16, 4), (14, 6), (70, 30)]
    rows = [
        (n, f"{generate_text(fixed, fixed)} {generate_text(100 + n, variable)}")
        for fixed, variable in token_counts
        for n in range(20)
    ]
    assert values(find_recurring_templates(documents(spark, rows))) == sorted(
        (generate_text(fixed, fixed) + " <*>" * variable, 20)
        for fixed, variable in token_counts
    )


def test_lines_with_too_many_variable_tokens_form_no_template(spark):
    rows = [(n, f"{generate_text(0, 13)} {generate_text(n + 1, 7)}") for n in range(20)]
    assert find_recurring_templates(documents(spark, rows)).collect() == []


def test_variants_differing_at_different_positions_form_one_template(spark):
    words = generate_text(0, 20).split()
    lines = [words] * 3 + [[*words[:i], "other", *words[i + 1 :]] for i in (5, 9)]
    docs = documents(
        spark, [(n, f"{n}\n{' '.join(line)}") for n, line in enumerate(lines)]
    )
    template = " ".join("<*>" if i in (5, 9) else word for i, word in enumerate(words))
    assert values(find_recurring_templates(docs)) == [(template, 5)]


def test_large_leaf_is_consistent_with_brute_force(spark):
    rng = random.Random(0)
    lines = [["Seen", "in", *rng.choices("abcd", k=8)] for _ in range(120)]
    neighbour_sets = [
        {
            n
            for n, other in enumerate(lines)
            if sum(a != b for a, b in zip(line, other)) <= 3
        }
        for line in lines
    ]
    centres = {n for n, neighbours in enumerate(neighbour_sets) if len(neighbours) >= 5}
    members = set().union(*(neighbour_sets[n] for n in centres))
    docs = documents(
        spark, [(n, f"{n}\n{' '.join(line)}") for n, line in enumerate(lines)]
    )
    modified_ids = set(
        values(dedup_lines(docs).filter("size(dropped_lines) > 0"), "doc_id")
    )
    assert set() < centres <= modified_ids <= members < set(range(120))


def test_edge_case_rows_pass_through_with_all_columns(spark):
    footer_rows = make_rows_with_footer([20, 20, 21, 22, 23]) + [(None, f"{FOOTER}\n")]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + footer_rows))
    actual = collect_sorted(drop_template_lines(docs))
    cleaned_rows = [(n, generate_text(n, 9) if n else "") for n, _ in footer_rows]
    assert [row[:2] for row in actual] == sort_null_safe(
        [row[:2] for row in EDGE_CASE_ROWS] + cleaned_rows
    )
    assert {row[5:] for row in actual} == {CLASHING_COLUMNS}


def test_cleans_all_lines_of_very_long_document(spark):
    long_text = "\n".join([FOOTER] * 100_000 + ["the last line stays"])
    cleaned_df = dedup_lines(
        documents(spark, [*make_rows_with_footer(range(5)), (9, long_text)])
    )
    assert values(cleaned_df.filter("doc_id = 9"), "text", "n_lines") == [
        ("the last line stays", 100_001)
    ]


def test_dissimilar_lines_are_not_exploded_in_intermediate_output(spark):
    rows = [
        (n, f"{generate_text(n, 200)}\nIn the {generate_text(100 + n, 200)}")
        for n in range(30)
    ]
    with rows_written() as row_counts:
        cleaned_df = dedup_lines(documents(spark, rows))
    assert values(cleaned_df, "doc_id", "text") == rows
    assert max(row_counts) == 2 * len(rows)


@pytest.mark.parametrize("small_leaf_lines", [0, 10, 100])
def test_dropped_lines_are_independent_of_small_leaf_threshold(
    spark, monkeypatch, small_leaf_lines
):
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_LINES", small_leaf_lines)
    doc_counts_by_prefix = {"Seen in": 20, "Sent by": 5, "Kept by": 4}
    variants = [
        f"{prefix} {replace_words(generate_text(count, 18), n, 2)}"
        for prefix, count in doc_counts_by_prefix.items()
        for n in range(count)
    ]
    rows = [
        (n, f"Seen in {generate_text(100 + n, 18)}\n{line}")
        for n, line in enumerate(variants)
    ]
    cleaned_df = dedup_lines(documents(spark, rows * 2))
    expected = [(n, [1] if n < 25 else []) for n, _ in rows]
    assert values(cleaned_df, "doc_id", "dropped_lines") == sorted(expected * 2)
