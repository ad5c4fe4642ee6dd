"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from delaylake.llm import ordering, prefixes, shingles, verification
from delaylake.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_join,
)
from tests.builders import make_df, values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_null_safe,
    generate_text,
    collect_sorted,
    split_words,
)


def shingle_set(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, percent):
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * len(left_set | right_set):
            yield left, right, overlap / len(left_set | right_set)


def brute_force_components(rows, width, percent):
    shingle_sets = [shingle_set(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    for left, right, _ in brute_force_similar_pairs(shingle_sets, percent):
        merged = components[left] | components[right]
        for member in merged:
            components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_null_safe(
        (row[0], len(doc_shingles), min_id)
        for row, doc_shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_near_duplicate_corpus():
    """Build a corpus covering several near-duplicate patterns.

    Includes clusters above and below each tested threshold, a transitive chain, texts sharing a
    passage and texts drawn from a tiny vocabulary.
    """
    rng = random.Random(0)
    texts = [replace_words(generate_text(0, 120), seed, seed % 7) for seed in range(90)]
    texts += [replace_words(generate_text(1 + n % 20, 60), n, n % 3) for n in range(60)]
    texts += [generate_text(30, 40 + n) for n in range(0, 60, 2)]
    texts += [
        f"{generate_text(40, 60)} {generate_text(50 + n, n % 9)}" for n in range(40)
    ]
    texts += [" ".join(rng.choices("abC", k=rng.randint(1, 40))) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_SETS", 8)
    monkeypatch.setattr(prefixes, "MAX_PAIRED_HOLDERS", 5)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of sets sent to tiled verification per pass, with a block size of 8."""
    counts = []
    original_in_tiles = verification._in_tiles

    def in_tiles_spy(tiles, *args):
        counts.append(tiles.count())
        return original_in_tiles(tiles, *args)

    monkeypatch.setattr(verification, "_in_tiles", in_tiles_spy)
    monkeypatch.setattr(verification, "BLOCK_SETS", 8)
    return counts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicates(documents(spark, rows), width, percent)
    assert collect_sorted(result_df) == brute_force_components(rows, width, percent)


def test_splitting_candidates_into_blocks_preserves_components(
    spark, small_blocks, no_broadcasts
):
    rows = make_near_duplicate_corpus()
    assert collect_sorted(
        find_near_duplicates(documents(spark, rows), 3, 85)
    ) == brute_force_components(rows, 3, 85)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (2, 50), (1, 100)])
def test_join_returns_all_similar_pairs_of_distinct_sets(
    spark, small_blocks, width, percent
):
    rows = make_near_duplicate_corpus()
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    node_ids = [shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets]
    result = jaccard_join(documents(spark, rows), width, percent)
    assert collect_sorted(result.members) == list(enumerate(node_ids))
    assert collect_sorted(result.links) == [
        pair
        for pair in brute_force_similar_pairs(shingle_sets, percent)
        if pair[0] in node_ids and pair[1] in node_ids
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(0, 102),
        generate_text(0, 92),
        generate_text(1, 102),
        generate_text(1, 91),
    ]
    result = jaccard_join(documents(spark, enumerate(texts)), 3, 90)
    assert collect_sorted(result.links) == [(0, 1, 0.9)]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_sorted(
        find_near_duplicates(odd_docs, 3, 90)
    ) == brute_force_components(EDGE_CASE_ROWS, 3, 90)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(odd_docs):
    deduped_rows = collect_sorted(drop_near_duplicates(odd_docs))
    assert [row[0] for row in deduped_rows] == [
        None,
        None,
        -5,
        1,
        2,
        3,
        4,
        6,
        7,
        7,
        12,
        13,
        14,
        2**63 - 1,
    ]
    assert (
        set(deduped_rows) < set(collect_sorted(odd_docs))
        and deduped_rows[0][5:] == CLASHING_COLUMNS
    )


@pytest.mark.parametrize("most_changes", [1, 7])
def test_verification_cost_is_linear_in_cluster_size(spark, verified, most_changes):
    rows = [
        (n, replace_words(generate_text(0, 200), n, 1 + n % most_changes))
        for n in range(500)
    ]
    rows.append((500, generate_text(0, 200)))
    assert collect_sorted(
        find_near_duplicates(documents(spark, rows), 3, 90)
    ) == brute_force_components(rows, 3, 90)
    assert sum(verified) < 1.5 * len(rows)


def test_verification_stops_at_first_match_for_sparsely_connected_sets(spark, verified):
    # The original text is absent, so a text with two replacements only matches texts that were
    # changed at one of the same positions.
    rows = [
        (n, replace_words(generate_text(0, 40), n, 1 + n % 3 // 2)) for n in range(3000)
    ]
    result_df = find_near_duplicates(documents(spark, rows), 1, 90)
    assert collect_sorted(result_df) == [(n, 40, 0) for n, _ in rows]
    assert sum(verified) < 8 * len(rows)


def test_sets_unmatched_in_earlier_passes_are_compared_with_all_candidates(
    spark, verified
):
    head = generate_text(0, 30)
    tail = generate_text(1, 10)
    rows = [(n, f"{replace_words(head, n, 1)} {tail}") for n in range(200)]
    rows += [(n, f"{head} {replace_words(tail, n, 2)}") for n in range(200, 260)]
    rows.append((260, f"{head} {replace_words(tail, 260, 1)}"))
    assert collect_sorted(
        find_near_duplicates(documents(spark, rows), 1, 90)
    ) == brute_force_components(rows, 1, 90)
    assert len(verified) == 3


def test_shingle_stats_count_shingles_unique_to_each_document(spark):
    rows = [(1, "a b c"), (2, "b c d e"), (3, "b"), (4, "b x"), (4, "y"), (5, None)]
    stats_df = shingles.compute_shingle_stats(documents(spark, rows), width=1)
    assert values(stats_df.filter("is_ambiguous"), "id_key") == [4]
    assert values(stats_df.filter("NOT is_ambiguous"), "id_key", "size", "private") == [
        (1, 3, 1),
        (2, 4, 2),
        (3, 1, 0),
        (5, 0, 0),
    ]


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones(spark):
    frequent = list(range(100))
    shingle_sets = [[1000 + n, *frequent[1:]] for n in range(300)]
    shingle_sets += [
        [*range(2000, 2012), *frequent[12:]],
        [*range(2000, 2012), *frequent[:88]],
    ]
    shingle_sets += [list(range(3000, 3100)), list(range(3001, 3101))]
    nodes_df = make_df(
        spark, list(enumerate(shingle_sets)), "node long, shingles array<long>"
    )
    ordered = ordering.order_shingles_by_frequency(
        nodes_df.withColumn("size", F.lit(100).cast("long"))
    )
    prefixed_df = prefixes.with_prefixes(ordered, 90)
    result_df = prefixed_df.filter("node IN (300, 302)").withColumn(
        "length", F.size("holders")
    )
    assert values(result_df, "node", "matches", "length") == [
        (300, 2, 12),
        (302, 6, 15),
    ]
