"""Tests for source mixing: target allocation, tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from delaylake.errors import DelayLakeError
from delaylake.llm import mixing
from delaylake.llm.mixing import list_sources, mix_sources, plan_mix, allocate_targets
from tests.builders import values
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
)

WEIGHTS = {"hot": 1, "plain": 2, None: 2, "tiny": 3}


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 900
        + ["plain"] * 300
        + [None] * 400
        + ["tiny"] * 10
        + ["unwanted"] * 50
    )
    sizes = [
        7 if n % 3 == 0 else int(rng.lognormvariate(3, 1)) for n in range(len(sources))
    ]
    return documents(
        spark, zip(range(len(sources)), ("w " * size for size in sizes), sources)
    )


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def test_allocate_targets_redistributes_excess_from_capped_sources():
    assert allocate_targets([1, 10, 89], [3, 2, 3], max_copies=3) == [3, 30, 67]
    assert allocate_targets([0, 50, 50], [1, 1, 3], max_copies=3) == [0, 25, 75]
    assert allocate_targets([10, 90], [1, 0], max_copies=3) == [30, 0]


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(docs):
    groups = group_by_source(plan_mix(docs, WEIGHTS))
    for rows in groups.values():
        target = rows[0].target
        assert sum(row.size * row.rate for row in rows) == pytest.approx(target)
        assert abs(sum(row.taken for row in rows) - target) <= 0.002 * target
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
    for source in ("hot", "plain", None):
        uncapped = [row for row in groups[source] if row.size and row.rate < 3]
        tilts = [math.log(row.rate) / row.size for row in uncapped]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert {row.copies for row in groups["tiny"] if row.size} == {3}
    assert {row.copies for row in groups["unwanted"]} == {0}


def test_zero_size_power_gives_uniform_rate_per_source(docs):
    for rows in group_by_source(
        plan_mix(docs, WEIGHTS, size_power=0).filter("size > 0")
    ).values():
        uniform_rate = rows[0].target / rows[0].source_size
        assert [row.rate for row in rows] == pytest.approx([uniform_rate] * len(rows))


def test_plan_depends_on_seed_but_not_on_partitioning(docs):
    def get_copy_counts(df, seed):
        return values(plan_mix(df, WEIGHTS, seed=seed), "doc_id", "copies")

    assert (
        get_copy_counts(docs.repartition(5), 0)
        == get_copy_counts(docs, 0)
        != get_copy_counts(docs, 1)
    )


def test_mixed_edge_case_rows_match_planned_copy_counts(odd_docs, no_broadcasts):
    weights = {"web": 5, "books": 1, None: 1, "": 1}
    plan_rows = plan_mix(odd_docs, weights).collect()
    expected_counts = Counter()
    for row in plan_rows:
        expected_counts[row.doc_id, row.source] += row.copies
    mixed_rows = collect_sorted(mix_sources(odd_docs, weights))
    assert len(plan_rows) == len(EDGE_CASE_ROWS) and {
        row.copies for row in plan_rows if not row.size
    } == {1}
    assert Counter((row[0], row[3]) for row in mixed_rows) == expected_counts
    assert (
        set(mixed_rows) <= set(collect_sorted(odd_docs))
        and mixed_rows[0][5:] == CLASHING_COLUMNS
    )


def test_list_sources_sorts_by_code_point_and_enforces_limit(odd_docs, monkeypatch):
    assert list_sources(odd_docs) == ["", "books", "web", "Écoles", None]
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(DelayLakeError, match="more than 4 sources"):
        list_sources(odd_docs)


def test_raises_when_solver_does_not_converge(docs, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_STEPS", 2)
    with pytest.raises(DelayLakeError, match="Newton"):
        plan_mix(docs, WEIGHTS)
