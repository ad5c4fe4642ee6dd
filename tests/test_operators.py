"""Tests comparing the generic operators with simple in-memory reference implementations."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from delaylake.errors import ConvergenceError
from delaylake.operators import sampling
from delaylake.operators.correlation import correlate_series
from delaylake.operators.kmeans import refine_clusters
from delaylake.operators.quantiles import distributed_ntile, exact_percentiles
from delaylake.operators.ranges import covering_range_filter
from delaylake.operators.running import with_running_aggregates
from delaylake.operators.scoring import area_under_roc
from tests.builders import make_df, stored_in_scratch, values
from tests.compare import assert_same_rows


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates_match_window_functions(spark, aggregate):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "hash(id) % 100 AS n"
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.withColumns(
        {
            "n_before": aggregate("n").over(preceding_window),
            "n_overall": aggregate("n").over(key_window),
        }
    )
    actual_df = with_running_aggregates(
        df, ["key"], F.expr("id div 37"), ["id"], ["n"], aggregate
    )
    assert values(actual_df) == values(expected_df)


def test_percentiles_of_continuous_values_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.gauss(0, 50) for _ in range(700)] + [-1e300, 1e300],
        None: [4.0],
    }
    rows = [(key, value) for key, numbers in groups.items() for value in numbers]
    quantiles = {"low": 0.0, "middle": 0.5, "tail": 0.99, "high": 1.0}
    actual_df = exact_percentiles(
        make_df(spark, rows, "key string, n double"), ["key"], "n", quantiles
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        key: pytest.approx(
            (len(numbers), *np.quantile(numbers, list(quantiles.values())))
        )
        for key, numbers in groups.items()
    }


@pytest.mark.parametrize("count", [3, 5, 23])
def test_distributed_ntile_matches_builtin_ntile(spark, count):
    df = spark.range(count).selectExpr("id", "CAST(hash(id) % 9 AS DOUBLE) AS n")
    expected_df = df.withColumn("band", F.ntile(5).over(Window.orderBy("n", "id")) - 1)
    assert_same_rows(distributed_ntile(df, ["n", "id"], 5, "band"), expected_df)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1001).selectExpr("nullif(id % 2, 0) AS stratum", "id div 6 AS n")

    def collect_sample(source_df, seed):
        return values(sampling.stratified_sample(source_df, ["stratum"], 10, seed))

    sample = collect_sample(df, 1)
    assert Counter(stratum for stratum, _ in sample) == {None: 51, 1: 50}
    assert sample == collect_sample(df.orderBy(F.desc("n")).repartition(5), 1)
    assert sample != collect_sample(df, 2)


def test_duplicate_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 700)
    df = spark.range(30_000).selectExpr(
        "'all' AS stratum", "if(id % 3 = 0, -1, id) AS n"
    )
    sample_counts = Counter(
        values(sampling.stratified_sample(df, ["stratum"], 10, 0), "n")
    )
    assert sample_counts.total() == 3000
    assert sample_counts.pop(-1) == pytest.approx(1000, abs=100)
    assert set(sample_counts.values()) == {1}
    assert_same_rows(sampling.stratified_sample(df, ["stratum"], 1, 0), df)


def test_sample_materializes_few_extra_rows_and_is_independent_of_margin(
    spark, monkeypatch
):
    df = spark.range(200_000).selectExpr("id % 4 AS stratum", "id")
    with stored_in_scratch() as scratch_dfs:
        sample_df = sampling.stratified_sample(df, ["stratum"], 20, 0)
    assert (
        sum(scratch_df.count() for scratch_df in scratch_dfs) < 1.5 * sample_df.count()
    )
    assert "Range" not in sample_df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(sampling, "MARGIN", 0.01)
    assert_same_rows(sampling.stratified_sample(df, ["stratum"], 20, 0), sample_df)


def test_refine_clusters_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr("double(id) AS x", "int(id > 1) AS cluster")
    with pytest.raises(ConvergenceError):
        refine_clusters(points_df, ["x"], "cluster", max_iterations=1)


def test_covering_range_filter_excludes_widest_gaps(spark):
    keys_df = make_df(
        spark, [(-5,), (0,), (2,), (50,), (None,), (90,), (91,)], "id long"
    )
    covered_df = spark.range(-10, 100).filter(
        covering_range_filter(keys_df, max_ranges=3)
    )
    assert values(covered_df, "id") == [*range(-5, 3), 50, 90, 91]
    assert (
        spark.range(9).filter(covering_range_filter(keys_df.filter("id > 99"))).count()
        == 0
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_blocked_correlation_matches_pairwise_numpy(spark, block_size):
    rng = random.Random(2)
    series = {
        name: {day: rng.gauss(day % 7, 2) for day in rng.sample(range(40), 9 + 3 * i)}
        for i, name in enumerate(["A", "a", "B ", "ｚ", "𝐀", "C", "D", "E"])
    }
    series["constant"] = dict.fromkeys(range(40), 0.1)
    series["constant where shared"] = dict.fromkeys(range(40), 0.3) | {50: 900.0}
    series["far from its mean"] = {day: 1e-4 * (day % 5) for day in range(40)} | {
        51: 1e9
    }

    expected = {}
    for first, second in combinations(sorted(series), 2):
        shared_days = series[first].keys() & series[second].keys()
        x, y = ([series[name][day] for day in shared_days] for name in (first, second))
        if len(shared_days) >= 10:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            correlation = (
                pytest.approx(np.corrcoef(x, y)[0, 1]) if has_variance else None
            )
            expected[first, second] = (len(shared_days), correlation)

    points = [
        (name, date(2024, 1, 1) + timedelta(day), value)
        for name, daily_values in series.items()
        for day, value in daily_values.items()
    ]
    df = make_df(spark, points, "name string, day date, value double")
    pairs_df = correlate_series(df, 10, block_size)
    assert values(pairs_df) == [(*names, *stats) for names, stats in expected.items()]


def test_area_under_roc_counts_ties_as_half(spark):
    scored_rows = [(False, 0.1), (False, 0.4), (True, 0.4), (True, 1.0)]
    df = make_df(spark, scored_rows, "y boolean, p double")
    assert math.isclose(area_under_roc(df, "y", "p"), 3.5 / 4)
    assert area_under_roc(df.filter("y"), "y", "p") is None
