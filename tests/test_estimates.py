"""Tests for the error bounds of estimates, sampling and clustering on sample and edge-case data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from delaylake.plans.routes import profile_clusters
from delaylake.queries import estimates, routes, streams
from delaylake.queries.gold import ROUTE_STATS_SQL
from delaylake.queries.sql_parts import HAS_CODES, PARSED_MESSAGES
from tests.builders import flight, flights, values
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(observations, estimates_by_quantile):
    observations = np.array(observations)
    for quantile, estimate in estimates_by_quantile.items():
        assert observations.min() <= estimate <= observations.max()
        assert (observations < estimate).sum() <= (quantile + 0.005) * len(
            observations
        ) + 1
        assert (observations <= estimate).sum() >= (quantile - 0.005) * len(
            observations
        ) - 1
    assert list(estimates_by_quantile.values()) == sorted(
        estimates_by_quantile.values()
    )


def test_departure_delay_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT (origin, year(fl_date)), list(dep_delay) FROM history_flights
        WHERE isfinite(dep_delay) GROUP BY ALL
    """
    groups = dict(fetch_sql_rows(sql, data_dir))
    for row in estimates.approx_delay_quantiles(spark, data_dir).collect():
        delays = groups.pop((row.origin, row.fl_year))
        assert row.departures == len(delays)
        assert_within_rank_error(delays, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not groups


def test_streaming_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT op_unique_carrier, list(dep_delay) FROM {PARSED_MESSAGES}
        WHERE isfinite(dep_delay) GROUP BY ALL
    """
    groups = dict(fetch_sql_rows(sql, data_dir))
    for row in streams.stream_approx_delay_quantiles(spark, data_dir).collect():
        delays = groups.pop(row.op_unique_carrier)
        assert row.departures == len(delays)
        assert_within_rank_error(delays, {0.5: row.p50, 0.95: row.p95})
    assert not groups


def test_approx_distinct_routes_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT (op_unique_carrier, fl_year), (count(*), count(DISTINCT (origin, dest)))
        FROM (SELECT *, year(fl_date) AS fl_year FROM history_flights)
        WHERE fl_year IS NOT NULL AND {HAS_CODES}
        GROUP BY op_unique_carrier, ROLLUP (fl_year)
    """
    actual = estimates.approx_distinct_routes(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        key: (flight_count, pytest.approx(route_count, rel=0.05, abs=2))
        for key, (flight_count, route_count) in fetch_sql_rows(sql, data_dir)
    }


def test_stratified_sample(spark, data_dir):
    def group_by_stratum(rows):
        strata = defaultdict(list)
        for day, carrier, *rest in rows:
            normalized = ("NaN" if value != value else value for value in rest)
            strata[carrier, day and day.year].append((day, *normalized))
        return strata

    population = group_by_stratum(fetch_sql_rows("FROM history_flights", data_dir))
    sample = group_by_stratum(
        estimates.history_stratified_sample(spark, data_dir).collect()
    )
    assert sample.keys() == population.keys()
    for key, sampled_rows in sample.items():
        assert len(sampled_rows) == math.ceil(len(population[key]) / 20)
        assert Counter(sampled_rows) <= Counter(population[key])
        origin_counts = Counter(row[1] for row in sampled_rows)
        for origin, count in Counter(row[1] for row in population[key]).items():
            difference = origin_counts[origin] / len(sampled_rows) - count / len(
                population[key]
            )
            assert abs(difference) <= 3 / math.sqrt(len(sampled_rows))


def test_route_clusters_converge_with_inertia_no_worse_than_delay_bins(spark, data_dir):
    rows = (
        routes.route_profile_clusters(spark, data_dir)
        .orderBy("avg_dep_delay")
        .collect()
    )
    finite_filter = "isfinite(avg_dep_delay + avg_arr_delay + cancel_pct)"
    expected = fetch_sql_rows(
        f"SELECT origin, dest FROM ({ROUTE_STATS_SQL}) WHERE {finite_filter}", data_dir
    )
    assert Counter(row[:2] for row in rows) == Counter(expected)

    points = np.array([row[2:5] for row in rows])
    points /= points.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    baseline_inertia = sum(
        delay_bin.var(axis=0).sum() * len(delay_bin)
        for delay_bin in np.array_split(points, 5)
    )
    assert squared_distances[np.arange(len(labels)), labels].sum() <= baseline_inertia


@pytest.mark.parametrize("delays", [[5.0], [5.0] * 7, [1.0, 2.0, 30.0]])
def test_clustering_handles_few_or_identical_route_profiles(spark, delays):
    rows = [
        flight(dest=str(index), dep_delay=delay) for index, delay in enumerate(delays)
    ]
    cluster_ids = values(
        profile_clusters(flights(spark, *rows), min_flights=0), "cluster_id"
    )
    assert len(cluster_ids) == len(delays) and set(cluster_ids) <= set(range(5))
    assert len(set(cluster_ids)) >= len(set(delays))
