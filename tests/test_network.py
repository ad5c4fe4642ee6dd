"""Tests comparing graph jobs with pure Python references on sample data and edge-case graphs."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from delaylake.errors import ConvergenceError
from delaylake.operators import lookup
from delaylake.operators.communities import find_communities
from delaylake.operators.components import connected_components
from delaylake.operators.paths import shortest_path_lengths
from delaylake.plans import network
from delaylake.session import session_setting
from delaylake.sources.extracts import read_extract
from tests.builders import flight, flights, make_df, values


def route(origin, dest, num_flights=51, **overrides):
    return [flight(origin=origin, dest=dest, **overrides)] * num_flights


@pytest.fixture(scope="module", params=["sample", "odd", "chain"])
def history(request, spark, medium_dir, odd_dir):
    """Flights as a DataFrame and a list. "chain" is a long, sorted path with zero-cost cycles."""
    if request.param == "chain":
        stops = [f"S{i:02}" for i in range(24)]
        rows = [leg for a, b in pairwise(stops) for leg in route(a, b, arr_delay=-3.0)]
        rows += route("S05", "S01", arr_delay=0.0) + route("S00", "S09", arr_delay=0.5)
        rows += route("S00", None, 500) + route("S03", "S03") + route("isle", "Isle")
        df = flights(spark, *rows)
    else:
        data_dir = medium_dir if request.param == "sample" else odd_dir
        df = read_extract(spark, data_dir, "history_flights")
    return df, df.toArrow().to_pylist()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large graph by disabling broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


def filter_valid_routes(rows):
    keyed_rows = (((row["origin"], row["dest"]), row) for row in rows)
    return [
        (edge, row)
        for edge, row in keyed_rows
        if None not in edge and edge[0] != edge[1]
    ]


def compute_shortest_path_costs(costs, source):
    adjacency = defaultdict(list)
    for (origin, dest), cost in costs.items():
        adjacency[origin].append((dest, cost))
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for dest, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, dest))
    del distances[source]
    return distances


def modularity(weights, regions):
    total_weight, volumes = weights.total(), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[regions[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if regions[a] == regions[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_fewest_legs(history):
    df, rows = history
    counts = Counter(edge for edge, _ in filter_valid_routes(rows))
    regular_routes = {edge: 1 for edge, count in counts.items() if count > 50}
    origins = {origin for origin, _ in regular_routes}
    expected = [
        (src, *dest_legs)
        for src in origins
        for dest_legs in compute_shortest_path_costs(regular_routes, src).items()
    ]
    assert values(network.fewest_legs(df)) == sorted(expected)


def test_least_delayed_paths_match_dijkstra(history):
    df, rows = history
    delays = defaultdict(list)
    for edge, row in filter_valid_routes(rows):
        if row["arr_delay"] is not None and math.isfinite(row["arr_delay"]):
            delays[edge].append(max(row["arr_delay"], 0))
    costs = {
        edge: fmean(minutes) for edge, minutes in delays.items() if len(minutes) > 50
    }
    origin_counts = Counter(row["origin"] for row in rows if row["origin"] is not None)
    hub = min(origin_counts, key=lambda origin: (-origin_counts[origin], origin))

    paths = network.least_delayed_ways(df).collect()
    assert {path.dest: path.expected_delay for path in paths} == pytest.approx(
        compute_shortest_path_costs(costs, hub)
    )
    for path in paths:
        stops = path.itinerary
        assert (path.hub, stops[0], stops[-1], len(set(stops))) == (
            hub,
            hub,
            path.dest,
            len(stops),
        )
        assert sum(costs[leg] for leg in pairwise(stops)) == pytest.approx(
            path.expected_delay
        )


def test_airline_components(history):
    df, rows = history
    networks = defaultdict(dict)
    for edge, row in filter_valid_routes(rows):
        if row["fl_date"] and row["op_unique_carrier"] is not None:
            networks[row["op_unique_carrier"], row["fl_date"].year] |= {
                edge: 1,
                edge[::-1]: 1,
            }
    expected = []
    for key, edges in networks.items():
        unvisited = {origin for origin, _ in edges}
        while unvisited:
            root = min(unvisited)
            component = {root, *compute_shortest_path_costs(edges, root)}
            expected += [(*key, airport, root, len(component)) for airport in component]
            unvisited -= component
    assert values(network.airline_components(df)) == sorted(expected)


def test_giant_component_does_not_skew_partitions(spark, as_if_large):
    star_df = spark.range(1, 20_000).selectExpr("id AS src", "0L AS dst")
    chain_df = spark.range(30_000, 30_040).selectExpr("id AS src", "id + 1 AS dst")
    components_df = connected_components(star_df.union(chain_df), []).withColumn(
        "task", F.spark_partition_id()
    )
    rows = values(components_df, "component", "component_size", "task")
    assert Counter(row[:2] for row in rows) == {(0, 20_000): 20_000, (30_000, 41): 41}
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 4
    )


def test_finds_all_shortest_paths_through_skewed_hub(spark, as_if_large):
    sources = range(1, 1000)
    destinations = range(1000, 1005)
    edges = [(src, 0) for src in sources] + [(0, dst) for dst in destinations]
    two_hop_paths = [(src, dst, 2) for src in sources for dst in destinations]
    paths_df = shortest_path_lengths(make_df(spark, edges, "src long, dst long"))
    assert values(paths_df) == sorted([(*edge, 1) for edge in edges] + two_hop_paths)


def test_regions_group_densely_connected_airports(spark):
    groups = [[f"{letter}{number}" for number in range(5)] for letter in "ABC"] + [
        ["x", "X"]
    ]
    rows = [
        leg
        for group in groups
        for edge in combinations(group, 2)
        for leg in route(*edge, 9)
    ]
    rows += (
        route("A1", "B1", 2)
        + route("B2", "C2", 1)
        + route("A0", None)
        + route("Z", "Z")
    )
    actual = network.airport_regions(flights(spark, *rows)).collect()

    members = defaultdict(set)
    for row in actual:
        members[row.community].add(row.airport)
    assert members == dict(zip(["A1", "B1", "C2", "X"], map(set, groups)))
    assert ("A1", "A1", 5, 38, 36 / 38) in actual


def test_region_modularity_is_comparable_to_grouping_by_state(spark, medium_dir):
    df = read_extract(spark, medium_dir, "history_flights")
    weights = Counter(edge for edge, _ in filter_valid_routes(df.toArrow().to_pylist()))
    cities_df = read_extract(spark, medium_dir, "flight_export").select(
        "origin", "origin_city_name"
    )
    airport_cities = values(cities_df.dropna().distinct())
    state_by_airport = defaultdict(
        str, {code: city[-2:] for code, city in airport_cities}
    )

    regions = dict(values(network.airport_regions(df), "airport", "community"))
    assert regions.keys() == {node for edge in weights for node in edge}
    assert modularity(weights, regions) >= 0.98 * modularity(weights, state_by_airport)


def assert_modularity_locally_optimal(weights, regions):
    total_degree = 2 * sum(weights.values())
    degrees = Counter()
    volumes = Counter()
    weight_to_region = defaultdict(Counter)
    region_pair_weights = Counter()
    for edge, weight in weights.items():
        for src, dst in (edge, edge[::-1]):
            degrees[src] += weight
            volumes[regions[src]] += weight
            weight_to_region[src][regions[dst]] += weight
            region_pair_weights[regions[src], regions[dst]] += weight
    for airport, region in regions.items():
        current_gain = total_degree * weight_to_region[airport][region] - degrees[
            airport
        ] * (volumes[region] - degrees[airport])
        for candidate in weight_to_region[airport].keys() - {region}:
            assert (
                total_degree * weight_to_region[airport][candidate]
                - degrees[airport] * volumes[candidate]
                <= current_gain
            )
    for (region_a, region_b), weight in region_pair_weights.items():
        assert (
            region_a == region_b
            or total_degree * weight <= volumes[region_a] * volumes[region_b]
        )


def test_no_single_move_or_merge_improves_region_modularity(history):
    df, rows = history
    regions = dict(values(network.airport_regions(df), "airport", "community"))
    assert_modularity_locally_optimal(
        Counter(edge for edge, _ in filter_valid_routes(rows)), regions
    )


def test_find_communities_merges_ring_of_triangles_at_second_level(spark):
    weights = Counter(
        edge for n in range(30) for edge in combinations(range(3 * n, 3 * n + 3), 2)
    )
    weights += Counter((3 * n, (3 * n + 4) % 90) for n in range(30))
    edges_df = make_df(
        spark, [(*edge, 1) for edge in weights], "src int, dst int, weight int"
    )
    regions = dict(values(find_communities(edges_df), "node", "community"))
    assert len(set(regions.values())) <= 15
    assert_modularity_locally_optimal(weights, regions)
    with pytest.raises(ConvergenceError):
        find_communities(edges_df, max_sweeps=1)
