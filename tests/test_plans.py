"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from delaylake.functions.messages import parse_flights
from delaylake.operators import lookup
from delaylake.operators.lookup import Lookup
from delaylake.queries import (
    airlines,
    airports,
    estimates,
    network,
    predictions,
    routes,
)
from delaylake.session import session_setting
from delaylake.sources.extracts import read_extract
from tests.builders import values
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_queries import QUERIES, SQL_STATEMENTS

REPORT_MODULES = {
    m.__name__ for m in (airlines, airports, estimates, network, predictions, routes)
}
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ in REPORT_MODULES
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(spark, monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []

    def write(df):
        plans.append(plan_of(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(write))
    return plans


@pytest.mark.parametrize("name", REPORTS)
def test_reports_aggregate_flights_before_any_shuffle(
    spark, odd_dir, plan_of, written_plans, name
):
    final_plan = plan_of(QUERIES[name](spark, odd_dir))
    plans = "\n".join([*written_plans, final_plan])
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plans)
    fragments_above_scans = plans.split("history_flights.parquet")[:-1]
    operators_per_scan = (
        re.findall("Aggregate|BroadcastHashJoin|Exchange", fragment)
        for fragment in fragments_above_scans
    )
    assert {operators[-1] for operators in operators_per_scan} - {
        "BroadcastHashJoin"
    } == {"Aggregate"}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(airports.airport_disruption_days(spark, odd_dir), "formatted")
    assert "ReadSchema: struct<fl_date:date,origin:string,dep_delay:double>" in plan
    assert re.search(r"PushedFilters: .*LessThan\(dep_delay,Infinity\)", plan)


@pytest.mark.parametrize("name", ["live_recent_feed", "worst_ten_routes"])
def test_top_n_queries_avoid_global_sort(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_messages_are_parsed_once_when_filtered(spark, odd_dir, plan_of):
    delayed_df = parse_flights(read_extract(spark, odd_dir, "live_messages")).filter(
        "dep_delay > 15"
    )
    assert plan_of(delayed_df).count("from_json") == 1


def test_lookup_broadcast_depends_on_in_memory_size_not_disk_size(spark, plan_of):
    def get_join_plan(text_length):
        lookup_df = spark.range(100).selectExpr(
            "id", f"repeat('x', {text_length} + int(id)) AS text"
        )
        return plan_of(spark.range(10**9).join(Lookup.store(lookup_df).for_join, "id"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(lookup.BROADCAST_BYTES // 100)


@pytest.mark.parametrize(
    ("how", "salt"), [("inner", "id"), ("left", None), ("left_anti", None)]
)
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, how, salt):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 6 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(30_000, numPartitions=64).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS found")
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "64"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = Lookup(lookup_df, lookup.BROADCAST_BYTES + 1).joined_to(
            skewed_df, ["key"], how, salt
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "name",
    [
        "airport_pagerank",
        "csv_strict_load",
        "history_correction_merge",
        "live_delay_percentile",
        "stream_knock_on_delays",
        "stream_route_alerts",
    ],
)
def test_queries_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "_SAMPLED_SHARE", 0.5)
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)
