"""Tests for building, refreshing and serving the gold tables."""

import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylake.errors import DelayLakeError, MissingTableError
from delaylake.plans import airlines, gold, increments, routes, serving
from delaylake.tables import catalog, history
from tests.builders import Stop, flight, flights, simulate_crash_at, values

FLIGHTS = st.builds(
    flight,
    op_unique_carrier=st.sampled_from(["AA", "aa", None]),
    dest=st.sampled_from(["BBB", None]),
    cancelled=st.sampled_from([0.0, 1.0, None]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(FLIGHTS, max_size=30))
def test_every_flight_is_counted_once_and_rates_are_percentages(spark, rows):
    for report in (airlines.performance, lambda df: routes.quality(df, min_flights=0)):
        groups = report(flights(spark, *rows)).collect()
        assert sum(group.total_flights for group in groups) == len(rows)
        assert all(0 <= (group.cancel_pct or 0) <= 100 for group in groups)


def test_gold_build_requires_over_50_flights_per_route_and_logs_worst_performers(
    spark, db, caplog
):
    rows = [flight(dest="FIFTY")] * 50 + [flight(dest="MORE")] * 51
    history.replace_all(flights(spark, *rows), f"{db}.history")
    with caplog.at_level(logging.INFO, "delaylake"):
        gold.build_gold_tables(spark, f"{db}.history", f"{db}.airlines", f"{db}.routes")
    assert values(spark.table(f"{db}.airlines")) == [("AA", 101, 1.0, 0.0)]
    assert values(spark.table(f"{db}.routes")) == [("AAA", "MORE", 51, 1.0, 2.0, 0.0)]
    assert "'AA'" in caplog.text and "'MORE'" in caplog.text


@pytest.mark.parametrize(
    "serve",
    [
        serving.airlines_by_delay,
        serving.airlines_by_cancellations,
        serving.worst_routes,
    ],
)
def test_serving_raises_if_gold_table_is_missing(spark, db, serve):
    with pytest.raises(MissingTableError, match="run the gold build first"):
        serve(spark, f"{db}.absent")


def test_increment_is_idempotent_after_crash_or_compaction(spark, db, monkeypatch):
    monkeypatch.setattr(increments, "INCREMENTS_BEFORE_FOLDING", 1)
    tables = f"{db}.totals", f"{db}.routes"

    def add_increment(name, *rows):
        return increments.add(flights(spark, *rows), name, *tables)

    for _ in range(2):
        increments.start(flights(spark, *[flight()] * 50), *tables)
        assert values(spark.table(f"{db}.routes")) == []
        delayed_flight = flight(dep_delay=52.0, arr_delay=None)
        with simulate_crash_at(catalog, "replace_table"), pytest.raises(Stop):
            add_increment("mon 06:00", delayed_flight)
        assert [
            add_increment("mon 06:00", delayed_flight),
            add_increment("mon 06:00", delayed_flight),
        ] == [True, False]
        assert values(spark.table(f"{db}.routes")) == [
            ("AAA", "BBB", 51, 2.0, 2.0, 0.0)
        ]


def test_rejects_increment_when_totals_predate_gold_build(spark, db):
    history.replace_all(flights(spark, flight()), f"{db}.history")
    increments.start(flights(spark, flight()), f"{db}.totals", f"{db}.routes")
    gold.build_routes(spark, f"{db}.history", f"{db}.routes")
    with pytest.raises(DelayLakeError, match="start from history"):
        increments.add(
            flights(spark, flight()), "monday", f"{db}.totals", f"{db}.routes"
        )
