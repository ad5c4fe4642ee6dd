"""Tests that the data quality checks detect faults injected into an otherwise clean history."""

from datetime import date

from delaylake.plans import blended, quality
from tests.builders import flight, flights, values


def make_flights_on_day(day, count, **overrides):
    base_flight = flight(fl_date=day and date(2024, 12, day), **overrides)
    return [base_flight | {"arr_delay": float(i)} for i in range(count)]


def test_detects_missing_duplicated_and_low_or_high_volume_days(spark):
    rows = [
        row for day in range(1, 8) for row in make_flights_on_day(day, 100)
    ] + make_flights_on_day(None, 5)
    rows += (
        make_flights_on_day(8, 100)
        + make_flights_on_day(8, 101)
        + make_flights_on_day(9, 49)
        + make_flights_on_day(10, 50)
        + make_flights_on_day(11, 151)
    )
    rows += make_flights_on_day(12, 50, origin=None, dest="AAA") + make_flights_on_day(
        12, 50, dest=None
    )
    rows += [flight(fl_date=date(2025, 1, 2))]
    assert values(quality.delivery_faults(flights(spark, *rows))) == [
        ("doubled", date(2024, 12, 8), date(2024, 12, 8), 201, 100.0),
        ("high", date(2024, 12, 11), date(2024, 12, 11), 151, 100.0),
        ("low", date(2024, 12, 9), date(2024, 12, 9), 49, 100.0),
        ("missing", date(2024, 12, 13), date(2025, 1, 1), 0, None),
    ]


def test_code_variants_reports_airlines_and_airports_separately(spark):
    rows = [
        flight(),
        flight(op_unique_carrier="aaa", dest=" aAa\xa0"),
        flight(origin=None),
    ]
    assert values(quality.code_variants(flights(spark, *rows))) == [
        ("airline", "aaa", 1, "AAA", 0),
        ("airport", " aAa\xa0", 1, "AAA", 2),
    ]


def test_layer_overlap_reports_airline_missing_from_one_layer_on_shared_date(spark):
    history_df = flights(
        spark,
        *make_flights_on_day(1, 1),
        *make_flights_on_day(2, 2),
        *make_flights_on_day(3, 1),
        *make_flights_on_day(None, 1)
    )
    live_df = flights(
        spark,
        *make_flights_on_day(2, 1, op_unique_carrier=None),
        *make_flights_on_day(4, 1),
        *make_flights_on_day(None, 1)
    )
    assert values(blended.layer_overlap(live_df, history_df)) == [
        (date(2024, 12, 2), None, 0, 1, None, 1.0),
        (date(2024, 12, 2), "AA", 2, 0, 1.0, None),
    ]
