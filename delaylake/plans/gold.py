"""Gold tables: small aggregates of the full history that a dashboard can read quickly.

Tables are unordered, so nothing is sorted here; ``plans.serving`` sorts on read.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from delaylake.functions.measures import (
    REGULAR_ROUTE_FLIGHTS,
    metrics_from_totals,
    totals,
)
from delaylake.operators.frames import cached
from delaylake.plans import airlines, airports, routes, serving
from delaylake.schema import (
    CARRIER,
    CODE_COLUMNS,
    FLIGHT_COLUMNS,
    MEASURE_COLUMNS,
    require_columns,
)
from delaylake.tables import catalog, history

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


def build_gold_tables(
    spark: SparkSession,
    history_table: str,
    airline_table: str,
    route_table: str,
    min_flights: int = REGULAR_ROUTE_FLIGHTS,
) -> None:
    """Rebuild the airline and route tables from a single scan of history.

    Only routes with more than min_flights flights are kept. Logs the five most delayed airlines
    and routes.
    """
    flights = history.read(spark, history_table)
    require_columns(flights, FLIGHT_COLUMNS)
    with cached(
        flights.groupBy(*CODE_COLUMNS).agg(*totals(*MEASURE_COLUMNS))
    ) as aggregates:
        by_airline = aggregates.groupBy(CARRIER).agg(
            *metrics_from_totals("dep_delay", "cancelled")
        )
        catalog.replace_table(by_airline, airline_table)
        catalog.replace_table(
            routes.quality_from_aggregates(aggregates, min_flights), route_table
        )
    _log_most_delayed(
        "airline", serving.airlines_by_delay(spark, airline_table, _PREVIEW_ROWS)
    )
    _log_most_delayed("route", serving.worst_routes(spark, route_table, _PREVIEW_ROWS))


def build_airlines(spark: SparkSession, history_table: str, airline_table: str) -> None:
    """Rebuild only the airline table."""
    catalog.replace_table(
        airlines.performance(history.read(spark, history_table)), airline_table
    )


def build_routes(spark: SparkSession, history_table: str, route_table: str) -> None:
    """Rebuild only the route table."""
    catalog.replace_table(
        routes.quality(history.read(spark, history_table)), route_table
    )


def build_airports(spark: SparkSession, history_table: str, airport_table: str) -> None:
    """Rebuild the airport table."""
    catalog.replace_table(
        airports.traffic_stats(history.read(spark, history_table)), airport_table
    )


def _log_most_delayed(entity_type: str, most_delayed: DataFrame) -> None:
    for row in most_delayed.collect():
        log.info("most delayed %s: %s", entity_type, row.asDict())
