"""Incremental updates of the gold route table, without rescanning history.

Averages cannot be updated incrementally, and the route table excludes low-volume routes. A separate
totals table therefore stores sums and counts for all routes, one segment per increment, and the
route table is derived from it. A route appears once its cumulative count exceeds min_flights.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from delaylake.errors import DelayLakeError
from delaylake.functions.measures import REGULAR_ROUTE_FLIGHTS, merge_totals, totals
from delaylake.plans.routes import quality_from_aggregates
from delaylake.schema import MEASURE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables import catalog, segments

log = logging.getLogger(__name__)

INCREMENTS_BEFORE_FOLDING = 32

_FROM_TOTALS = "derived-from-totals"


def start(
    history: DataFrame,
    totals_table: str,
    route_table: str,
    min_flights: int = REGULAR_ROUTE_FLIGHTS,
) -> None:
    """Rebuild the totals and route tables from history, discarding earlier increments."""
    segments.replace_all(_route_totals(history), totals_table, "history")
    _publish_route_table(history.sparkSession, totals_table, route_table, min_flights)
    log.info("%s starts again from history, without any increment", route_table)


def is_incremental_initialized(spark: SparkSession, route_table: str) -> bool:
    """Return whether the route table was last built from the totals, not by a full gold build."""
    return catalog.exists(spark, route_table) and catalog.is_done(
        spark, route_table, _FROM_TOTALS
    )


def add(
    flights: DataFrame,
    increment: str,
    totals_table: str,
    route_table: str,
    min_flights: int = REGULAR_ROUTE_FLIGHTS,
) -> bool:
    """Apply new flights to the route table, unless an increment of that name was already applied.

    Returns True if the increment was new. If a run is interrupted, retry with the same increment.
    """
    spark = flights.sparkSession
    segment = f"increment-{increment}"
    if not is_incremental_initialized(spark, route_table):
        raise DelayLakeError(
            f"{route_table} does not follow {totals_table}; start from history"
        )
    if catalog.is_done(spark, totals_table, segment):
        return False
    segments.write(_route_totals(flights), totals_table, segment)
    _compact_totals(spark, totals_table)
    _publish_route_table(spark, totals_table, route_table, min_flights)
    catalog.mark_done(spark, totals_table, segment)
    return True


def _route_totals(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*ROUTE_COLUMNS).agg(*totals(*MEASURE_COLUMNS))


def _publish_route_table(
    spark: SparkSession, totals_table: str, route_table: str, min_flights: int
) -> None:
    routes = quality_from_aggregates(segments.read(spark, totals_table), min_flights)
    catalog.replace_table(
        routes, route_table, finish=partial(catalog.mark_done, step=_FROM_TOTALS)
    )


def _compact_totals(spark: SparkSession, totals_table: str) -> None:
    """Compact the segments once their count exceeds the threshold, to keep refreshes fast."""
    if len(segments.list_active(spark, totals_table)) > INCREMENTS_BEFORE_FOLDING:
        with segments.rewriting(spark, totals_table) as segment_names:
            by_route = segments.read(spark, totals_table, segment_names).groupBy(
                *ROUTE_COLUMNS
            )
            compacted = by_route.agg(*merge_totals(*MEASURE_COLUMNS))
            segments.rewrite(
                compacted, totals_table, segment_names, compacted.count(), "folding"
            )
