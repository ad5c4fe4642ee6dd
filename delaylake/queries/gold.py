"""Queries that build the gold tables and serve rankings from them."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.plans import airlines, gold, increments, routes, serving
from delaylake.queries.sql_parts import (
    AIRLINE_METRICS,
    FLIGHT_SELECT_LIST,
    ROUTE_METRICS,
)
from delaylake.queries.workspace import Workspace
from delaylake.schema import CODE_COLUMNS
from delaylake.sources.extracts import read_extract


def airline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, mean departure delay and cancellation rate per airline from history."""
    return airlines.performance(read_extract(spark, data_dir, "history_flights"))


AIRLINE_STATS_SQL = f"""
SELECT op_unique_carrier, {AIRLINE_METRICS} FROM history_flights GROUP BY op_unique_carrier
"""


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, mean delays and cancellation rate per regular route from history."""
    return routes.quality(read_extract(spark, data_dir, "history_flights"))


ROUTE_STATS_SQL = f"""
SELECT origin, dest, {ROUTE_METRICS} FROM history_flights GROUP BY origin, dest HAVING count(*) > 50
"""


def gold_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables and return their union, with ``gold_table`` naming the source."""
    workspace = Workspace(spark, data_dir)
    history_table = workspace.extract_as_table("history_flights")
    gold.build_gold_tables(
        spark,
        history_table,
        workspace.table("airline_stats"),
        workspace.table("route_stats"),
    )
    airline_rows, route_rows = (
        spark.table(workspace.table(name)).withColumn("gold_table", F.lit(name))
        for name in ("airline_stats", "route_stats")
    )
    return airline_rows.unionByName(route_rows, allowMissingColumns=True).select(
        "gold_table",
        *CODE_COLUMNS,
        "total_flights",
        "avg_dep_delay",
        "avg_arr_delay",
        "cancel_pct",
    )


GOLD_TABLES_BUILD_SQL = f"""
SELECT gold_table, op_unique_carrier, origin, dest,
    total_flights, avg_dep_delay, avg_arr_delay, cancel_pct
FROM (
    SELECT *, 'airline_stats' AS gold_table FROM ({AIRLINE_STATS_SQL})
    UNION ALL BY NAME
    SELECT *, 'route_stats' AS gold_table FROM ({ROUTE_STATS_SQL})
)
"""


def airline_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines in the gold table by mean departure delay."""
    return serving.airlines_by_delay(spark, _build_airline_table(spark, data_dir))


AIRLINE_DELAY_RANKING_SQL = f"""
SELECT op_unique_carrier, total_flights, avg_dep_delay,
    row_number() OVER (
        ORDER BY avg_dep_delay DESC NULLS LAST, op_unique_carrier NULLS FIRST
    )::INT AS place
FROM ({AIRLINE_STATS_SQL})
"""


def worst_five_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airlines in the gold table with the highest mean departure delay."""
    return serving.airlines_by_delay(
        spark, _build_airline_table(spark, data_dir), top=5
    )


WORST_FIVE_AIRLINES_SQL = (
    f"SELECT * FROM ({AIRLINE_DELAY_RANKING_SQL}) WHERE place <= 5"
)


def most_cancelled_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines in the gold table by cancellation rate."""
    return serving.airlines_by_cancellations(
        spark, _build_airline_table(spark, data_dir)
    )


MOST_CANCELLED_AIRLINES_SQL = f"""
SELECT op_unique_carrier, cancel_pct,
    row_number() OVER (
        ORDER BY cancel_pct DESC NULLS LAST, op_unique_carrier NULLS FIRST
    )::INT AS place
FROM ({AIRLINE_STATS_SQL})
"""


def worst_ten_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes in the gold table with the highest mean departure delay."""
    return serving.worst_routes(spark, _build_route_table(spark, data_dir))


WORST_TEN_ROUTES_SQL = f"""
SELECT row_number() OVER (
        ORDER BY avg_dep_delay DESC NULLS LAST, origin NULLS FIRST, dest NULLS FIRST
    )::INT AS place, *
FROM ({ROUTE_STATS_SQL})
QUALIFY place <= 10
"""


def worst_five_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five routes with the highest mean departure delay, as shown by the gold build."""
    return serving.worst_routes(spark, _build_route_table(spark, data_dir), top=5)


WORST_FIVE_ROUTES_SQL = f"SELECT * FROM ({WORST_TEN_ROUTES_SQL}) WHERE place <= 5"


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    complete_through: date = date(2025, 12, 21),
    refreshed_at: datetime = datetime(2025, 12, 25, tzinfo=UTC),
) -> DataFrame:
    """Build the route table from history, then add the newer live flights in two increments.

    The first increment is replayed at the end to simulate a scheduler retry, which is a no-op.
    """
    workspace = Workspace(spark, data_dir)
    new_flights = workspace.extract("realtime_flights").filter(
        F.col("fl_date") > complete_through
    )
    batches = {
        "first": new_flights.filter(F.col("ingest_ts") < refreshed_at),
        "second": new_flights.filter(F.col("ingest_ts") >= refreshed_at),
    }
    tables = workspace.table("route_totals"), workspace.table("route_stats")
    increments.start(workspace.extract("history_flights"), *tables)
    for batch_name in ("first", "second", "first"):
        increments.add(batches[batch_name], batch_name, *tables)
    return spark.table(workspace.table("route_stats"))


GOLD_INCREMENTAL_REFRESH_SQL = f"""
SELECT origin, dest, {ROUTE_METRICS}
FROM (
    SELECT {FLIGHT_SELECT_LIST} FROM history_flights
    UNION ALL
    SELECT {FLIGHT_SELECT_LIST} FROM realtime_flights WHERE fl_date > DATE '2025-12-21'
)
GROUP BY origin, dest
HAVING count(*) > 50
"""


def _build_airline_table(spark: SparkSession, data_dir: str) -> str:
    workspace = Workspace(spark, data_dir)
    table = workspace.table("airline_stats")
    gold.build_airlines(spark, workspace.extract_as_table("history_flights"), table)
    return table


def _build_route_table(spark: SparkSession, data_dir: str) -> str:
    workspace = Workspace(spark, data_dir)
    table = workspace.table("route_stats")
    gold.build_routes(spark, workspace.extract_as_table("history_flights"), table)
    return table
