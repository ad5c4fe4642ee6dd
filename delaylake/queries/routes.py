"""Route-level queries on the history table."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import routes
from delaylake.queries.sql_parts import HAS_CODES
from delaylake.sources.extracts import read_extract


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 arrival delay per regular route."""
    return routes.arrival_percentiles(read_extract(spark, data_dir, "history_flights"))


ROUTE_DELAY_PERCENTILES_SQL = """
SELECT origin, dest, count(*) AS arrivals, quantile_cont(arr_delay, 0.5) AS p50,
    quantile_cont(arr_delay, 0.9) AS p90, quantile_cont(arr_delay, 0.99) AS p99,
    max(arr_delay) AS max_delay
FROM history_flights
WHERE isfinite(arr_delay)
GROUP BY origin, dest
HAVING count(*) > 50
"""


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's three regular routes with the highest mean departure delay."""
    return routes.worst_per_airline(read_extract(spark, data_dir, "history_flights"))


WORST_ROUTES_PER_AIRLINE_SQL = """
SELECT op_unique_carrier,
    row_number() OVER (
        PARTITION BY op_unique_carrier
        ORDER BY avg(dep_delay) DESC NULLS LAST, origin NULLS FIRST, dest NULLS FIRST
    )::INT AS place,
    origin, dest, count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay
FROM history_flights
GROUP BY op_unique_carrier, origin, dest
HAVING count(*) > 50
QUALIFY place <= 3
"""


def route_carrier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's flight share and arrival delay rank on routes with multiple airlines."""
    return routes.carrier_comparison(read_extract(spark, data_dir, "history_flights"))


ROUTE_CARRIER_COMPARISON_SQL = f"""
WITH timed AS (FROM history_flights WHERE isfinite(arr_delay) AND {HAS_CODES}),
contested AS (
    SELECT origin, dest, count(*) AS flights FROM timed
    GROUP BY origin, dest HAVING count(*) > 50 AND count(DISTINCT op_unique_carrier) > 1
)
SELECT origin, dest, op_unique_carrier, count(*) AS arrivals, 100 * count(*) / flights AS share_pct,
    avg(arr_delay) AS avg_arr_delay,
    rank() OVER (PARTITION BY origin, dest ORDER BY avg_arr_delay)::INT AS place
FROM timed JOIN contested USING (origin, dest)
GROUP BY origin, dest, op_unique_carrier, flights
"""


def chronic_route_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive months in which a regular route was late on average."""
    return routes.chronic_spells(read_extract(spark, data_dir, "history_flights"))


CHRONIC_ROUTE_SPELLS_SQL = """
WITH regular AS (SELECT origin, dest FROM history_flights GROUP BY ALL HAVING count(*) > 50),
bad AS (
    SELECT origin, dest, date_trunc('month', fl_date)::DATE AS month_start,
        count(*) AS flights, sum(dep_delay) AS total
    FROM history_flights SEMI JOIN regular USING (origin, dest)
    WHERE fl_date IS NOT NULL AND isfinite(dep_delay)
    GROUP BY ALL HAVING avg(dep_delay) >= 15
),
marked AS (
    SELECT *, lag(month_start) OVER (PARTITION BY origin, dest ORDER BY month_start)
        + INTERVAL 1 MONTH IS DISTINCT FROM month_start AS begins
    FROM bad
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY origin, dest ORDER BY month_start) AS spell
    FROM marked
)
SELECT origin, dest, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INT AS month_count, sum(flights)::BIGINT AS departures,
    sum(total) / sum(flights) AS avg_dep_delay
FROM numbered
GROUP BY origin, dest, spell
HAVING count(*) >= 3
"""


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regular routes into five clusters by delay and cancellation rate."""
    return routes.profile_clusters(read_extract(spark, data_dir, "history_flights"))
