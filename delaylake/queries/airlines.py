"""Queries that compare airlines using historical flights."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import airlines
from delaylake.queries.sql_parts import AIRLINE_METRICS, HAS_CODES
from delaylake.sources.extracts import read_extract


def airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics per airline, with the prior-month and prior-year mean delays."""
    return airlines.monthly_trend(read_extract(spark, data_dir, "history_flights"))


AIRLINE_MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start, {AIRLINE_METRICS}
    FROM history_flights WHERE fl_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, a.avg_dep_delay AS prev_month_delay, b.avg_dep_delay AS prev_year_delay
FROM months AS m
LEFT JOIN months AS a ON a.op_unique_carrier IS NOT DISTINCT FROM m.op_unique_carrier
    AND a.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months AS b ON b.op_unique_carrier IS NOT DISTINCT FROM m.op_unique_carrier
    AND b.month_start + INTERVAL 1 YEAR = m.month_start
"""


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of metrics over year, airline and origin, for drill-down analysis."""
    return airlines.subtotals(read_extract(spark, data_dir, "history_flights"))


DELAY_SUBTOTALS_SQL = f"""
SELECT grouping(fl_year) = 0 AS by_year, grouping(op_unique_carrier) = 0 AS by_carrier,
    grouping(origin) = 0 AS by_origin, fl_year, op_unique_carrier, origin, {AIRLINE_METRICS}
FROM (SELECT *, year(fl_date)::INT AS fl_year FROM history_flights)
GROUP BY CUBE (fl_year, op_unique_carrier, origin)
HAVING count(*) > 0
"""


def airline_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline and year in early, on-time, late and cancelled bands."""
    return airlines.delay_bands(read_extract(spark, data_dir, "history_flights"))


AIRLINE_DELAY_BANDS_SQL = """
SELECT op_unique_carrier, year(fl_date)::INT AS fl_year,
    count(*) FILTER (NOT flew) AS cancelled_flights,
    count(*) FILTER (flew AND delay IS NULL) AS unknown_flights,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay >= 0 AND delay < 15) AS on_time,
    count(*) FILTER (delay >= 15 AND delay < 60) AS late_15,
    count(*) FILTER (delay >= 60 AND delay < 180) AS late_60,
    count(*) FILTER (delay >= 180) AS late_180,
    100 * avg((delay < 15)::INT) AS on_time_pct
FROM (
    SELECT *, cancelled IS DISTINCT FROM 1 AS flew,
        CASE WHEN flew AND isfinite(dep_delay) THEN dep_delay END AS delay
    FROM history_flights
)
GROUP BY ALL
"""


def seasonal_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's delay and cancellation metrics by month and day of week."""
    return airlines.seasonal_profile(read_extract(spark, data_dir, "history_flights"))


SEASONAL_DELAY_PROFILE_SQL = f"""
SELECT op_unique_carrier, month(fl_date)::INT AS month_of_year, isodow(fl_date)::INT AS day_of_week,
    {AIRLINE_METRICS}, any_value(own_mean) AS carrier_avg_delay
FROM (
    SELECT *, avg(dep_delay) OVER (PARTITION BY op_unique_carrier) AS own_mean
    FROM history_flights WHERE fl_date IS NOT NULL
)
GROUP BY ALL
"""


def airline_route_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's mean delay with its competitors' for the same routes and months."""
    return airlines.route_adjusted_delay(
        read_extract(spark, data_dir, "history_flights")
    )


AIRLINE_ROUTE_ADJUSTED_DELAY_SQL = f"""
SELECT op_unique_carrier, count(*) AS compared_flights, avg(dep_delay) AS own_avg_delay,
    avg(benchmark) AS rival_avg_delay
FROM (
    SELECT *, avg(dep_delay) OVER (
        PARTITION BY origin, dest, date_trunc('month', fl_date) ORDER BY op_unique_carrier
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS benchmark
    FROM history_flights
    WHERE isfinite(dep_delay) AND fl_date IS NOT NULL AND {HAS_CODES}
)
WHERE benchmark IS NOT NULL
GROUP BY op_unique_carrier
"""


def airline_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much delay each airline recovers between a late departure and arrival."""
    return airlines.delay_recovery(read_extract(spark, data_dir, "history_flights"))


AIRLINE_DELAY_RECOVERY_SQL = """
SELECT op_unique_carrier, count(*) AS late_departures,
    count(*) FILTER (arr_delay < 15) AS recovered_flights,
    avg(dep_delay - arr_delay) AS avg_minutes_recovered,
    CASE WHEN count(DISTINCT dep_delay) > 1 THEN regr_slope(arr_delay, dep_delay) END AS slope
FROM history_flights
WHERE isfinite(dep_delay) AND isfinite(arr_delay) AND dep_delay >= 15
GROUP BY op_unique_carrier
"""


def route_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes that each airline opened, retained and closed year over year."""
    return airlines.network_changes(read_extract(spark, data_dir, "history_flights"))


ROUTE_NETWORK_CHANGES_SQL = f"""
WITH served AS (
    SELECT DISTINCT op_unique_carrier, origin, dest, year(fl_date)::INT AS fl_year
    FROM history_flights WHERE fl_date IS NOT NULL AND {HAS_CODES}
)
SELECT op_unique_carrier, fl_year,
    count(*) FILTER (earlier.origin IS NULL) AS opened_routes,
    count(*) FILTER (earlier.origin = served.origin) AS kept_routes,
    count(*) FILTER (served.origin IS NULL) AS closed_routes
FROM served
FULL JOIN (SELECT * REPLACE (fl_year + 1 AS fl_year) FROM served) AS earlier
    USING (op_unique_carrier, origin, dest, fl_year)
WHERE fl_year > (SELECT min(fl_year) FROM served) AND fl_year <= (SELECT max(fl_year) FROM served)
GROUP BY ALL
"""
