"""Airport queries over historical flights."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import airports, gold
from delaylake.queries.workspace import Workspace
from delaylake.sources.extracts import read_extract

_DAILY_DELAY = """
SELECT origin, fl_date, count(*) AS departures, avg(dep_delay) AS avg_dep_delay
FROM history_flights
WHERE isfinite(dep_delay) AND origin IS NOT NULL AND fl_date IS NOT NULL
GROUP BY origin, fl_date
"""


def airport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the airport gold table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("airport_stats")
    gold.build_airports(spark, workspace.extract_as_table("history_flights"), table)
    return spark.table(table)


AIRPORT_STATS_SQL = """
SELECT airport, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    avg(dep_delay) FILTER (departs) AS avg_dep_delay,
    avg(arr_delay) FILTER (NOT departs) AS avg_arr_delay,
    avg(cancelled) FILTER (departs) * 100 AS cancel_pct,
    count(DISTINCT op_unique_carrier) AS carriers
FROM (
    SELECT *, origin AS airport, true AS departs FROM history_flights
    UNION ALL
    SELECT *, dest, false FROM history_flights
)
WHERE airport IS NOT NULL
GROUP BY airport
"""


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's daily departure count and trailing 28-day mean delay."""
    return airports.rolling_delay(read_extract(spark, data_dir, "history_flights"))


AIRPORT_ROLLING_DELAY_SQL = """
SELECT origin, fl_date, count(*) AS day_flights, any_value(flights) AS flights_28d,
    any_value(delay) AS avg_delay_28d
FROM (
    SELECT origin, fl_date, count(*) OVER period AS flights,
        avg(dep_delay) FILTER (isfinite(dep_delay)) OVER period AS delay
    FROM history_flights
    WHERE origin IS NOT NULL AND fl_date IS NOT NULL
    WINDOW period AS (PARTITION BY origin ORDER BY fl_date RANGE INTERVAL 27 DAYS PRECEDING)
)
GROUP BY origin, fl_date
"""


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when an airport's mean delay was a high outlier against its own baseline."""
    return airports.disruption_days(read_extract(spark, data_dir, "history_flights"))


AIRPORT_DISRUPTION_DAYS_SQL = f"""
WITH daily AS ({_DAILY_DELAY}),
normal AS (
    SELECT origin, avg(avg_dep_delay) AS mean, stddev_samp(avg_dep_delay) AS spread
    FROM daily GROUP BY origin HAVING count(*) >= 30 AND count(DISTINCT avg_dep_delay) > 1
)
SELECT daily.*, (avg_dep_delay - mean) / spread AS z_score
FROM daily JOIN normal USING (origin)
WHERE z_score > 3
"""


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily delay correlation for airport pairs with at least 30 days in common."""
    return airports.delay_correlation(read_extract(spark, data_dir, "history_flights"))


AIRPORT_DELAY_CORRELATION_SQL = f"""
WITH daily AS ({_DAILY_DELAY})
SELECT a.origin AS airport_a, b.origin AS airport_b, count(*) AS shared_days,
    CASE WHEN min(a.avg_dep_delay) < max(a.avg_dep_delay)
        AND min(b.avg_dep_delay) < max(b.avg_dep_delay)
        THEN corr(a.avg_dep_delay, b.avg_dep_delay) END AS correlation
FROM daily AS a JOIN daily AS b ON a.fl_date = b.fl_date AND a.origin < b.origin
GROUP BY a.origin, b.origin
HAVING count(*) >= 30
"""
