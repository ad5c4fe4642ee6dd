"""Queries over the stored live table, on its own and combined with history."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import blended
from delaylake.plans.serving import LivePanel
from delaylake.queries.sql_parts import FLIGHT_SELECT_LIST, to_utc
from delaylake.queries.workspace import Workspace


def live_total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live panel's count of flights processed so far."""
    return _build_live_panel(spark, data_dir).total_flights()


LIVE_TOTAL_FLIGHTS_SQL = "SELECT count(*) AS total_flights FROM realtime_flights"


def live_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean departure delay for the live panel's chart."""
    return _build_live_panel(spark, data_dir).airline_delays().drop("total_processed")


LIVE_AVG_DELAY_SQL = """
SELECT op_unique_carrier, avg(dep_delay) AS avg_delay,
    row_number() OVER (
        ORDER BY avg_delay DESC NULLS LAST, op_unique_carrier NULLS FIRST
    )::INT AS place
FROM realtime_flights
GROUP BY op_unique_carrier
"""


def live_recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent flights for the live panel's feed."""
    return _build_live_panel(spark, data_dir).recent_flights()


LIVE_RECENT_FEED_SQL = """
SELECT row_number() OVER (
        ORDER BY fl_date DESC NULLS LAST, ingest_ts DESC, op_unique_carrier NULLS FIRST,
            origin NULLS FIRST, dest NULLS FIRST, dep_delay NULLS FIRST, cancelled NULLS FIRST
    )::INT AS place,
    fl_date, op_unique_carrier, origin, dest, dep_delay, cancelled
FROM realtime_flights
QUALIFY place <= 10
"""


def unified_airline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline metrics across historical and live flights, counting overlapping days once."""
    return blended.unified_airlines(*_read_live_and_history(spark, data_dir))


UNIFIED_AIRLINE_STATS_SQL = f"""
SELECT op_unique_carrier, count(*) FILTER (NOT is_live) AS history_rows,
    count(*) FILTER (is_live) AS live_rows,
    avg(dep_delay) AS avg_dep_delay, avg(cancelled) * 100 AS cancel_pct
FROM (
    SELECT {FLIGHT_SELECT_LIST}, false AS is_live FROM history_flights
    UNION ALL
    SELECT {FLIGHT_SELECT_LIST}, true FROM realtime_flights
    WHERE fl_date > (SELECT coalesce(max(fl_date), DATE '-infinity') FROM history_flights)
)
GROUP BY op_unique_carrier
"""


def layer_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the history and live tables on their overlapping days."""
    return blended.layer_overlap(*_read_live_and_history(spark, data_dir))


LAYER_OVERLAP_CHECK_SQL = f"""
SELECT fl_date, op_unique_carrier,
    count(*) FILTER (NOT is_live) AS history_rows, count(*) FILTER (is_live) AS live_rows,
    avg(dep_delay) FILTER (NOT is_live) AS history_delay,
    avg(dep_delay) FILTER (is_live) AS live_delay
FROM (
    SELECT {FLIGHT_SELECT_LIST}, false AS is_live FROM history_flights
    UNION ALL
    SELECT {FLIGHT_SELECT_LIST}, true FROM realtime_flights
)
WHERE fl_date IN (SELECT fl_date FROM history_flights)
    AND fl_date IN (SELECT fl_date FROM realtime_flights)
GROUP BY fl_date, op_unique_carrier
"""


def live_vs_history_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's live mean departure delay with its historical mean."""
    return blended.routes_against_history(*_read_live_and_history(spark, data_dir))


LIVE_VS_HISTORY_ROUTES_SQL = """
SELECT *, live_avg_delay - history_avg_delay AS excess_delay
FROM (
    SELECT origin, dest, count(*) AS live_flights, avg(dep_delay) AS live_avg_delay
    FROM realtime_flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
)
LEFT JOIN (
    SELECT origin, dest, avg(dep_delay) AS history_avg_delay
    FROM history_flights GROUP BY origin, dest HAVING count(*) > 50
) USING (origin, dest)
"""


def live_delay_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentile rank of each live flight's departure delay in its route's history."""
    return blended.delay_percentiles(*_read_live_and_history(spark, data_dir))


LIVE_DELAY_PERCENTILE_SQL = f"""
WITH past AS (
    SELECT origin, dest, dep_delay, count(*) AS flights
    FROM history_flights WHERE isfinite(dep_delay) GROUP BY ALL
),
live AS (SELECT *, row_number() OVER () AS id FROM realtime_flights WHERE isfinite(dep_delay))
SELECT {to_utc("ingest_ts")} AS ingest_ts, op_unique_carrier, origin, dest, live.dep_delay,
    coalesce(sum(flights), 0)::BIGINT AS history_rows,
    sum(if(past.dep_delay <= live.dep_delay, flights, 0)) / sum(flights) AS share_not_above
FROM live LEFT JOIN past USING (origin, dest)
GROUP BY id, ingest_ts, op_unique_carrier, origin, dest, live.dep_delay
"""


def _read_live_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.extract("realtime_flights"), workspace.extract("history_flights")


def _build_live_panel(spark: SparkSession, data_dir: str) -> LivePanel:
    return LivePanel.refresh(
        spark, Workspace(spark, data_dir).extract_as_table("realtime_flights")
    )
