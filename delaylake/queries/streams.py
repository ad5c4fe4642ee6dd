"""Queries that run a streaming job over all messages and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylake.plans import predictions
from delaylake.queries.sql_parts import AIRLINE_METRICS, HAS_CODES, PARSED_MESSAGES
from delaylake.queries.workspace import Workspace
from delaylake.streaming import boards, enrich, episodes, knock_on
from delaylake.streaming.batches import StreamConfig, await_termination
from delaylake.tables import keyed, segments


def stream_airline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running flight metrics per airline."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_airline_totals)
    )


STREAM_AIRLINE_STATS_SQL = f"""
SELECT op_unique_carrier, {AIRLINE_METRICS}, max(msg_ts) AS last_ts
FROM {PARSED_MESSAGES}
GROUP BY op_unique_carrier
"""


def stream_approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of live delays per airline."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_airline_quantiles)
    )


def stream_current_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's mean departure delay, weighted by exponential time decay."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_current_delay)
    )


STREAM_CURRENT_AIRLINE_DELAY_SQL = f"""
SELECT op_unique_carrier, count(*) AS departures, max(msg_ts) AS last_ts,
    sum(weight * dep_delay) / sum(weight) AS current_delay
FROM (
    SELECT *, max(msg_ts) OVER (PARTITION BY op_unique_carrier) AS newest,
        pow(0.5, (epoch_us(newest) - epoch_us(msg_ts)) / 3600e6) AS weight
    FROM {PARSED_MESSAGES}
    WHERE op_unique_carrier IS NOT NULL AND isfinite(dep_delay)
)
GROUP BY op_unique_carrier
"""


def stream_airline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's flight count, mean delay and cancellations per hour of message time."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_airline_hours)
    )


STREAM_AIRLINE_HOURLY_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS hour_start, op_unique_carrier, count(*) AS total_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights, avg(dep_delay) AS avg_dep_delay
FROM {PARSED_MESSAGES}
GROUP BY ALL
"""


def stream_airport_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late departures per airport in one-hour windows that slide every 15 minutes."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_airport_windows)
    )


STREAM_AIRPORT_SLIDING_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, msg_ts) - to_minutes(earlier) AS window_start, origin,
    count(*) AS departures, count(*) FILTER (dep_delay >= 15) AS late_departures,
    max(dep_delay) AS max_dep_delay
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {PARSED_MESSAGES})
WHERE origin IS NOT NULL
GROUP BY ALL
"""


def stream_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline metrics per flight date, restated to include late-arriving messages."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_flight_days)
    )


STREAM_DAILY_RESTATEMENT_SQL = f"""
SELECT fl_date, op_unique_carrier, count(*) AS total_flights,
    count(*) FILTER (msg_ts::DATE > fl_date) AS late_reports,
    avg(dep_delay) AS avg_dep_delay, avg(cancelled) * 100 AS cancel_pct
FROM {PARSED_MESSAGES}
WHERE fl_date IS NOT NULL
GROUP BY fl_date, op_unique_carrier
"""


def stream_route_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flight status for each airline and route."""
    return keyed.read(
        spark, _run_stream_to_table(spark, data_dir, boards.start_route_status)
    )


STREAM_ROUTE_LATEST_SQL = f"""
SELECT op_unique_carrier, origin, dest, msg_ts, fl_date, dep_delay, arr_delay, cancelled
FROM {PARSED_MESSAGES}
WHERE {HAS_CODES}
QUALIFY row_number() OVER (
    PARTITION BY op_unique_carrier, origin, dest
    ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
"""


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group long delays and cancellations at each airport into session windows."""
    return episodes.read_episodes(
        spark, _run_stream_to_table(spark, data_dir, episodes.start_tracking)
    )


STREAM_DISRUPTION_SESSIONS_SQL = f"""
WITH troubled AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY origin ORDER BY msg_ts) + INTERVAL 30 MINUTES
        AS after_pause
    FROM {PARSED_MESSAGES}
    WHERE origin IS NOT NULL AND (dep_delay >= 60 OR cancelled = 1)
)
SELECT origin, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS troubled_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY origin ORDER BY msg_ts) AS episode
    FROM troubled
)
GROUP BY origin, episode
"""


def stream_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late departures that follow a late arrival by the same airline at the same airport."""
    return segments.read(
        spark, _run_stream_to_table(spark, data_dir, knock_on.start_flagging)
    )


STREAM_KNOCK_ON_DELAYS_SQL = f"""
WITH flights AS MATERIALIZED {PARSED_MESSAGES}
SELECT msg_partition, msg_offset, msg_ts, op_unique_carrier, origin, dep_delay
FROM flights
WHERE dep_delay >= 15 AND EXISTS (
    FROM flights AS feeder
    WHERE feeder.op_unique_carrier = flights.op_unique_carrier AND feeder.dest = flights.origin
        AND feeder.arr_delay >= 15 AND feeder.msg_ts < flights.msg_ts
        AND feeder.msg_ts >= flights.msg_ts - INTERVAL 2 HOURS
)
"""


def stream_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live flights with a departure delay over 30 minutes above the route's historical mean."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("route_alerts")
    history = workspace.extract("history_flights")
    await_termination(
        enrich.start_route_alerts(workspace.messages(), history, table, workspace.run)
    )
    return segments.read(spark, table)


STREAM_ROUTE_ALERTS_SQL = f"""
SELECT msg_partition, msg_offset, op_unique_carrier, origin, dest, dep_delay, usual_delay
FROM {PARSED_MESSAGES}
JOIN (
    SELECT origin, dest, avg(dep_delay) AS usual_delay
    FROM history_flights GROUP BY origin, dest HAVING count(*) > 50 AND isfinite(usual_delay)
) USING (origin, dest)
WHERE dep_delay > usual_delay + 30
"""


def stream_arrival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the arrival model on history, then score the live flights with it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("predicted_arrivals")
    model_path = workspace.folder("arrival-model")
    predictions.fit_arrival_model(workspace.extract("history_flights")).save(model_path)
    await_termination(
        enrich.start_arrival_scoring(
            workspace.messages(), model_path, table, workspace.run
        )
    )
    return segments.read(spark, table)


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str, StreamConfig], StreamingQuery],
) -> str:
    """Run a streaming query over all available messages and return its output table name."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("result")
    await_termination(start_query(workspace.messages(), table, workspace.run))
    return table
