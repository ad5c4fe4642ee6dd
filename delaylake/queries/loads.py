"""Queries that load, correct and maintain the history table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.measures import metric_aggregates
from delaylake.plans import airlines, corrections, loads, maintenance, yearly
from delaylake.queries.sql_parts import (
    AIRLINE_METRICS,
    FLIGHT_SELECT_LIST,
    typed_records,
)
from delaylake.queries.workspace import Workspace
from delaylake.schema import CARRIER, FLIGHT_COLUMNS
from delaylake.sources.extracts import extract_path, read_extract
from delaylake.tables import history, live

_KEY = "fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest"
_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in corrections.FLIGHT_KEY)


def history_parquet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite history with the Parquet export and return the stored dates, codes and delays."""
    table = Workspace(spark, data_dir).table("history_flights")
    loads.ingest_export(spark, extract_path(data_dir, "flight_export"), table)
    return history.read(spark, table).drop("cancelled")


HISTORY_PARQUET_INGEST_SQL = """
SELECT fl_date, op_unique_carrier, origin, dest, dep_delay, arr_delay FROM flight_export
"""


def history_year_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial delivery, then the redelivered year folders twice, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    initial_reader = yearly.make_year_reader(workspace.extract("csv_flights"))
    redelivery_reader = yearly.make_year_reader(workspace.extract("csv_redelivery"))
    for year_reader in (initial_reader, redelivery_reader, redelivery_reader):
        yearly.require_no_failures(yearly.load_years(spark, year_reader, table))
    return history.read_with_years(spark, table).select("load_year", *FLIGHT_COLUMNS)


HISTORY_YEAR_REPLACE_SQL = f"""
WITH earlier AS (FROM {typed_records("csv_flights")} WHERE load_year IS NOT NULL),
later AS (FROM {typed_records("csv_redelivery")} WHERE load_year IS NOT NULL)
SELECT load_year, {FLIGHT_SELECT_LIST} FROM earlier WHERE load_year NOT IN (SELECT load_year FROM later)
UNION ALL
SELECT load_year, {FLIGHT_SELECT_LIST} FROM later
"""


def history_date_range_stats(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 11, 15),
    end_date: date = date(2024, 5, 14),
) -> DataFrame:
    """Write history partitioned by flight year and return airline metrics for a date range."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    history.replace_all(workspace.extract("history_flights"), table)
    return airlines.performance(
        history.read_date_range(spark, table, start_date, end_date)
    )


HISTORY_DATE_RANGE_STATS_SQL = f"""
SELECT op_unique_carrier, {AIRLINE_METRICS}
FROM history_flights
WHERE fl_date BETWEEN DATE '2023-11-15' AND DATE '2024-05-14'
GROUP BY op_unique_carrier
"""


def history_add_cancelled_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append year folders to a history table that lacks ``cancelled`` and return airline metrics."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    initial_columns = [name for name in FLIGHT_COLUMNS if name != "cancelled"]
    loads.ingest_export(
        spark, extract_path(data_dir, "flight_export"), table, initial_columns
    )
    year_reader = yearly.make_year_reader(workspace.extract("csv_flights"))
    yearly.require_no_failures(
        yearly.load_years(spark, year_reader, table, mode=yearly.LoadMode.APPEND)
    )
    return (
        history.read(spark, table)
        .groupBy(CARRIER)
        .agg(
            *metric_aggregates("dep_delay", "cancelled"),
            F.count("cancelled").alias("flagged_flights"),
        )
        .select(
            CARRIER, "total_flights", "flagged_flights", "avg_dep_delay", "cancel_pct"
        )
    )


HISTORY_ADD_CANCELLED_COLUMN_SQL = f"""
SELECT op_unique_carrier, count(*) AS total_flights, count(cancelled) AS flagged_flights,
    avg(dep_delay) AS avg_dep_delay, avg(cancelled) * 100 AS cancel_pct
FROM (
    SELECT op_unique_carrier, dep_delay, NULL AS cancelled FROM flight_export
    UNION ALL
    SELECT op_unique_carrier, dep_delay, cancelled
    FROM {typed_records("csv_flights")} WHERE load_year IS NOT NULL
)
GROUP BY op_unique_carrier
"""


def history_dedupe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history deduplicated to the last record per flight key and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    corrections.load_deduplicated_history(workspace.extract("csv_flights"), table)
    return history.read(spark, table)


HISTORY_DEDUPE_LOAD_SQL = f"""
SELECT source_path, line_no, {_KEY}, dep_delay, arr_delay, cancelled,
    CASE WHEN {_HAS_KEY} THEN count(*) OVER (PARTITION BY {_KEY}) ELSE 1 END AS copies
FROM {typed_records("csv_flights")}
QUALIFY NOT ({_HAS_KEY})
    OR row_number() OVER (PARTITION BY {_KEY} ORDER BY source_path DESC, line_no DESC) = 1
"""


def history_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial delivery, upsert the redelivery by flight key and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    corrections.load_initial_delivery(workspace.extract("csv_flights"), table)
    corrections.merge_corrections(
        workspace.extract("csv_redelivery"), table, workspace.table("unkeyed")
    )
    return history.read(spark, table)


HISTORY_CORRECTION_MERGE_SQL = f"""
WITH stored AS {typed_records("csv_flights")},
winners AS (
    FROM {typed_records("csv_redelivery")}
    WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY source_path DESC, line_no DESC) = 1
)
SELECT {_KEY}, dep_delay, arr_delay, cancelled, merge_action
FROM (
    SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN winners USING ({_KEY})
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stored USING ({_KEY})
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING ({_KEY})
)
"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows the redelivery would add, remove or leave unchanged, per load year and airline."""
    old, new = (
        read_extract(spark, data_dir, name)
        for name in ("csv_flights", "csv_redelivery")
    )
    return corrections.compare_deliveries(old, new)


REDELIVERY_DIFF_SQL = f"""
WITH later AS (
    SELECT load_year, {FLIGHT_SELECT_LIST} FROM {typed_records("csv_redelivery")} WHERE load_year IS NOT NULL
),
earlier AS (
    SELECT load_year, {FLIGHT_SELECT_LIST} FROM {typed_records("csv_flights")}
    WHERE load_year IN (SELECT load_year FROM later)
)
SELECT load_year, op_unique_carrier,
    count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows
FROM (
    SELECT *, 'unchanged' AS fate FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
GROUP BY load_year, op_unique_carrier
"""


def live_rollover_to_history(
    spark: SparkSession,
    data_dir: str,
    complete_through: date = date(2025, 12, 21),
    closed_through: date = date(2025, 12, 26),
) -> DataFrame:
    """Move closed days from the live table to history and return daily metrics for both tables."""
    workspace = Workspace(spark, data_dir)
    history_table = workspace.table("history_flights")
    live_table = workspace.table("realtime_flights")
    history.replace_all(workspace.extract("history_flights"), history_table)
    live.import_rows(workspace.extract("realtime_flights"), live_table, "extract")
    maintenance.roll_over(
        spark, live_table, history_table, complete_through, closed_through
    )

    def aggregate_daily(layer: str, flights: DataFrame) -> DataFrame:
        return flights.groupBy(F.lit(layer).alias("layer"), "fl_date").agg(
            *metric_aggregates("dep_delay")
        )

    history_metrics = aggregate_daily("history", history.read(spark, history_table))
    return history_metrics.unionByName(
        aggregate_daily("live", live.read(spark, live_table))
    )


LIVE_ROLLOVER_TO_HISTORY_SQL = """
SELECT layer, fl_date, count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay
FROM (
    SELECT 'history' AS layer, fl_date, dep_delay FROM history_flights
    UNION ALL
    SELECT CASE WHEN fl_date <= DATE '2025-12-26' THEN 'history' ELSE 'live' END, fl_date, dep_delay
    FROM realtime_flights
    WHERE fl_date IS NULL OR fl_date > DATE '2025-12-21'
)
GROUP BY layer, fl_date
"""
