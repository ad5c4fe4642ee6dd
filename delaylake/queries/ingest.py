"""Queries that stream all messages into a live table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.messages import DECLARED_FIELDS, STORED
from delaylake.queries.sql_parts import FLIGHT_SELECT_LIST, PARSED_MESSAGES
from delaylake.queries.workspace import Workspace
from delaylake.schema import POSITION_COLUMNS
from delaylake.streaming import ingest
from delaylake.streaming.batches import await_termination
from delaylake.tables import live, segments

_RAW_FIELD_VALUES = ", ".join(f"body ->> '$.{key}'" for key in DECLARED_FIELDS)


def live_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into an empty live table and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("realtime_flights")
    await_termination(ingest.start_ingest(workspace.messages(), table, workspace.run))
    return live.read(spark, table)


LIVE_STREAM_INGEST_SQL = (
    f"SELECT {FLIGHT_SELECT_LIST}, msg_ts AS ingest_ts FROM {PARSED_MESSAGES}"
)


def live_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the live and quarantine tables; return each message's outcome."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("realtime_flights")
    await_termination(
        ingest.start_checked_ingest(workspace.messages(), table, workspace.run)
    )
    stored = segments.read(spark, table).select(
        *POSITION_COLUMNS, F.lit(STORED).alias("outcome")
    )
    quarantined = segments.read(spark, ingest.quarantine_table(table))
    return stored.unionByName(
        quarantined.select(*POSITION_COLUMNS, F.col("reason").alias("outcome"))
    )


LIVE_INGEST_QUARANTINE_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN body IS NULL THEN 'malformed'
        WHEN coalesce({_RAW_FIELD_VALUES}) IS NULL THEN 'no_data'
        WHEN fl_date IS NULL AND (body ->> '$.FL_DATE') IS NOT NULL
            OR dep_delay IS NULL AND (body ->> '$.DEP_DELAY') IS NOT NULL
            OR arr_delay IS NULL AND (body ->> '$.ARR_DELAY') IS NOT NULL
            OR cancelled IS NULL AND (body ->> '$.CANCELLED') IS NOT NULL THEN 'bad_field'
        ELSE 'stored' END AS outcome
FROM {PARSED_MESSAGES}
"""


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into the live table, deduplicating retries, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("realtime_flights")
    await_termination(
        ingest.start_deduplicating_ingest(workspace.messages(), table, workspace.run)
    )
    return live.read(spark, table)


STREAM_DROP_RESENT_SQL = f"""
SELECT DISTINCT ON (msg_ts, msg_value) {FLIGHT_SELECT_LIST}, msg_ts AS ingest_ts FROM {PARSED_MESSAGES}
"""
