"""Jobs for flights that are delivered more than once: revised files and later corrections.

Inputs are raw string records with source_path and line_no. When records share a flight key, the
last one by path and then by line number takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.csv_text import cast_field, cast_flight_columns
from delaylake.functions.measures import all_not_null
from delaylake.operators.lookup import Lookup, estimated_size_bytes
from delaylake.plans.yearly import HISTORY_YEARS, extract_load_year
from delaylake.schema import (
    CARRIER,
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    require_columns,
)
from delaylake.tables import catalog, history
from delaylake.tables.scratch import snapshot_with_metrics

FLIGHT_KEY = ("fl_date", CARRIER, FLIGHT_NUMBER, *ROUTE_COLUMNS)
_RECORD_KEY = ("source_path", "line_no")


def deduplicate_flights(records: DataFrame) -> DataFrame:
    """Cast the records and return the latest per flight key, with the record count as ``copies``.

    Records with a null in any key column cannot be matched to a flight, so all of them are kept.
    """
    typed = _cast_records(records)
    null_key_group = F.when(~all_not_null(*FLIGHT_KEY), F.struct(*_RECORD_KEY))
    latest = typed.groupBy(*FLIGHT_KEY, null_key_group).agg(
        F.max(F.struct(*_RECORD_KEY, *MEASURE_COLUMNS)).alias("last"),
        F.count("*").alias("copies"),
    )
    return latest.select("*", "last.*").select(*typed.columns, "copies")


def load_deduplicated_history(records: DataFrame, table: str) -> None:
    """Overwrite the history table with one row per flight."""
    _overwrite_history(deduplicate_flights(records), table)


def load_initial_delivery(records: DataFrame, table: str) -> None:
    """Overwrite history with all records, including the flight numbers that corrections need."""
    _overwrite_history(
        _cast_records(records)
        .drop(*_RECORD_KEY)
        .withColumn("merge_action", F.lit("kept")),
        table,
    )


def merge_corrections(changes: DataFrame, table: str, quarantine_table: str) -> None:
    """Upsert changes by flight key into a history table that was loaded with flight numbers.

    A change replaces all existing rows with its key. If the table has a ``merge_action`` column, it
    records the last action applied to each row. Only the affected flight year partitions are read
    and rewritten. Changes with an incomplete key are appended to the quarantine table, unless they
    are already there.
    """
    flights = history.read_partitioned(changes.sparkSession, table)
    require_columns(flights, FLIGHT_KEY)
    has_full_key = all_not_null(*FLIGHT_KEY)
    latest = deduplicate_flights(changes)
    affected_years = F.collect_set(F.when(has_full_key, F.year("fl_date")))
    key_size = estimated_size_bytes(latest.select(*FLIGHT_KEY))
    latest, metrics = snapshot_with_metrics(
        latest, years=affected_years, key_size=key_size
    )
    _quarantine_changes(latest.filter(~has_full_key).drop("copies"), quarantine_table)

    join_keys = list(FLIGHT_KEY)
    valid_changes = latest.filter(has_full_key)
    existing = flights.filter(
        (F.col("load_unit") == history.FULL_LOAD)
        & F.col("fl_year").isin(metrics["years"])
    )
    # Each task deduplicates its existing keys map-side before the shuffle.
    existing_keys = (
        existing.select(*join_keys)
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    joined = valid_changes.join(existing_keys, join_keys, "left")
    upserts = history.add_partition_columns(
        joined.fillna({"merge_action": "inserted"}), history.FULL_LOAD
    )
    unchanged = Lookup(valid_changes.select(*join_keys), metrics["key_size"]).joined_to(
        existing, join_keys, "left_anti"
    )
    catalog.overwrite_partitions(
        unchanged.unionByName(upserts.select(existing.columns)), table
    )


def compare_deliveries(
    old: DataFrame, new: DataFrame, years: Sequence[int] = HISTORY_YEARS
) -> DataFrame:
    """Count the rows a reload would keep, remove and add, per redelivered year folder and airline.

    Rows are compared after casting, so values that differ only in formatting are equal.
    """
    redelivered_years = (
        new.select(extract_load_year("source_path", years).alias("year"))
        .dropna()
        .distinct()
    )
    load_year = extract_load_year(
        "source_path", [row.year for row in redelivered_years.collect()]
    )

    def cast_and_tag(records: DataFrame, is_new: bool) -> DataFrame:
        return records.filter(load_year.isNotNull()).select(
            load_year.alias("load_year"),
            *cast_flight_columns(),
            F.lit(is_new).alias("is_new")
        )

    counts = (
        cast_and_tag(old, False)
        .unionByName(cast_and_tag(new, True))
        .groupBy("load_year", *FLIGHT_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    unchanged_count = F.least("old", "new")
    return counts.groupBy("load_year", CARRIER).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("old") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("new") - unchanged_count).alias("added_rows"),
    )


def _quarantine_changes(changes: DataFrame, table: str) -> None:
    catalog.create_table(changes.sparkSession, table, changes.schema)
    catalog.append_rows(
        changes.subtract(catalog.read_latest(changes.sparkSession, table)), table
    )


def _cast_records(records: DataFrame) -> DataFrame:
    fields = (cast_field(name).alias(name) for name in (*FLIGHT_KEY, *MEASURE_COLUMNS))
    return records.select(*_RECORD_KEY, *fields)


def _overwrite_history(flights: DataFrame, table: str) -> None:
    history.replace_all_partitioned(
        history.add_partition_columns(flights, history.FULL_LOAD), table
    )
