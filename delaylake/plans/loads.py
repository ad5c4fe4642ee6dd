"""Full loads that overwrite the history table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylake.functions.csv_text import cast_flight_columns
from delaylake.plans import gold
from delaylake.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, require_columns
from delaylake.sources.csv_tree import read_csv_tree
from delaylake.tables import history

log = logging.getLogger(__name__)


def reload_from_csv(
    spark: SparkSession, folder: str, table: str, multi_line: bool = False
) -> int:
    """Overwrite history from a directory tree of CSV files and return the row count.

    Values that cannot be parsed become null, and their rows are kept.
    """
    return reload_from_records(read_csv_tree(spark, folder, multi_line), table)


def reload_from_records(records: DataFrame, table: str) -> int:
    """Overwrite history from raw string records with a source_path and return the row count.

    Each row's load unit comes from its year folder, so a later load of that year replaces it.
    """
    flights = records.select(
        *cast_flight_columns(), history.extract_load_unit("source_path")
    )
    return _overwrite_history(flights, table, FLIGHT_SCHEMA)


def ingest_export(
    spark: SparkSession, path: str, table: str, columns: Sequence[str] = FLIGHT_COLUMNS
) -> int:
    """Overwrite history with the flight columns of a Parquet export and return the row count.

    An export missing any of the columns is rejected before anything is written. To load an older
    export without ``cancelled``, pass the other six; ``history.prepare_table`` adds it later.
    """
    export = spark.read.parquet(path)
    require_columns(export, columns)
    schema = StructType([FLIGHT_SCHEMA[name] for name in columns])
    return _overwrite_history(export.to(schema), table, schema)


def run_batch_layer(
    spark: SparkSession,
    folder: str,
    history_table: str,
    airline_table: str,
    route_table: str,
    multi_line: bool = False,
) -> None:
    """Reload history from CSV, then rebuild the gold tables. A failed load modifies no tables."""
    reload_from_csv(spark, folder, history_table, multi_line)
    gold.build_gold_tables(spark, history_table, airline_table, route_table)


def _overwrite_history(flights: DataFrame, table: str, schema: StructType) -> int:
    row_count = history.replace_all(flights, table, schema)
    log.info("%s now holds %d flights", table, row_count)
    return row_count
