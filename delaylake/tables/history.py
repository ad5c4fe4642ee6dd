"""The flight history table, partitioned by load unit and flight year.

``load_unit`` identifies a year directory, the rest of a source tree, a load without directories or
a rollover. Replacing one unit therefore never affects another, even if a directory contains undated
flights or flights from another year. ``fl_year`` enables partition pruning by year.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.schema import FLIGHT_SCHEMA, require_schema
from delaylake.session import session_setting
from delaylake.tables import catalog, scratch
from delaylake.tables.files import SharedPath

LAYOUT = ("load_unit", "fl_year")
FULL_LOAD = "full"
OTHER_FOLDERS = "other"

_BEGUN_WITHOUT_YEARS = "begun-without-year-folders"
_MANY_FILES = 16
_OPEN_FILES = 16
_TINY_FILE_BYTES = 2**20


def prepare_table(spark: SparkSession, table: str) -> list[str]:
    """Create or migrate the history table and return the names of any added flight columns.

    Missing flight columns are added to an existing table and read as null for its rows.
    An externally created table that lacks the partition columns is rewritten once.
    """
    if not catalog.exists(spark, table):
        schema = (
            StructType([*FLIGHT_SCHEMA])
            .add("load_unit", "string")
            .add("fl_year", "integer")
        )
        catalog.create_table(spark, table, schema, LAYOUT)
    history_df = spark.table(table)
    existing_columns = {name.lower() for name in history_df.columns}
    if not existing_columns.issuperset(LAYOUT):
        replace_all_partitioned(add_partition_columns(history_df, FULL_LOAD), table)
    missing = StructType(
        [field for field in FLIGHT_SCHEMA if field.name not in existing_columns]
    )
    if missing.fields:
        catalog.add_columns(spark, table, missing, LAYOUT)
    return missing.names


def extract_load_unit(path: str) -> Column:
    """Extract the load unit from the column holding each record's relative file path."""
    year = F.regexp_extract(path, r"^(\d{4})/", 1)
    return F.when(year != "", year).otherwise(OTHER_FOLDERS).alias("load_unit")


def get_full_load_years(spark: SparkSession, table: str) -> set[int]:
    """Return the flight years loaded from an export or a source tree without year directories."""
    partitions = catalog.list_partitions(spark, table)
    if not any(spec["load_unit"].isdigit() for spec in partitions):
        # Persist a marker: the partitions no longer show this once year directories are loaded.
        catalog.mark_done(spark, table, _BEGUN_WITHOUT_YEARS)
    started_without_year_dirs = catalog.is_done(spark, table, _BEGUN_WITHOUT_YEARS)
    units = [FULL_LOAD, OTHER_FOLDERS] if started_without_year_dirs else [FULL_LOAD]
    years = {spec["fl_year"] for spec in partitions if spec["load_unit"] in units}
    return set(map(int, years - {None}))


def replace_all(
    flights: DataFrame, table: str, schema: StructType = FLIGHT_SCHEMA
) -> int:
    """Validate the schema, replace the table with ``flights`` and return its row count.

    If the input has no ``load_unit`` column, it defaults to ``FULL_LOAD``.
    """
    require_schema(
        flights.drop("load_unit").schema, schema, "flights for the history table"
    )
    unit = F.col("load_unit") if "load_unit" in flights.columns else FULL_LOAD
    replace_all_partitioned(add_partition_columns(flights, unit), table)
    return flights.sparkSession.table(table).count()


def replace_all_partitioned(rows: DataFrame, table: str) -> None:
    """Replace the table with rows of any schema that includes the partition columns."""
    with _use_concurrent_writers(rows.sparkSession):
        catalog.replace_table(rows, table, LAYOUT, finish=_compact_small_files)


def append_to_unit(flights: DataFrame, table: str, unit: str) -> None:
    """Append flights to a load unit."""
    catalog.append_rows(_conform_to_table(flights, table, unit), table)


def replace_unit(flights: DataFrame, table: str, unit: str) -> None:
    """Overwrite a load unit with the given flights. This operation is idempotent."""
    spark = flights.sparkSession
    # collect_set drops nulls, so wrap the year in an array to preserve them.
    years = F.collect_set(F.array(F.col("fl_year").cast("string")))
    with _use_concurrent_writers(spark):
        _, metrics = scratch.run_with_metrics(
            _conform_to_table(flights, table, unit),
            {"years": years},
            lambda df: catalog.overwrite_partitions(df, table),
        )
    stale_partitions = [
        partition
        for partition in catalog.list_partitions(spark, table)
        if partition["load_unit"] == unit
        and [partition["fl_year"]] not in metrics["years"]
    ]
    catalog.drop_partitions(spark, table, stale_partitions)
    _compact_small_files(spark, table, unit)


def read(spark: SparkSession, table: str) -> DataFrame:
    """Read the flight history without the partition columns."""
    return read_partitioned(spark, table).drop(*LAYOUT)


def read_partitioned(spark: SparkSession, table: str) -> DataFrame:
    """Read the flight history, including ``load_unit`` and ``fl_year``."""
    return catalog.read_latest(spark, table, built_by="a history load")


def read_with_years(spark: SparkSession, table: str) -> DataFrame:
    """Read flights with ``fl_year`` and ``load_year`` (the source year directory, or null)."""
    history_df = read_partitioned(spark, table).withColumnRenamed(
        "load_unit", "load_year"
    )
    return history_df.withColumn("load_year", F.col("load_year").try_cast("int"))


def read_date_range(
    spark: SparkSession, table: str, first: date, last: date
) -> DataFrame:
    """Read flights from ``first`` to ``last`` inclusive, pruning partitions for other years."""
    in_range = F.col("fl_year").between(first.year, last.year) & F.col(
        "fl_date"
    ).between(first, last)
    return read_partitioned(spark, table).filter(in_range).drop(*LAYOUT)


def add_partition_columns(flights: DataFrame, unit: Column | str) -> DataFrame:
    """Add the ``load_unit`` and ``fl_year`` partition columns."""
    return flights.withColumns({"load_unit": F.lit(unit), "fl_year": F.year("fl_date")})


def _conform_to_table(flights: DataFrame, table: str, unit: str) -> DataFrame:
    """Validate the flight schema and conform to the table, filling its extra columns with null."""
    require_schema(flights.schema, FLIGHT_SCHEMA, "flights for the history table")
    return add_partition_columns(flights, unit).to(
        flights.sparkSession.table(table).schema
    )


def _use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so a task keeps one file open per partition.

    By default, a task sorts all its rows uncompressed just to separate a few years. An open writer
    buffers at most one encoded row group. A task that reaches the writer limit falls back to
    sorting its remaining rows. A limit already set on the session takes precedence.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    return session_setting(
        spark, conf_key, str(int(spark.conf.get(conf_key)) or _OPEN_FILES)
    )


def _compact_small_files(
    spark: SparkSession, table: str, unit: str | None = None
) -> None:
    """Compact partitions with many small files, in one load unit or across the table.

    Each task writes a file per flight year, even for a single late-arriving record. Shuffling those
    few rows afterwards avoids shuffling the whole load. Appends skip compaction, because retrying
    an append could not restore older rows lost to a crash during this step.
    """
    if not (
        fragmented := list(
            _find_fragmented_partitions(catalog.get_table_location(spark, table), unit)
        )
    ):
        return
    year = F.coalesce(F.col("fl_year").cast("string"), F.lit(catalog.NULL_PARTITION))
    df = read_partitioned(spark, table).filter(
        F.concat_ws("/", "load_unit", year).isin(fragmented)
    )
    with _use_concurrent_writers(spark):
        catalog.overwrite_partitions(df.hint("rebalance", *LAYOUT), table)


def _find_fragmented_partitions(
    table_dir: SharedPath, unit_filter: str | None
) -> Iterator[str]:
    """Yield the partitions with many small files, formatted as ``unit/year``."""
    for unit, unit_dir in _iter_partition_folders(table_dir):
        if unit_filter in (None, unit) and unit_dir.usage().files > _MANY_FILES:
            for year, year_dir in _iter_partition_folders(unit_dir):
                file_count, total_bytes = year_dir.usage()
                if (
                    file_count > _MANY_FILES
                    and total_bytes < file_count * _TINY_FILE_BYTES
                ):
                    yield f"{unit}/{year}"


def _iter_partition_folders(parent: SharedPath) -> Iterator[tuple[str, SharedPath]]:
    for child in parent.children():
        if value := child.name.partition("=")[2]:
            yield unquote(value), child
