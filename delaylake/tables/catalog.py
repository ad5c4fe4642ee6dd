"""Create, replace and read Parquet tables by name.

Old data is dropped only after the new data is fully written, so a failed job leaves the table
unchanged. A job killed mid-swap leaves both versions behind, and the next job that looks up the
table completes the swap.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delaylake.errors import MissingTableError
from delaylake.schema import require_schema
from delaylake.tables import scratch
from delaylake.tables.files import SharedPath

log = logging.getLogger(__name__)

PartitionSpec = Mapping[str, str | None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DEFINITION_FILE = "_table.json"
_INCOMING = "_incoming_"
_OUTGOING = "_outgoing_"


def open_database(
    spark: SparkSession, database: str, folder: str, only: Sequence[str] | None = None
) -> None:
    """Create a database located at ``folder`` if it does not exist.

    A session without a metastore starts with an empty catalog. In that case, also register the
    tables and partitions that other processes have written to the directory. ``only`` limits this
    to the given fully qualified table names. Call again to pick up new tables and partitions.
    """
    root = SharedPath(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(root)}")
    if _has_metastore(spark):
        return
    table_dirs = {table_dir.name: table_dir for table_dir in root.children()}
    for name, table_dir in table_dirs.items():
        is_incomplete = name.replace(_INCOMING, _OUTGOING) not in table_dirs
        is_requested = only is None or f"{database}.{name}" in only
        if (
            is_requested
            and not is_incomplete
            and (table_dir / _DEFINITION_FILE).exists()
        ):
            _register_table(spark, database, root, table_dir)


def exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, completing an interrupted swap if necessary."""
    if spark.catalog.tableExists(table):
        return True
    database, _, name = table.rpartition(".")
    in_clause = f"IN {database}" if database else ""
    for backup in spark.sql(
        f"SHOW TABLES {in_clause} LIKE '{name}{_OUTGOING}*'"
    ).collect():
        staging_table = table + _INCOMING + backup.tableName.rpartition("_")[2]
        if spark.catalog.tableExists(staging_table):
            _rename_table(spark, staging_table, table)
            log.warning(
                "finished replacing %s; its old rows are in %s", table, backup.tableName
            )
            return True
    return False


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a table, or validate its schema if it already exists."""
    if exists(spark, table):
        require_schema(spark.table(table).schema, schema, f"table {table}")
        return
    _create_if_not_exists(spark, table, schema, partition_by)
    _save_definition(spark, table, partition_by)


def add_columns(
    spark: SparkSession, table: str, columns: StructType, partition_by: Sequence[str]
) -> None:
    """Add columns without rewriting data files. Existing rows read as null in the new columns."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(columns)})")
    _save_definition(spark, table, partition_by)


def replace_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    finish: Callable[[SparkSession, str], None] | None = None,
) -> None:
    """Create or replace a table, schema included. The rows may be derived from the table itself.

    ``finish`` is called with the staging table before the new data becomes visible to readers.
    """
    spark = rows.sparkSession
    swap_id = uuid.uuid4().hex[:8]
    staging_table = table + _INCOMING + swap_id
    backup_table = table + _OUTGOING + swap_id
    create_table(spark, staging_table, rows.schema, partition_by)
    try:
        append_rows(rows, staging_table)
        if finish:
            finish(spark, staging_table)
    except Exception:
        spark.sql(f"DROP TABLE {staging_table}")
        raise
    if exists(spark, table):
        _rename_table(spark, table, backup_table)
    _rename_table(spark, staging_table, table)
    spark.sql(f"DROP TABLE IF EXISTS {backup_table}")


def append_rows(rows: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name."""
    _align_columns(rows, table).write.insertInto(table)


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _align_columns(rows, table).write.insertInto(table, overwrite=True)


def list_partitions(spark: SparkSession, table: str) -> list[PartitionSpec]:
    """List the table's partitions from the catalog, without reading any data."""
    partitions = []
    for (path,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        levels = (level.split("=", 1) for level in path.split("/"))
        partitions.append(
            {
                name: None if value == NULL_PARTITION else unquote(value)
                for name, value in levels
            }
        )
    return partitions


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Sync the catalog with partitions that other processes have added or dropped."""
    if not _has_metastore(spark):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def drop_partitions(
    spark: SparkSession, table: str, partitions: Iterable[PartitionSpec]
) -> None:
    """Drop the given partitions from a table."""
    specs = [
        ", ".join(
            f"{name} = {_sql_literal(value)}" for name, value in partition.items()
        )
        for partition in partitions
    ]
    if specs:
        clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clauses}")


def read_latest(
    spark: SparkSession, table: str, built_by: str = "its job"
) -> DataFrame:
    """Refresh the session's cached file listing and read the table."""
    if not exists(spark, table):
        raise MissingTableError(f"table {table} does not exist; run {built_by} first")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def mark_done(spark: SparkSession, table: str, step: str, source: Any = True) -> None:
    """Write a step's completion marker to the table directory, optionally recording its source.

    A source of None invalidates the marker. Replacing the table clears all markers.
    """
    _done_marker_path(spark, table, step).write_json(source)


def is_done(spark: SparkSession, table: str, step: str, source: Any = True) -> bool:
    """Return whether the step has a completion marker matching ``source``."""
    marker = _done_marker_path(spark, table, step)
    return marker.exists() and marker.usage().bytes > 0 and marker.read_json() == source


def get_table_location(spark: SparkSession, table: str) -> SharedPath:
    """Return the table's storage location."""
    return SharedPath(spark, _describe_table(spark, table)["Location"])


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {name: value for name, value, _ in metadata_rows}


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")
    # Without a metastore, partitions may still point to the old location. Dropping the table would
    # then delete the files of any table that has since reused that location.
    if "# Partition Information" in _describe_table(spark, new_name):
        sync_partitions(spark, new_name)


def _has_metastore(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def _done_marker_path(spark: SparkSession, table: str, step: str) -> SharedPath:
    return get_table_location(spark, table) / f"_done/{quote(step, safe='')}"


def _create_if_not_exists(
    spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    # Set dynamic overwrite as a table option so it applies regardless of the session config.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(schema)}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
    )


def _save_definition(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> None:
    definition = {
        "schema": spark.table(table).schema.jsonValue(),
        "partition_by": partition_by,
    }
    (get_table_location(spark, table) / _DEFINITION_FILE).write_json(definition)


def _register_table(
    spark: SparkSession, database: str, root: SharedPath, home: SharedPath
) -> None:
    table = f"{database}.{home.name}"
    definition = (home / _DEFINITION_FILE).read_json()
    schema = StructType.fromJson(definition["schema"])
    partition_by = definition["partition_by"]
    if not spark.catalog.tableExists(table):
        # Spark only creates a managed table in an empty directory, but allows relocating it later.
        spark.sql(
            f"ALTER DATABASE {database} SET LOCATION {_sql_literal(scratch.new_folder(spark))}"
        )
        try:
            _create_if_not_exists(spark, table, schema, partition_by)
        finally:
            spark.sql(f"ALTER DATABASE {database} SET LOCATION {_sql_literal(root)}")
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_literal(home)}")
    if partition_by:
        sync_partitions(spark, table)


def _align_columns(rows: DataFrame, table: str) -> DataFrame:
    table_schema = rows.sparkSession.table(table).schema
    require_schema(rows.schema, table_schema, f"rows for table {table}")
    return rows.select(*table_schema.names)


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
