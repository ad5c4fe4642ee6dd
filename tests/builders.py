"""Test data builders and mocking helpers."""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import ModuleType
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from delaylake.schema import FLIGHT_SCHEMA, MESSAGE_SCHEMA

HEADER = "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,DEP_DELAY,ARR_DELAY,CANCELLED"
NOON = datetime(2025, 12, 30, 12, tzinfo=UTC)

_FLIGHT_DEFAULTS = {
    "fl_date": date(2024, 5, 6),
    "op_unique_carrier": "AA",
    "origin": "AAA",
    "dest": "BBB",
    "dep_delay": 1.0,
    "arr_delay": 2.0,
    "cancelled": 0.0,
}


def flight(**changes) -> dict:
    """Build a flight record from the defaults and the given overrides."""
    return _FLIGHT_DEFAULTS | changes


def make_df(spark: SparkSession, rows: list, schema) -> DataFrame:
    """Build a DataFrame from tuples or dicts via Arrow, so reading it needs no Python worker."""
    empty_df = spark.createDataFrame([], schema)
    records = [
        row if isinstance(row, dict) else dict(zip(empty_df.columns, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(empty_df.schema))
    )


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with ``FLIGHT_SCHEMA``."""
    return make_df(spark, list(rows), FLIGHT_SCHEMA)


def body(**changes) -> bytes:
    """Serialize a ``flight`` record as a JSON message payload."""
    fields = {name.upper(): value for name, value in flight(**changes).items()}
    return json.dumps(fields, default=str).encode()


def message(offset: int, minute: float = 0, partition: int = 0, **changes) -> tuple:
    """Build a ``flight`` message timestamped ``minute`` minutes after ``NOON``."""
    return partition, offset, NOON + timedelta(minutes=minute), body(**changes)


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a single-partition DataFrame of messages."""
    return make_df(spark, list(rows), MESSAGE_SCHEMA).coalesce(1)


def make_csv_line(
    flight_date: str = "5/6/2024", carrier: str = "AA", delay: str = "1.00"
) -> str:
    """Build a CSV line matching ``HEADER``."""
    return f"{flight_date} 12:00:00 AM,{carrier},AAA,BBB,{delay},2.00,0.00"


def write_tree(root: Path, files: dict[str, list[str]]) -> str:
    """Write each file's lines to its relative path under ``root`` and return the root path."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or scalars if one column is named, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


class Stop(Exception):
    """Raised to simulate a job crash."""


def simulate_crash_at(module: ModuleType, function_name: str) -> AbstractContextManager:
    """Patch the named function to raise ``Stop`` within the context."""
    return mock.patch.object(module, function_name, side_effect=Stop)


@contextmanager
def stored_in_scratch() -> Iterator[list[DataFrame]]:
    """Capture the intermediate DataFrames written to Parquet within the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


@contextmanager
def rows_written() -> Iterator[list[int]]:
    """Capture the row count of each Parquet output in the context, even if it is later deleted."""
    counts = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        counts.append(writer._df.sparkSession.read.parquet(path).count())

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield counts
