"""Column names, flight and message schemas, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from delaylake.errors import SchemaMismatchError

CARRIER = "op_unique_carrier"
FLIGHT_NUMBER = "op_carrier_fl_num"
ROUTE_COLUMNS = ("origin", "dest")
CODE_COLUMNS = (CARRIER, *ROUTE_COLUMNS)
# Delays are in minutes, negative if early. cancelled is 1.0 or 0.0, so its mean is a rate.
MEASURE_COLUMNS = ("dep_delay", "arr_delay", "cancelled")

FLIGHT_SCHEMA = (
    StructType()
    .add("fl_date", "date")
    .add("op_unique_carrier", "string")
    .add("origin", "string")
    .add("dest", "string")
    .add("dep_delay", "double")
    .add("arr_delay", "double")
    .add("cancelled", "double")
)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)

# Partition and offset uniquely identify a message within a topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

MESSAGE_SCHEMA = (
    StructType()
    .add("msg_partition", "long")
    .add("msg_offset", "long")
    .add("msg_ts", "timestamp")
    .add("msg_value", "binary")
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise SchemaMismatchError if ``df`` is missing any of the given columns (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaMismatchError(f"missing columns {missing}; found {df.columns}")


def require_schema(actual: StructType, expected: StructType, context: str) -> None:
    """Raise SchemaMismatchError unless both schemas have the same names and types, in any order."""
    actual_fields, expected_fields = (
        {f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema}
        for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"{context}: missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )
