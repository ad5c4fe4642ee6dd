"""Wire format for live flights: one UTF-8 JSON object per message.

All functions support both batch and streaming DataFrames.
"""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.measures import all_not_null
from delaylake.schema import CODE_COLUMNS, FLIGHT_COLUMNS, MEASURE_COLUMNS

# Fields sent by producers and their JSON types. Dates are year-month-day.
DECLARED_FIELDS = {
    "FL_DATE": "string",
    "OP_UNIQUE_CARRIER": "string",
    "ORIGIN": "string",
    "DEST": "string",
    "DEP_DELAY": "number",
    "ARR_DELAY": "number",
    "CANCELLED": "number",
}
STORED = "stored"

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_SQL_TYPES = {"string": "string", "number": "double"}
_BODY_SCHEMA = ", ".join(
    f"{key} {_SQL_TYPES[json_type]}" for key, json_type in DECLARED_FIELDS.items()
)
_STRING_MEASURES_SCHEMA = ", ".join(
    f"{name.upper()} string" for name in MEASURE_COLUMNS
)


def with_parsed_body(messages: DataFrame, body_type: str) -> DataFrame:
    """Parse msg_value into a ``body`` map or flight struct; null unless it is one JSON object."""
    # from_json alone cannot distinguish malformed JSON from {} and ignores trailing content.
    # An envelope detects both: the sentinel is the second and last element only if the payload is
    # exactly one valid value. A payload cannot forge that ending without knowing the sentinel.
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            payload,
            F.lit(f',{{"ORIGIN":"{_SENTINEL_KEY}"}}]}}'),
        ),
        f"{_SENTINEL_KEY} array<{body_type}>",
    )
    # Spark does not push filters below a generator, so each message is parsed only once.
    parsed = messages.select("*", F.inline(F.array(envelope)))
    is_well_formed = (F.size(_SENTINEL_KEY) == 2) & (
        F.get(_SENTINEL_KEY, 1)["ORIGIN"].cast("string") == _SENTINEL_KEY
    )
    return parsed.select(
        *messages.columns, F.when(is_well_formed, F.get(_SENTINEL_KEY, 0)).alias("body")
    )


def parse_flights(messages: DataFrame) -> DataFrame:
    """Parse each message and add the seven flight columns.

    A type mismatch nulls only the affected field; a malformed message nulls all seven.
    """
    return _with_flight_columns(messages).drop("body")


def parse_and_validate_flights(messages: DataFrame) -> DataFrame:
    """Like ``parse_flights``, but also add ``outcome``: malformed, no_data, bad_field or stored."""
    # Reparse only messages with a null measure, to distinguish missing fields from type mismatches.
    raw_measures = F.when(
        ~all_not_null(*MEASURE_COLUMNS),
        F.from_json(F.col("msg_value").cast("string"), _STRING_MEASURES_SCHEMA),
    )
    raw_fields = {"fl_date": F.col("body.FL_DATE")}
    raw_fields.update(
        {name: F.col(f"as_text.{name.upper()}") for name in MEASURE_COLUMNS}
    )
    has_invalid_field = reduce(
        operator.or_,
        (F.col(name).isNull() & text.isNotNull() for name, text in raw_fields.items()),
    )
    is_empty = reduce(operator.and_, (F.col(name).isNull() for name in FLIGHT_COLUMNS))
    outcome = (
        F.when(F.col("body").isNull(), "malformed")
        .when(has_invalid_field, "bad_field")
        .when(is_empty, "no_data")
        .otherwise(STORED)
    )
    flights = _with_flight_columns(messages).withColumn("as_text", raw_measures)
    return flights.withColumn("outcome", outcome).drop("body", "as_text")


def encode_flight() -> Column:
    """Serialize the seven flight columns to JSON bytes; the inverse of ``parse_flights``."""
    body = F.struct(*(F.col(key.lower()).alias(key) for key in DECLARED_FIELDS))
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def as_messages(flights: DataFrame) -> DataFrame:
    """Convert recorded flights to messages, using ingest_ts as the message timestamp."""
    return flights.select(
        F.col("ingest_ts").alias("msg_ts"), encode_flight().alias("msg_value")
    )


def _with_flight_columns(messages: DataFrame) -> DataFrame:
    return with_parsed_body(messages, f"struct<{_BODY_SCHEMA}>").selectExpr(
        "*",
        "try_cast(body.FL_DATE AS DATE) AS fl_date",
        *(
            f"body.{name.upper()} AS {name}"
            for name in (*CODE_COLUMNS, *MEASURE_COLUMNS)
        ),
    )
