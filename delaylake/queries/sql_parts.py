"""DuckDB SQL fragments shared by the queries in this package."""

FLIGHT_SELECT_LIST = (
    "fl_date, op_unique_carrier, origin, dest, dep_delay, arr_delay, cancelled"
)

AIRLINE_METRICS = "count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay, avg(cancelled) * 100 AS cancel_pct"

ROUTE_METRICS = """
    count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
    avg(cancelled) * 100 AS cancel_pct
"""

HAS_CODES = "op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"

TYPED_FLIGHT_SELECT_LIST = r"""
    CASE WHEN regexp_full_match(
        upper(fl_date), '\d{1,2}/\d{1,2}/\d{1,4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AP]M'
    ) THEN try(make_date(
        nullif(split_part(split_part(fl_date, ' ', 1), '/', 3)::INT, 0),
        split_part(fl_date, '/', 1)::INT,
        split_part(fl_date, '/', 2)::INT
    )) END AS fl_date,
    nullif(op_unique_carrier, '') AS op_unique_carrier,
    nullif(origin, '') AS origin,
    nullif(dest, '') AS dest,
    try_cast(dep_delay AS DOUBLE) AS dep_delay,
    try_cast(arr_delay AS DOUBLE) AS arr_delay,
    try_cast(cancelled AS DOUBLE) AS cancelled
"""


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def load_year(path_column: str) -> str:
    """Return SQL that extracts the year folder from a path, or NULL if it is not in 2018-2025."""
    return f"try_cast(regexp_extract({path_column}, '^(201[89]|202[0-5])/', 1) AS INT)"


def typed_records(table: str) -> str:
    """Return a subquery that casts the flight columns of raw CSV records and adds ``load_year``."""
    return f"""(
        SELECT source_path, line_no, {load_year("source_path")} AS load_year,
            nullif(op_carrier_fl_num, '') AS op_carrier_fl_num, {TYPED_FLIGHT_SELECT_LIST}
        FROM {table}
    )"""


def _json_number(key: str) -> str:
    is_number = f"json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN try_cast(body ->> '$.{key}' AS DOUBLE) END"


PARSED_MESSAGES = rf"""(
    SELECT *,
        try_cast(
            regexp_extract(body ->> '$.FL_DATE', '^(\d\d\d\d-\d\d?-\d\d?)([T ]|$)', 1) AS DATE
        ) AS fl_date,
        body ->> '$.OP_UNIQUE_CARRIER' AS op_unique_carrier,
        body ->> '$.ORIGIN' AS origin,
        body ->> '$.DEST' AS dest,
        {_json_number("DEP_DELAY")} AS dep_delay,
        {_json_number("ARR_DELAY")} AS arr_delay,
        {_json_number("CANCELLED")} AS cancelled
    FROM (
        SELECT msg_partition, msg_offset, {to_utc("msg_ts")} AS msg_ts, msg_value,
            CASE WHEN try(json_type(sent)) = 'OBJECT' THEN sent END AS body
        FROM (SELECT *, try(decode(msg_value)) AS sent FROM live_messages)
    )
)"""
