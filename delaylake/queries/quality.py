"""Data quality queries for the CSV records, the history table and the topic."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import quality, topic_health
from delaylake.queries.sql_parts import HAS_CODES, PARSED_MESSAGES, typed_records
from delaylake.queries.workspace import Workspace
from delaylake.schema import FLIGHT_COLUMNS, MEASURE_COLUMNS
from delaylake.sources.extracts import read_extract


def csv_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that silently become null when cast, per file and column."""
    return quality.count_cast_failures(read_extract(spark, data_dir, "csv_flights"))


CSV_CONVERSION_LOSSES_SQL = " UNION ALL ".join(f"""
    SELECT source_path, '{name}' AS column_name, count(*) AS record_count,
        count(*) FILTER (is_blank) AS blank_count,
        count(*) FILTER (is_lost) AS unreadable_count,
        min(written) FILTER (is_lost) AS example_text
    FROM (
        SELECT source_path, raw.{name} AS written,
            coalesce(trim(written, ' '), '') = '' AS is_blank,
            NOT is_blank AND typed.{name} IS NULL AS is_lost
        FROM csv_flights AS raw
        JOIN {typed_records("csv_flights")} AS typed USING (source_path, line_no)
    )
    GROUP BY source_path
    """ for name in ("fl_date", *MEASURE_COLUMNS))


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column per flight year."""
    return quality.column_profile(read_extract(spark, data_dir, "history_flights"))


HISTORY_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT year(fl_date)::INT AS fl_year, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
        min(number) FILTER (isfinite(number)) AS min_value,
        max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT *, {name if name in MEASURE_COLUMNS else "NULL"}::DOUBLE AS number FROM history_flights)
    GROUP BY fl_year
    """ for name in FLIGHT_COLUMNS)


def history_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split history into valid and invalid flights and return the invalid ones with failure reasons."""
    workspace = Workspace(spark, data_dir)
    quarantine = workspace.table("unsound_flights")
    quality.validate_and_quarantine(
        workspace.extract("history_flights"),
        workspace.table("sound_flights"),
        quarantine,
    )
    return spark.table(quarantine)


HISTORY_RULE_QUARANTINE_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN fl_date IS NULL OR NOT ({HAS_CODES}) THEN 'missing_key' END,
    CASE WHEN NOT regexp_full_match(op_unique_carrier, '[A-Z0-9]+')
        OR NOT regexp_full_match(origin, '[A-Z0-9]+')
        OR NOT regexp_full_match(dest, '[A-Z0-9]+') THEN 'odd_code' END,
    CASE WHEN origin = dest THEN 'same_airport' END,
    CASE WHEN NOT isfinite(dep_delay) OR NOT isfinite(arr_delay) THEN 'bad_delay' END,
    CASE WHEN cancelled NOT IN (0, 1) THEN 'bad_flag' END
) AS reasons
FROM history_flights
WHERE reasons <> ''
"""


def carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in each airline's flight history."""
    return quality.reporting_gaps(read_extract(spark, data_dir, "history_flights"))


CARRIER_REPORTING_GAPS_SQL = """
SELECT op_unique_carrier, fl_date + 1 AS gap_start, next_day - 1 AS gap_end,
    (next_day - fl_date - 1)::INT AS missing_days
FROM (
    SELECT *, lead(fl_date) OVER (PARTITION BY op_unique_carrier ORDER BY fl_date) AS next_day
    FROM history_flights WHERE op_unique_carrier IS NOT NULL
)
WHERE missing_days >= 3
"""


def history_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in history that are missing, appear duplicated or have anomalous row counts."""
    return quality.delivery_faults(read_extract(spark, data_dir, "history_flights"))


HISTORY_DELIVERY_FAULTS_SQL = """
WITH days AS (
    SELECT fl_date, sum(copies)::BIGINT AS total_flights,
        sum(copies - copies % 2) >= 0.9::DOUBLE * total_flights AS is_paired,
        median(total_flights) OVER (PARTITION BY date_trunc('month', fl_date)) AS usual_flights,
        lead(fl_date) OVER (ORDER BY fl_date) AS next_day
    FROM (SELECT *, count(*) AS copies FROM history_flights WHERE fl_date IS NOT NULL GROUP BY ALL)
    GROUP BY fl_date
)
SELECT if(is_paired, 'doubled', if(total_flights < usual_flights, 'low', 'high')) AS finding,
    fl_date AS first_day, fl_date AS last_day, total_flights, usual_flights
FROM days
WHERE is_paired
    OR abs(total_flights - usual_flights) > greatest(usual_flights / 2, 4 * sqrt(usual_flights))
UNION ALL
SELECT 'missing', fl_date + 1, next_day - 1, 0, NULL FROM days WHERE next_day > fl_date + 1
"""


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded and lowercase codes in history with their normalised forms."""
    return quality.code_variants(read_extract(spark, data_dir, "history_flights"))


CODE_SPELLING_VARIANTS_SQL = f"""
WITH codes AS (
    SELECT kind, code, count(*) AS mentions,
        translate(trim(code, ' ' || chr(160)), '{ascii_lowercase}', '{ascii_uppercase}')
            AS tidy_code
    FROM (
        SELECT 'airline' AS kind, op_unique_carrier AS code FROM history_flights
        UNION ALL SELECT 'airport', unnest([origin, dest]) FROM history_flights
    )
    GROUP BY kind, code
)
SELECT codes.*, coalesce(tidy.mentions, 0) AS tidy_mentions
FROM codes LEFT JOIN codes AS tidy ON tidy.kind = codes.kind AND tidy.code = codes.tidy_code
WHERE codes.code <> codes.tidy_code
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and message lateness per topic partition."""
    return topic_health.audit_offsets(read_extract(spark, data_dir, "live_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT msg_partition, count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gap_count,
    count(*) FILTER (lateness > 0) AS late_messages, max(lateness) AS max_lateness_seconds
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier - 1 AS skipped,
        (epoch_us(max(msg_ts) OVER earlier) - epoch_us(msg_ts)) / 1e6 AS lateness
    FROM live_messages
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
"""


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing message field names and types with the declared schema."""
    return topic_health.field_drift(read_extract(spark, data_dir, "live_messages"))


MESSAGE_FIELD_DRIFT_SQL = f"""
WITH fields AS (
    SELECT msg_ts, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM {PARSED_MESSAGES}
),
seen AS (
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
    FROM fields GROUP BY ALL
)
SELECT *,
    field_name IN ('FL_DATE', 'OP_UNIQUE_CARRIER', 'ORIGIN', 'DEST')
        AND json_type IN ('string', 'null')
    OR field_name IN ('DEP_DELAY', 'ARR_DELAY', 'CANCELLED')
        AND json_type IN ('number', 'null') AS is_declared
FROM seen
"""
