"""Queries over the raw lines of an unvalidated upload."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans.uploads import Upload, build_file_inventory
from delaylake.queries.sql_parts import TYPED_FLIGHT_SELECT_LIST, load_year
from delaylake.queries.workspace import Workspace
from delaylake.schema import FLIGHT_COLUMNS
from delaylake.sources.extracts import read_extract
from delaylake.tables import history

_SPLIT_FILES = f"""
split AS (
    SELECT file_path, line_no, line_text,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        regexp_extract_all(
            if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
            '((?:"[^"]*"|[^,"])*),', 1
        ) AS quoted
    FROM landing_lines WHERE file_path LIKE '%.csv'
),
lines AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS fields
    FROM split
),
records AS (FROM lines WHERE NOT is_header AND trim(line_text, ' ') <> ''),
named AS (
    SELECT file_path, [lower(f) FOR f IN fields] AS names, {list(FLIGHT_COLUMNS)} AS required
    FROM lines WHERE is_header
),
headers AS (
    SELECT *,
        [r FOR r IN required IF NOT list_contains(names, r)] AS missing,
        [r FOR r IN required IF len([n FOR n IN names IF n = r]) > 1] AS repeated,
        len(missing) + len(repeated) = 0 AS is_usable
    FROM named
)"""

_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{c}')] AS {c}" for c in FLIGHT_COLUMNS
)


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every uploaded file with its line counts and size."""
    return build_file_inventory(read_extract(spark, data_dir, "landing_lines"))


SOURCE_FILE_INVENTORY_SQL = """
SELECT file_path,
    CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS top_folder,
    file_path LIKE '%.csv' AS is_csv,
    count(*) AS line_count,
    count(*) FILTER (line_no > header_line AND trim(line_text, ' ') <> '') AS data_lines,
    sum(strlen(line_text))::BIGINT AS text_bytes
FROM (SELECT *, min(line_no) OVER (PARTITION BY file_path) AS header_line FROM landing_lines)
GROUP BY file_path
"""


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header problems and field count mismatches for each CSV file."""
    return Upload(read_extract(spark, data_dir, "landing_lines")).audit_headers()


CSV_HEADER_AUDIT_SQL = f"""
WITH {_SPLIT_FILES}
SELECT file_path, len(names)::INT AS field_count,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
    [n FOR n IN names IF list_contains(required, n)] = required AS in_usual_order,
    (
        SELECT count(*) FROM records
        WHERE records.file_path = headers.file_path AND len(fields) <> len(names)
    ) AS ragged_lines
FROM headers
"""


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file using its own header, quarantine invalid files and lines, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    upload = Upload(workspace.extract("landing_lines"))
    upload.load_strictly(
        table, workspace.table("quarantined_lines"), workspace.table("refused_files")
    )
    return history.read(spark, table)


CSV_STRICT_LOAD_SQL = f"""
WITH {_SPLIT_FILES},
texts AS (
    SELECT file_path, line_no, {_FIELDS_BY_NAME}
    FROM records JOIN headers USING (file_path)
    WHERE is_usable AND len(fields) = len(names)
)
SELECT file_path, line_no, {TYPED_FLIGHT_SELECT_LIST} FROM texts WHERE lower(texts.fl_date) <> 'fl_date'
"""


def history_yearly_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload's year folders, isolating failures by year, and return each year's status."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("history_flights")
    upload = Upload(workspace.extract("landing_lines"))
    return upload.year_report(upload.load_years(table), table).drop("cause")


HISTORY_YEARLY_LOAD_STATUS_SQL = f"""
WITH {_SPLIT_FILES},
files AS (
    SELECT {load_year("file_path")} AS load_year, is_usable,
        (SELECT count(*) FROM records WHERE records.file_path = headers.file_path) AS data_lines
    FROM headers
)
SELECT load_year::INT AS load_year,
    CASE bool_and(is_usable) WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'missing' END
        AS status,
    count(is_usable) AS csv_files,
    if(bool_and(is_usable), sum(data_lines), 0)::BIGINT AS rows_loaded
FROM range(2018, 2026) AS years(load_year) LEFT JOIN files USING (load_year)
GROUP BY load_year
"""
