"""Validate and load an upload tree whose files vary in layout and quality.

These jobs operate on numbered lines (file_path, line_no, line_text) from ``sources.text_tree``, so
that each file is parsed using its own header. A file's header is its first line.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.errors import NoCsvFilesError, UnusableHeaderError
from delaylake.functions.csv_text import (
    parse_header_names,
    is_blank,
    split_fields,
    top_folder,
    cast_flight_columns,
    unquote,
)
from delaylake.operators.frames import create_df_from_records
from delaylake.operators.lookup import Lookup
from delaylake.plans import yearly
from delaylake.schema import FLIGHT_COLUMNS, FLIGHT_NUMBER
from delaylake.sources.csv_tree import CSV_SUFFIX, csv_files
from delaylake.sources.text_tree import read_lines
from delaylake.tables import catalog, history
from delaylake.tables.scratch import snapshot_with_metrics

log = logging.getLogger(__name__)

_FIELDS = (*FLIGHT_COLUMNS, FLIGHT_NUMBER)
_OUTCOME_SCHEMA = (
    StructType().add("year", "integer").add("status", "string").add("cause", "string")
)


def build_file_inventory(
    lines: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Return line counts and size per file, to detect unexpected or empty files before a load.

    An optional listing from ``list_files`` adds files with no lines, as well as files hidden from
    Spark, which get null counts. Raises NoCsvFilesError if there are no CSV files.
    """
    has_text = ~is_blank(F.col("line_text"))
    header_has_text = F.min("line_no").eqNullSafe(
        F.min(F.when(has_text, F.col("line_no")))
    )
    file_stats = lines.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        (F.count_if(has_text) - header_has_text.cast("int")).alias("data_lines"),
        F.sum(F.octet_length("line_text")).alias("text_bytes"),
    )
    if listing is not None:
        default_count = F.when(~F.col("is_hidden"), 0)
        counts = {
            name: F.coalesce(name, default_count) for name in file_stats.columns[1:]
        }
        file_stats = listing.join(file_stats, "file_path", "left").withColumns(counts)
    inventory, metrics = snapshot_with_metrics(
        file_stats.select(
            "file_path",
            top_folder(F.col("file_path")).alias("top_folder"),
            F.col("file_path").endswith(CSV_SUFFIX).alias("is_csv"),
            "line_count",
            "data_lines",
            "text_bytes",
        ),
        any_csv=F.max("is_csv"),
    )
    if not metrics["any_csv"]:
        raise NoCsvFilesError(f"the upload holds no {CSV_SUFFIX} file")
    return inventory


class Upload:
    """Validates and loads the CSV files in an upload, given its numbered lines."""

    def __init__(self, lines: DataFrame, last_header_line: int | None = None):
        self._spark = lines.sparkSession
        self._lines = lines.filter(F.col("file_path").endswith(CSV_SUFFIX))
        self._last_header_line = last_header_line

    @classmethod
    def from_tree(cls, spark: SparkSession, folder: str) -> "Upload":
        """Read an upload from a folder. Fails if it has no CSV files or Spark cannot read one."""
        csv_files(spark, folder)
        return cls(read_lines(spark, folder), last_header_line=1)

    def audit_headers(self) -> DataFrame:
        """Report each file's header and field count problems that would fail or corrupt a load."""
        field_counts = self._data_lines.select(
            "file_path",
            "field_count",
            F.size(split_fields(F.col("line_text"))).alias("fields"),
        )
        ragged_counts = field_counts.groupBy("file_path").agg(
            F.count_if(F.col("fields") != F.col("field_count")).alias("ragged_lines")
        )
        return self._headers.rows.join(ragged_counts, "file_path", "left").select(
            "file_path",
            "field_count",
            "missing_columns",
            "repeated_columns",
            "in_usual_order",
            F.coalesce("ragged_lines", F.lit(0)).alias("ragged_lines"),
        )

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their missing and duplicate flight columns."""
        rejected = self._headers.rows.filter(~F.col("is_usable"))
        return rejected.select("file_path", "missing_columns", "repeated_columns")

    def records(self) -> DataFrame:
        """Return every data line as a record of string fields with source_path and line_no.

        Raises UnusableHeaderError on any invalid header, or NoCsvFilesError if no CSV files exist.
        """
        _require_valid_headers(
            *self._headers.rows.agg(*_header_check_aggregates()).first(),
            place="the upload",
        )
        parsed = self._split_lines.withColumnRenamed("file_path", "source_path")
        return parsed.select("source_path", "line_no", *_FIELDS)

    def load_strictly(
        self, table: str, quarantine_table: str, rejected_table: str
    ) -> None:
        """Overwrite history with the valid lines of valid files, keeping file path and line number.

        Lines with the wrong number of fields and repeated headers go to the quarantine table. Files
        skipped because of an invalid header are listed in ``rejected_table``. Each table is written
        directly from a scan of the lines.
        """
        reason = F.when(F.col("is_ragged"), "field_count").when(
            F.col("fl_date").rlike(r"(?i)^fl_date\z"), "repeated_header"
        )
        validated = self._split_lines.withColumn("reason", reason)
        quarantined = validated.filter("reason IS NOT NULL")
        accepted = validated.filter("reason IS NULL").select(
            "file_path", "line_no", *cast_flight_columns()
        )
        catalog.replace_table(self.refused_files(), rejected_table)
        catalog.replace_table(
            quarantined.select("file_path", "line_no", "reason", "line_text"),
            quarantine_table,
        )
        flights = history.add_partition_columns(
            accepted, history.extract_load_unit("file_path")
        )
        history.replace_all_partitioned(flights, table)
        log.info(
            "refused %d files; see %s", self.refused_files().count(), rejected_table
        )

    def load_years(
        self,
        table: str,
        years: Sequence[int] = yearly.HISTORY_YEARS,
        mode: yearly.LoadMode = yearly.LoadMode.REPLACE,
    ) -> list[yearly.YearLoadResult]:
        """Load each year folder in full. Any invalid header fails that entire year."""
        header_checks = {
            row.load_year: row[1:] for row in self._check_years(years).collect()
        }
        checksums = yearly.compute_year_checksums(
            self._lines, "file_path", self._lines.columns
        )
        records = self._split_lines

        def read_year(year: int) -> yearly.YearSource:
            _require_valid_headers(
                *header_checks.get(year, (0, 0, None)), place=f"{year}/"
            )
            in_folder = F.col("file_path").startswith(f"{year}/")
            return yearly.YearSource(checksums[year], partial(records.where, in_folder))

        return yearly.load_years(self._spark, read_year, table, years, mode)

    def year_report(
        self, results: Sequence[yearly.YearLoadResult], table: str
    ) -> DataFrame:
        """Report the status, cause, CSV file count and stored row count for each year of a load."""
        statuses = create_df_from_records(
            self._spark, [asdict(r) for r in results], _OUTCOME_SCHEMA
        )
        statuses = statuses.withColumnRenamed("year", "load_year")
        file_counts = self._check_years([r.year for r in results]).select(
            "load_year", "csv_files"
        )
        by_year = history.read_with_years(self._spark, table).groupBy("load_year")
        row_counts = by_year.agg(F.count("*").alias("rows_loaded"))
        return (
            statuses.join(file_counts, "load_year", "left")
            .join(row_counts, "load_year", "left")
            .fillna(0)
        )

    @cached_property
    def _headers(self) -> Lookup:
        """Header metadata with one row per file, computed once and materialized."""
        first_lines = self._lines.groupBy("file_path").agg(
            F.min("line_no").alias("line_no")
        )
        # This upper bound lets the header scan skip nearly all data lines.
        last_header_line = (
            self._last_header_line or first_lines.agg(F.max("line_no")).first()[0]
        )
        headers = (
            self._lines.filter(F.col("line_no") <= F.lit(last_header_line))
            .groupBy("file_path")
            .agg(F.min("line_no"), F.min_by("line_text", "line_no"))
            .toDF("file_path", "header_line", "text")
        )
        parsed_headers = headers.withColumn("names", parse_header_names(F.col("text")))
        required = F.lit(list(FLIGHT_COLUMNS))

        def is_duplicate(name: Column) -> Column:
            return F.size("names") - F.size(F.array_remove("names", name)) > 1

        missing = F.array_join(F.array_except(required, "names"), ",")
        duplicates = F.array_join(F.filter(required, is_duplicate), ",")
        present = F.filter("names", lambda name: F.array_contains(required, name))
        indexes = (
            F.expr(f"int(array_position(names, '{n}')) - 1 AS {n}_place")
            for n in _FIELDS
        )
        return Lookup.store(
            parsed_headers.select(
                "file_path",
                "header_line",
                F.size("names").alias("field_count"),
                missing.alias("missing_columns"),
                duplicates.alias("repeated_columns"),
                (present == required).alias("in_usual_order"),
                (F.sort_array(present) == F.sort_array(required)).alias("is_usable"),
                *indexes,
            )
        )

    @cached_property
    def _data_lines(self) -> DataFrame:
        """Non-blank lines after the header, joined to their file's header metadata."""
        lines = self._lines.filter(~is_blank(F.col("line_text")))
        with_headers = self._headers.joined_to(lines, ["file_path"], salt="line_no")
        return with_headers.filter("line_no > header_line")

    @cached_property
    def _split_lines(self) -> DataFrame:
        """Data lines of valid files, parsed into named columns. Missing fields are null."""
        lines = self._data_lines.filter("is_usable")
        # Spark does not push filters below a generator, so each line is split only once.
        fields = F.explode(F.array(split_fields(F.col("line_text"))))
        return lines.withColumn("fields", fields).select(
            "file_path",
            "line_no",
            "line_text",
            (F.size("fields") != F.col("field_count")).alias("is_ragged"),
            *(
                unquote(F.get("fields", f"{name}_place")).alias(name)
                for name in _FIELDS
            ),
        )

    def _check_years(self, years: Sequence[int]) -> DataFrame:
        load_year = yearly.extract_load_year("file_path", years).alias("load_year")
        return self._headers.rows.groupBy(load_year).agg(*_header_check_aggregates())


def _header_check_aggregates() -> list[Column]:
    """Return header aggregates for the first three arguments of ``_require_valid_headers``."""
    error_message = F.format_string(
        "%s lacks [%s] and repeats [%s]",
        "file_path",
        "missing_columns",
        "repeated_columns",
    )
    return [
        F.count("*").alias("csv_files"),
        F.count_if(~F.col("is_usable")).alias("unusable_files"),
        F.min(F.when(~F.col("is_usable"), error_message)).alias("first_problem"),
    ]


def _require_valid_headers(
    file_count: int, invalid_count: int, first_error: str | None, place: str
) -> None:
    if not file_count:
        raise NoCsvFilesError(f"no {CSV_SUFFIX} file in {place}")
    if invalid_count:
        raise UnusableHeaderError(
            f"{invalid_count} unusable headers in {place}; {first_error}"
        )
