"""Load history with one Spark job per year folder, so that failures are isolated by year."""

import logging
import operator
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.errors import FailedYearsError, NoCsvFilesError, UnknownFolderError
from delaylake.functions.csv_text import top_folder, cast_flight_columns
from delaylake.operators.frames import row_hash
from delaylake.schema import FLIGHT_COLUMNS
from delaylake.sources.csv_tree import csv_files, read_csv_tree
from delaylake.tables import catalog, history
from delaylake.tables.files import SharedPath

log = logging.getLogger(__name__)

HISTORY_YEARS = range(2018, 2026)
MAX_CONCURRENT_YEARS = 8

_YEAR = "[1-9][0-9]{3}"


class YearSource(NamedTuple):
    """A year's raw records. ``name`` is a fingerprint that changes whenever the records do."""

    name: str
    read: Callable[[], DataFrame]


# Returns the source for a year, or raises NoCsvFilesError.
YearReader = Callable[[int], YearSource]


class LoadMode(StrEnum):
    """How to handle a year that may already be loaded.

    REPLACE overwrites its rows with the folder's. RESUME does the same, unless a load with the same
    source fingerprint has already completed. APPEND adds the folder's rows to any existing rows.
    """

    REPLACE = "replace"
    RESUME = "resume"
    APPEND = "append"


class LoadStatus(StrEnum):
    """Final status of one year's load."""

    LOADED = "loaded"
    ALREADY_LOADED = "already loaded"
    MISSING = "missing"
    FAILED = "failed"


@dataclass(frozen=True)
class YearLoadResult:
    """Result of one year's load, with the cause if the year is missing or failed."""

    year: int
    status: LoadStatus
    cause: str = ""


def find_years(spark: SparkSession, base_folder: str) -> list[int]:
    """Return the years that have a folder in ``base_folder``, and log any other entries."""
    names = sorted(child.name for child in SharedPath(spark, base_folder).children())
    years = [name for name in names if re.fullmatch(_YEAR, name)]
    if not years:
        raise NoCsvFilesError(f"no year folder under {base_folder}")
    if skipped := [name for name in names if name not in years]:
        log.warning("left out, as they are no year folders: %s", ", ".join(skipped))
    return list(map(int, years))


def load_year_folders(
    spark: SparkSession,
    base_folder: str,
    table: str,
    years: Iterable[int] | None = None,
    mode: LoadMode = LoadMode.REPLACE,
    read_folder: Callable[[SparkSession, str], DataFrame] = read_csv_tree,
) -> list[YearLoadResult]:
    """Load the CSV files under ``<base_folder>/<year>``, by default for all years found there.

    Each year's source is fingerprinted by its file names, sizes and modification times.
    """

    def read_year(year: int) -> YearSource:
        folder = f"{base_folder}/{year}"
        listing = repr([tuple(file) for file in csv_files(spark, folder)])
        return YearSource(
            sha256(listing.encode()).hexdigest(), partial(read_folder, spark, folder)
        )

    years_to_load = find_years(spark, base_folder) if years is None else years
    return load_years(spark, read_year, table, years_to_load, mode)


def load_years(
    spark: SparkSession,
    read_year: YearReader,
    table: str,
    years: Iterable[int] = HISTORY_YEARS,
    mode: LoadMode = LoadMode.REPLACE,
) -> list[YearLoadResult]:
    """Load the years into the history table, first creating it or evolving its schema if needed.

    A failed year keeps its existing rows, and the other years are still loaded. Years are
    overwritten concurrently, so that the cluster does not idle on each job's straggler tasks.
    Appends to the same table share a staging folder, so they run sequentially.

    A year cannot be overwritten while history has flights for it with an unknown source folder,
    e.g. after ingesting an export. Those rows would survive the overwrite and be double-counted.
    """
    mode = LoadMode(mode)
    for column_name in history.prepare_table(spark, table):
        log.info("added column %s to %s", column_name, table)
    blocked_years = (
        set() if mode is LoadMode.APPEND else history.get_full_load_years(spark, table)
    )

    def try_load_year(year: int) -> YearLoadResult:
        try:
            source = read_year(year)
            if year in blocked_years:
                raise UnknownFolderError(
                    f"{table} has flights of {year} that came without a year folder; reload all "
                    "of history from the tree, or append if the folder holds other flights"
                )
            result = YearLoadResult(year, _load_year(spark, source, table, year, mode))
        except NoCsvFilesError as error:
            result = YearLoadResult(year, LoadStatus.MISSING, str(error))
        except Exception as error:
            result = YearLoadResult(year, LoadStatus.FAILED, str(error))
        level = logging.ERROR if result.status is LoadStatus.FAILED else logging.INFO
        log.log(level, "year %d: %s %s", year, result.status, result.cause)
        return result

    with ThreadPoolExecutor(
        1 if mode is LoadMode.APPEND else MAX_CONCURRENT_YEARS
    ) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        jobs = {
            year: partial(inheritable_thread_target(spark)(try_load_year), year)
            for year in years
        }
        return list(pool.map(operator.call, jobs.values()))


def require_no_failures(results: Iterable[YearLoadResult]) -> None:
    """Raise FailedYearsError if any year failed, listing each failed year and its cause."""
    failures = [
        f"{r.year}: {r.cause}" for r in results if r.status is LoadStatus.FAILED
    ]
    if failures:
        raise FailedYearsError("years not loaded: " + "; ".join(failures))


def make_year_reader(records: DataFrame) -> YearReader:
    """Create a YearReader over parsed CSV records that have a source_path column."""
    checksums = compute_year_checksums(records, "source_path", FLIGHT_COLUMNS)

    def read_year(year: int) -> YearSource:
        if year not in checksums:
            raise NoCsvFilesError(f"no records under {year}/")
        in_folder = F.col("source_path").startswith(f"{year}/")
        return YearSource(checksums[year], partial(records.where, in_folder))

    return read_year


def compute_year_checksums(
    df: DataFrame, path_col: str, columns: Sequence[str]
) -> dict[int, str]:
    """Compute a content checksum per year folder, for use when file metadata is unavailable."""
    checksum = F.sum(F.shiftright(row_hash(columns), 32))
    folders = df.groupBy(top_folder(F.col(path_col)).alias("folder")).agg(
        F.count("*"), checksum
    )
    year_stats = folders.filter(F.col("folder").rlike(rf"^{_YEAR}\z")).collect()
    return {
        int(year): f"{count} rows, checksum {hash_sum}"
        for year, count, hash_sum in year_stats
    }


def extract_load_year(path_col: str, years: Sequence[int] = HISTORY_YEARS) -> Column:
    """Return the path's top-level folder as a year, or null unless it is exactly in ``years``."""
    folder = top_folder(F.col(path_col))
    return F.when(folder.isin([str(year) for year in years]), folder.try_cast("int"))


def _load_year(
    spark: SparkSession, source: YearSource, table: str, year: int, mode: LoadMode
) -> LoadStatus:
    step = f"year-{year}"
    if mode is LoadMode.RESUME and catalog.is_done(spark, table, step, source.name):
        return LoadStatus.ALREADY_LOADED
    write = history.append_to_unit if mode is LoadMode.APPEND else history.replace_unit
    flights = source.read().select(cast_flight_columns())
    catalog.mark_done(spark, table, step, None)
    write(flights, table, str(year))
    catalog.mark_done(spark, table, step, source.name)
    return LoadStatus.LOADED
