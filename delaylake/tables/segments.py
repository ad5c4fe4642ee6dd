"""Append-only tables in which each append is a named partition, called a segment.

Writing a segment again overwrites it, so retried appends are idempotent. Unlike Spark's file sink,
these tables accept both batch and streaming appends and can be compacted.

A rewrite replaces several segments with one merged segment. It commits by updating a state file in
the table directory: ``read`` skips the merged segment before the commit and the replaced segments
after it. A crash at any point therefore cannot lose or duplicate rows. Streams can keep appending
during a rewrite, and rewrites are serialized by a lease.
"""

import logging
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.errors import RowCountError
from delaylake.tables import catalog
from delaylake.tables.files import AtomicJsonStore, DiskUsage

log = logging.getLogger(__name__)

SEGMENT = "segment"
TARGET_FILE_BYTES = 128 * 2**20
PATIENCE_SECONDS = 900

_REWRITE = "rewrite"


class _RewriteState(NamedTuple):
    """Committed rewrite counts by reason, and replaced segments that a retry could recreate."""

    counts: dict[str, int]
    replaced: list[str]

    @property
    def next_merged(self) -> str:
        return format_segment_name(_REWRITE, sum(self.counts.values()))


@dataclass(frozen=True)
class CompactionResult:
    """File and row counts for a compaction run."""

    files_before: int
    files_after: int
    rows_rewritten: int


def create(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create the table if it does not exist."""
    catalog.create_table(
        spark, table, StructType([*schema]).add(SEGMENT, "string"), [SEGMENT]
    )


def format_segment_name(series: str, number: int) -> str:
    """Format a numbered segment name. Only the latest segment in a series may be written again."""
    return f"{series}-{number:012d}"


def write(rows: DataFrame, table: str, segment: str) -> None:
    """Write rows to the named segment, overwriting it if it exists."""
    catalog.overwrite_partitions(rows.withColumn(SEGMENT, F.lit(segment)), table)


def replace_all(rows: DataFrame, table: str, segment: str) -> None:
    """Create or replace the table, with the rows as its only segment."""
    catalog.replace_table(rows.withColumn(SEGMENT, F.lit(segment)), table, [SEGMENT])


def list_active(spark: SparkSession, table: str) -> list[str]:
    """Return the sorted names of the table's active segments."""
    state = _read_rewrite_state(spark, table)
    return sorted(
        set(_list_stored(spark, table)) - {state.next_merged, *state.replaced}
    )


def read(
    spark: SparkSession, table: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the named segments (default: all active). An unsegmented table is read in full."""
    df = catalog.read_latest(spark, table, built_by="the stream that fills it")
    if SEGMENT not in df.columns:
        return df
    segment = F.col(SEGMENT)
    if names is not None:
        return df.filter(segment.isin(list(names))).drop(SEGMENT)
    state = _read_rewrite_state(spark, table)
    is_uncommitted = segment.startswith(f"{_REWRITE}-") & (segment >= state.next_merged)
    return df.filter(~is_uncommitted & ~segment.isin(state.replaced)).drop(SEGMENT)


@contextmanager
def rewriting(
    spark: SparkSession, table: str, patience_seconds: float = PATIENCE_SECONDS
) -> Iterator[list[str]]:
    """Acquire the table's rewrite lease and yield the names of its active segments."""
    catalog.read_latest(spark, table, built_by="the stream that fills it")
    with (catalog.get_table_location(spark, table) / "_segments/lease").leased(
        patience_seconds
    ):
        catalog.sync_partitions(spark, table)
        active_segments = list_active(spark, table)
        # Drop segments left by an interrupted rewrite or written again after being replaced.
        state = _read_rewrite_state(spark, table)
        drop(
            spark,
            table,
            {state.next_merged, *state.replaced} & set(_list_stored(spark, table)),
        )
        yield active_segments


def rewrite(
    rows: DataFrame,
    table: str,
    replaced: Sequence[str],
    expected_rows: int,
    reason: str,
) -> None:
    """Replace segments with ``rows`` once the write is verified. Call within ``rewriting``."""
    spark = rows.sparkSession
    merged_segment = _read_rewrite_state(spark, table).next_merged
    write(rows, table, merged_segment)
    actual_rows = read(spark, table, [merged_segment]).count()
    if actual_rows != expected_rows:
        drop(spark, table, [merged_segment])
        raise RowCountError(
            f"{reason} of {table} wrote {actual_rows} rows, not {expected_rows}"
        )
    _enter(spark, table, replaced, reason)
    drop(spark, table, replaced)


def count_rewrites(spark: SparkSession, table: str, reason: str | None = None) -> int:
    """Count committed rewrites, optionally filtered by reason."""
    counts = _read_rewrite_state(spark, table).counts
    return sum(counts.values()) if reason is None else counts.get(reason, 0)


def drop(spark: SparkSession, table: str, names: Iterable[str]) -> None:
    """Drop the named segments from the table."""
    catalog.drop_partitions(spark, table, [{SEGMENT: name} for name in names])


def compact(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    cluster_by: str | None = None,
    spare: str | None = None,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    patience_seconds: float = PATIENCE_SECONDS,
) -> CompactionResult:
    """Compact segments with small files to the target file size, excluding the ``spare`` segment.

    Segments whose average file size is at least half the target are skipped, so the cost scales
    with the data appended since the last compaction rather than the table size. ``cluster_by``
    sorts the rows by that column, so filters on it can skip most files and pages. ``prune``
    receives the rows being merged and returns those to retain.
    """
    with rewriting(spark, table, patience_seconds) as active_segments:
        usage = _get_disk_usage(spark, table, active_segments)
        candidates = [
            name
            for name, stats in usage.items()
            if name != spare and stats.bytes < stats.files * target_file_bytes / 2
        ]
        target_files = math.ceil(
            sum(usage[name].bytes for name in candidates) / target_file_bytes
        )
        files_before = sum(stats.files for stats in usage.values())
        if target_files >= sum(usage[name].files for name in candidates):
            return CompactionResult(files_before, files_before, 0)
        # Salt by source file and row index so duplicates and skewed values can span several files.
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = read(spark, table, candidates).withColumn("_place", salt)
        df = prune(df) if prune else df
        row_count = df.count()
        rewrite(
            _repartition_for_write(df, target_files, cluster_by),
            table,
            candidates,
            row_count,
            "compaction",
        )
        result = CompactionResult(files_before, _count_files(spark, table), row_count)
    log.info(
        "compacted %s from %d to %d files",
        table,
        result.files_before,
        result.files_after,
    )
    return result


def _get_disk_usage(
    spark: SparkSession, table: str, names: Iterable[str]
) -> dict[str, DiskUsage]:
    """Return disk usage per segment, accounting for Spark's escaping of directory names."""
    dirs = {
        unquote(child.name): child
        for child in catalog.get_table_location(spark, table).children()
    }
    return {name: dirs[f"{SEGMENT}={name}"].usage() for name in names}


def _repartition_for_write(
    rows: DataFrame, num_files: int, cluster_by: str | None
) -> DataFrame:
    if cluster_by is None:
        return rows.repartition(num_files, "_place").drop("_place")
    partitioned_df = rows.repartitionByRange(num_files, cluster_by, "_place").drop(
        "_place"
    )
    return partitioned_df.sortWithinPartitions(cluster_by)


def _list_stored(spark: SparkSession, table: str) -> list[str]:
    return [partition[SEGMENT] for partition in catalog.list_partitions(spark, table)]


def _count_files(spark: SparkSession, table: str) -> int:
    return len(catalog.read_latest(spark, table).inputFiles())


def _enter(
    spark: SparkSession, table: str, replaced: Sequence[str], reason: str
) -> None:
    """Commit a rewrite. Only the latest previously replaced segment per series needs tracking."""
    state = _read_rewrite_state(spark, table)
    latest_by_series = {
        re.sub(r"-\d{12}$", "-", name): name for name in sorted(state.replaced)
    }
    counts = state.counts | {reason: state.counts.get(reason, 0) + 1}
    _rewrite_state_store(spark, table).write(
        _RewriteState(counts, [*latest_by_series.values(), *replaced])
    )


def _read_rewrite_state(spark: SparkSession, table: str) -> _RewriteState:
    return _RewriteState(*(_rewrite_state_store(spark, table).read() or ({}, [])))


def _rewrite_state_store(spark: SparkSession, table: str) -> AtomicJsonStore:
    return AtomicJsonStore(catalog.get_table_location(spark, table) / "_segments")
