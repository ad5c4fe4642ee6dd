"""Run streaming queries in micro-batches with idempotent writes.

After a failure, Spark replays the unfinished batch with the same batch ID and rows. Every write
here is keyed by that ID or by the rows' own keys, so each message takes effect exactly once.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaylake.errors import TableBusyError
from delaylake.operators.ranges import covering_range_filter
from delaylake.session import session_setting
from delaylake.sources.topics import read_stream_id
from delaylake.tables import keyed, segments

SEGMENTS_BEFORE_COMPACTING = 24


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    The query runs until stopped or, with catch_up, until it has read the data available at startup.
    Each job needs its own checkpoint directory (``progress``) on storage shared by the cluster.

    state_partitions sets an aggregation's state store partition count and is fixed on the first
    run. Each partition costs a task and a file per batch, and the state holds only sums, so a few
    are enough on any cluster. Reading and parsing the messages still use all cores.
    """

    progress: str
    interval: str = "5 seconds"
    catch_up: bool = False
    state_partitions: int = 8


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the name of the segment it owns in each output table."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def spark(self) -> SparkSession:
        """The session that runs the batch."""
        return self.rows.sparkSession

    @property
    def segment(self) -> str:
        """This batch's segment name, which sorts after those of the stream's earlier batches."""
        return segments.format_segment_name(self.stream, self.number)

    def append(
        self,
        rows: DataFrame,
        table: str,
        cluster_by: str | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write this batch's rows to a table and periodically compact earlier segments.

        Compaction bounds the segment count of a long-running stream. It is deferred if another job
        is rewriting the table. This invalidates DataFrames that ``earlier`` returned for the table.
        """
        segments.write(rows, table, self.segment)
        if self.number and self.number % SEGMENTS_BEFORE_COMPACTING == 0:
            options = {"cluster_by": cluster_by, "spare": self.segment, "prune": prune}
            with suppress(TableBusyError):
                segments.compact(self.spark, table, patience_seconds=0, **options)

    def earlier(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read earlier batches' rows from a table that only this stream writes and compacts.

        ``near`` holds the values to look up in the table's clustering column. The result includes
        all matching rows and may include a few others.
        """
        segment_names = self.other_segments(table)
        rows = segments.read(self.spark, table, segment_names)
        return (
            rows.filter(covering_range_filter(near))
            if segment_names and near is not None
            else rows
        )

    def other_segments(self, table: str) -> list[str]:
        """List a table's active segments, including compacted ones, except this batch's own."""
        return [
            name
            for name in segments.list_active(self.spark, table)
            if name != self.segment
        ]

    def earlier_segments(self, table: str) -> list[str]:
        """List the segments that this stream's earlier batches wrote to a table, oldest first."""
        segment_names = segments.list_active(self.spark, table)
        return [
            name
            for name in segment_names
            if name.startswith(self.stream) and name < self.segment
        ]


def start(
    rows: DataFrame,
    run: StreamConfig,
    handle: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle(
            MicroBatch(
                batch_df, read_stream_id(batch_df.sparkSession, run.progress), batch_id
            )
        )

    trigger = (
        {"availableNow": True} if run.catch_up else {"processingTime": run.interval}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", run.progress).start()


def start_aggregating(
    agg_df: DataFrame,
    run: StreamConfig,
    handle: Callable[[MicroBatch], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Like ``start``, for an aggregation. The query keeps the session settings it started with."""
    num_partitions = str(run.state_partitions)
    with session_setting(
        agg_df.sparkSession, "spark.sql.shuffle.partitions", num_partitions
    ):
        return start(agg_df, run, handle, output_mode)


def start_appending(
    rows: DataFrame, table: str, run: StreamConfig, cluster_by: str | None = None
) -> StreamingQuery:
    """Append a stream to a segmented table, creating the table if needed."""
    segments.create(rows.sparkSession, table, rows.schema)
    return start(rows, run, lambda batch: batch.append(batch.rows, table, cluster_by))


def start_upserting(
    agg_df: DataFrame, table: str, keys: Sequence[str], shard: Column, run: StreamConfig
) -> StreamingQuery:
    """Upsert a streaming aggregation grouped by ``keys`` into a keyed table, created if needed."""
    keyed.create(agg_df.sparkSession, table, agg_df.schema)
    return start_aggregating(
        agg_df, run, lambda batch: keyed.upsert(batch.rows, table, keys, shard)
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, raising any failure. An interrupt also stops the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
