"""Live ingestion with per-batch throughput and lag monitoring."""

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from delaylake.functions.messages import parse_flights
from delaylake.operators.frames import cached, create_df_from_records
from delaylake.sources.topics import Topic
from delaylake.streaming import batches
from delaylake.streaming.batches import MicroBatch, StreamConfig
from delaylake.tables import live, segments

log = logging.getLogger(__name__)

_BATCH_METRICS_SCHEMA = (
    StructType()
    .add("stream", "string")
    .add("batch_id", "long")
    .add("stored_at", "timestamp")
    .add("messages", "long")
    .add("messages_so_far", "long")
    .add("backlog", "long")
    .add("batch_seconds", "double")
    .add("messages_per_second", "double")
    .add("avg_delay_seconds", "double")
    .add("max_delay_seconds", "double")
    .add("is_behind", "boolean")
    .add("warning", "string")
)


def start_monitored_ingest(
    spark: SparkSession,
    topic: Topic,
    live_table: str,
    run: StreamConfig,
    max_lag: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Ingest into the live table and append each batch's metrics to ``<live_table>_lag``.

    ``backlog`` is the number of unread messages. Latency is measured from a message's event time
    until its row is written. The job warns if clearing the backlog would take longer than max_lag,
    or if the newest message of any partition is older than max_lag.
    """
    metrics_table = _lag_table_name(live_table)

    def process_batch(batch: MicroBatch) -> None:
        start_time = time.monotonic()
        with cached(batch.rows) as batch_df:
            batch.append(batch_df, live_table, live.CLUSTER_BY)
            stored_at = datetime.now(UTC)
            batch_seconds = time.monotonic() - start_time
            partition_stats = _collect_latency_by_partition(batch_df, stored_at)
        if not partition_stats:
            return
        message_count = sum(stats.messages for stats in partition_stats)
        prev_count = _get_previous_message_count(batch, metrics_table)
        backlog = max(topic.unread(spark, run.progress, prev_count) - message_count, 0)
        warning = _build_lag_warning(
            partition_stats, backlog * batch_seconds / message_count, max_lag
        )
        if warning:
            log.warning(
                "%s is behind at batch %d: %s", live_table, batch.number, warning
            )
        metrics = {
            "stream": batch.stream,
            "batch_id": batch.number,
            "stored_at": stored_at,
            "messages": message_count,
            "messages_so_far": prev_count + message_count,
            "backlog": backlog,
            "batch_seconds": batch_seconds,
            "messages_per_second": message_count / batch_seconds,
            "avg_delay_seconds": sum(stats.total for stats in partition_stats)
            / message_count,
            "max_delay_seconds": max(stats.longest for stats in partition_stats),
            "is_behind": bool(warning),
            "warning": warning,
        }
        batch.append(
            create_df_from_records(batch.spark, [metrics], _BATCH_METRICS_SCHEMA),
            metrics_table,
        )

    live.create(spark, live_table)
    segments.create(spark, metrics_table, _BATCH_METRICS_SCHEMA)
    return batches.start(
        live.as_rows(parse_flights(topic.stream(spark, run.progress))),
        run,
        process_batch,
    )


def read_batch_metrics(spark: SparkSession, live_table: str) -> DataFrame:
    """Return one row per ingested batch with its throughput, backlog, latency and any warning."""
    return segments.read(spark, _lag_table_name(live_table)).drop("stream")


def _collect_latency_by_partition(df: DataFrame, stored_at: datetime) -> list[Row]:
    latency = stored_at.timestamp() - F.col("ingest_ts").cast("double")
    partition_stats = df.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.sum(latency).alias("total"),
        F.min(latency).alias("shortest"),
        F.max(latency).alias("longest"),
    )
    return partition_stats.collect()


def _get_previous_message_count(batch: MicroBatch, metrics_table: str) -> int:
    stream_metrics = batch.earlier(metrics_table).filter(
        F.col("stream") == batch.stream
    )
    latest_row = (
        stream_metrics.select("messages_so_far")
        .orderBy(F.desc("messages_so_far"))
        .first()
    )
    return latest_row.messages_so_far if latest_row else 0


def _build_lag_warning(
    partition_stats: Sequence[Row], backlog_seconds: float, max_lag: timedelta
) -> str | None:
    lags = {
        "the backlog needs {:.0f} s more": backlog_seconds,
        "a partition's newest message is {:.0f} s old": max(
            stats.shortest for stats in partition_stats
        ),
    }
    warnings = [
        template.format(lag)
        for template, lag in lags.items()
        if lag > max_lag.total_seconds()
    ]
    return "; ".join(warnings) or None


def _lag_table_name(live_table: str) -> str:
    return f"{live_table}_lag"
