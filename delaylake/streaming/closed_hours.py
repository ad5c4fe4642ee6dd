"""Hourly airline metrics that are published once and never updated.

Spark's built-in watermark could close the windows, but it silently drops late messages. This job
stores its own watermark alongside the totals of the open hours and routes late messages to a table.
"""

import json
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.measures import (
    metric_aggregates,
    metrics_from_totals,
    merge_totals,
    totals,
)
from delaylake.functions.messages import parse_flights
from delaylake.functions.times import HOUR, to_microseconds, time_bucket_start
from delaylake.operators.frames import cached
from delaylake.schema import CARRIER
from delaylake.streaming import batches, clocks
from delaylake.streaming.batches import MicroBatch, StreamConfig
from delaylake.tables import segments

_KEYS = ["hour_start", CARRIER]
_MEASURES = ("dep_delay", "cancelled")
_INITIAL_WATERMARK = -(2**62)


def start_closing(
    messages: DataFrame,
    table: str,
    run: StreamConfig,
    grace: timedelta = timedelta(hours=2),
    idle_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append an hour's metrics once every partition's watermark reaches its end plus ``grace``.

    A lagging partition keeps hours open, even in batches where it has no messages, until it has
    been idle for idle_after. Each watermark follows the majority of its partition's recent messages
    and ignores future timestamps; see ``streaming.clocks``. Messages for a closed hour go to
    ``<table>_late``. Open-hour totals and partition clocks are stored in ``<table>_open``.
    """
    spark = messages.sparkSession
    flights = parse_flights(messages).drop("msg_value")
    flights = flights.withColumn("hour_start", time_bucket_start("msg_ts", HOUR))
    partial_aggs = totals(*_MEASURES)
    merge_aggs = merge_totals(*_MEASURES)

    def process_batch(batch: MicroBatch) -> None:
        *stale_segments, prev_segment = batch.earlier_segments(_open(table)) or [None]
        prev_state = segments.read(
            batch.spark, _open(table), [prev_segment] if prev_segment else []
        )
        prev_cutoff, partition_clocks = _read_state(prev_state)
        with cached(batch.rows) as batch_df:
            partition_clocks = clocks.advance_clocks(partition_clocks, batch_df)
            watermark = clocks.get_global_watermark(
                partition_clocks, to_microseconds(idle_after)
            )
            cutoff = max(prev_cutoff, _first_open_hour_start(watermark, grace))
            was_closed = _is_before(prev_cutoff)
            is_closed = _is_before(cutoff)
            batch_totals = (
                batch_df.filter(~was_closed).groupBy(_KEYS).agg(*partial_aggs)
            )
            partial_totals = prev_state.select(batch_totals.columns).union(batch_totals)
            with cached(
                partial_totals.groupBy(_KEYS).agg(*merge_aggs)
            ) as merged_totals:
                batch.append(
                    batch_df.filter(was_closed).drop("received_at"), _late(table)
                )
                batch.append(
                    _merge_hourly_metrics(merged_totals.filter(is_closed)),
                    table,
                    "hour_start",
                )
                new_state = _build_state(
                    merged_totals.filter(~is_closed), cutoff, partition_clocks
                )
                segments.write(new_state, _open(table), batch.segment)
        segments.drop(batch.spark, _open(table), stale_segments)

    template_df = flights.groupBy(_KEYS).agg(*partial_aggs)
    segments.create(spark, table, _merge_hourly_metrics(template_df).schema)
    segments.create(spark, _late(table), flights.schema)
    segments.create(
        spark, _open(table), _build_state(template_df, _INITIAL_WATERMARK, {}).schema
    )
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    return batches.start(
        flights.withColumn("received_at", F.current_timestamp()), run, process_batch
    )


def read_account(spark: SparkSession, table: str) -> DataFrame:
    """Return metrics covering all messages, by hour, airline and status (final, open or diverted)."""
    state_segments = segments.list_active(spark, _open(table))[-1:]
    open_metrics = _merge_hourly_metrics(
        segments.read(spark, _open(table), state_segments)
    )
    late_metrics = (
        read_late_messages(spark, table)
        .groupBy(_KEYS)
        .agg(*metric_aggregates(*_MEASURES))
    )
    return (
        segments.read(spark, table)
        .withColumn("status", F.lit("final"))
        .unionByName(open_metrics.withColumn("status", F.lit("open")))
        .unionByName(late_metrics.withColumn("status", F.lit("diverted")))
    )


def read_late_messages(spark: SparkSession, table: str) -> DataFrame:
    """Read the parsed messages that arrived after their hour closed, with partition and offset."""
    return segments.read(spark, _late(table))


def _first_open_hour_start(watermark: int | None, grace: timedelta) -> int:
    """Return the start, in epoch microseconds, of the first hour still open at the watermark."""
    return (
        _INITIAL_WATERMARK
        if watermark is None
        else (watermark - to_microseconds(grace))
        // to_microseconds(HOUR)
        * to_microseconds(HOUR)
    )


def _is_before(epoch_micros: int) -> Column:
    return F.expr(f"unix_micros(hour_start) < {epoch_micros}")


def _merge_hourly_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(_KEYS).agg(*metrics_from_totals(*_MEASURES))


def _build_state(
    totals_df: DataFrame, cutoff: int, partition_clocks: Mapping[int, clocks.Clock]
) -> DataFrame:
    """Add the cutoff and partition clocks to the open-hour totals.

    The latest message's hour is always open, so there is always a row to store them in.
    """
    return totals_df.withColumns(
        {
            "closed_before": F.lit(cutoff).cast("bigint"),
            "clocks": F.lit(json.dumps(partition_clocks)),
        }
    )


def _read_state(state_df: DataFrame) -> tuple[int, dict[int, clocks.Clock]]:
    state_row = state_df.select("closed_before", "clocks").first()
    cutoff, clocks_json = state_row or (_INITIAL_WATERMARK, "{}")
    return cutoff, {
        int(partition): clocks.Clock(*fields)
        for partition, fields in json.loads(clocks_json).items()
    }


def _open(table: str) -> str:
    return f"{table}_open"


def _late(table: str) -> str:
    return f"{table}_late"
