"""Small summary tables maintained by streams, so that dashboards need not scan every live row.

Each is a streaming aggregation. Partial aggregation before the shuffle prevents skew from a busy
airline or airport, and the state has one row per table row. Read the tables with
``tables.keyed.read``. Late messages are always counted. For hourly windows that are finalized and
evicted from the state, see ``closed_hours``, which stores late messages separately.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    all_not_null,
    metric_aggregates,
    is_finite,
)
from delaylake.functions.messages import parse_flights
from delaylake.functions.times import HOUR, elapsed, time_bucket_start, utc_day
from delaylake.operators.quantiles import approx_quantiles
from delaylake.schema import CARRIER, CODE_COLUMNS, MEASURE_COLUMNS, POSITION_COLUMNS
from delaylake.streaming import batches
from delaylake.streaming.batches import MicroBatch, StreamConfig, start_upserting
from delaylake.tables import keyed

# Limits the period length so that exponentially growing weights cannot overflow a double.
_HALF_LIVES_PER_PERIOD = 128


def start_airline_totals(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain flight count, mean departure delay, cancellation rate and last event time by airline."""
    airline_metrics = (
        parse_flights(messages)
        .groupBy(CARRIER)
        .agg(
            *metric_aggregates("dep_delay", "cancelled"),
            F.max("msg_ts").alias("last_ts"),
        )
    )
    return start_upserting(airline_metrics, table, [CARRIER], _single_shard(), run)


def start_airline_quantiles(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain approximate p50 and p95 departure delay by airline, using a sketch in the state."""
    valid_flights = parse_flights(messages).filter(is_finite("dep_delay"))
    quantiles = approx_quantiles(
        valid_flights, [CARRIER], "dep_delay", {"p50": 0.5, "p95": 0.95}
    )
    airline_quantiles = quantiles.withColumnRenamed("value_count", "departures")
    return start_upserting(airline_quantiles, table, [CARRIER], _single_shard(), run)


def start_current_delay(
    messages: DataFrame, table: str, run: StreamConfig, half_life: timedelta = HOUR
) -> StreamingQuery:
    """Maintain each airline's mean departure delay, exponentially weighted by ``half_life``.

    Weights are relative to the start of each message's period, which never changes, so the state
    holds plain sums. These are rescaled to the airline's latest period only when writing output.
    """
    period_start = time_bucket_start("msg_ts", half_life * _HALF_LIVES_PER_PERIOD)
    weight = F.pow(2.0, elapsed("period", "msg_ts", half_life))
    period_totals = (
        parse_flights(messages)
        .filter(all_not_null(CARRIER) & is_finite("dep_delay"))
        .withColumn("period", period_start)
        .groupBy(CARRIER, "period")
        .agg(
            F.count("*").alias("departures"),
            F.max("msg_ts").alias("last_ts"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("dep_delay")).alias("minutes"),
        )
    )

    def compute_weighted_delay(totals_df: DataFrame) -> DataFrame:
        latest_period = F.max("period").over(Window.partitionBy(CARRIER))
        decay_df = totals_df.withColumn(
            "fade", F.pow(0.5, elapsed("period", latest_period, half_life))
        )
        return decay_df.groupBy(CARRIER).agg(
            F.sum("departures").alias("departures"),
            F.max("last_ts").alias("last_ts"),
            F.expr("sum(fade * minutes) / sum(fade * weight)").alias("current_delay"),
        )

    def upsert_batch(batch: MicroBatch) -> None:
        keyed.upsert(
            compute_weighted_delay(batch.rows), table, [CARRIER], _single_shard()
        )

    keyed.create(
        messages.sparkSession, table, compute_weighted_delay(period_totals).schema
    )
    return batches.start_aggregating(period_totals, run, upsert_batch, "complete")


def start_airline_hours(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain flights, cancellations and mean departure delay by airline and UTC event hour."""
    hourly_metrics = (
        parse_flights(messages)
        .groupBy(F.window("msg_ts", "1 hour"), CARRIER)
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
            F.avg("dep_delay").alias("avg_dep_delay"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    return start_upserting(
        hourly_metrics, table, ["hour_start", CARRIER], utc_day("hour_start"), run
    )


def start_airport_windows(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain total and late departures by origin in one-hour windows sliding every 15 minutes."""
    window_metrics = (
        parse_flights(messages)
        .filter(all_not_null("origin"))
        .groupBy(F.window("msg_ts", "60 minutes", "15 minutes"), "origin")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(F.col("dep_delay") >= LATE_THRESHOLD_MINUTES).alias(
                "late_departures"
            ),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return start_upserting(
        window_metrics, table, ["window_start", "origin"], utc_day("window_start"), run
    )


def start_flight_days(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain metrics by airline and flight date. A late report updates only its flight date."""
    daily_metrics = (
        parse_flights(messages)
        .filter(all_not_null("fl_date"))
        .groupBy("fl_date", CARRIER)
        .agg(
            *metric_aggregates("dep_delay", "cancelled"),
            F.count_if(utc_day("msg_ts") > F.col("fl_date")).alias("late_reports"),
        )
        .select(
            "fl_date",
            CARRIER,
            "total_flights",
            "late_reports",
            "avg_dep_delay",
            "cancel_pct",
        )
    )
    return start_upserting(
        daily_metrics, table, ["fl_date", CARRIER], F.col("fl_date"), run
    )


def start_route_status(
    messages: DataFrame, table: str, run: StreamConfig, shards: int = 8
) -> StreamingQuery:
    """Maintain the latest report per airline and route, by event time, then partition and offset.

    The number of shards must stay the same for the life of the table.
    """
    report = F.struct("msg_ts", *POSITION_COLUMNS, "fl_date", *MEASURE_COLUMNS)
    latest_reports = (
        parse_flights(messages)
        .filter(all_not_null(*CODE_COLUMNS))
        .groupBy(*CODE_COLUMNS)
        .agg(F.max(report).alias("latest"))
        .select(*CODE_COLUMNS, "latest.*")
        .drop(*POSITION_COLUMNS)
    )
    return start_upserting(
        latest_reports, table, CODE_COLUMNS, keyed.hash_shard(CODE_COLUMNS, shards), run
    )


def _single_shard() -> Column:
    """Return a constant shard key, as tables with one row per airline are too small to split."""
    return F.lit("all")
