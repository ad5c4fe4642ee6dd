"""Sessionize each airport's long delays and cancellations into disruption episodes.

Spark's session windows would need a watermark that drops late messages, and would send all of a
hub's messages to one task. Instead, the stream aggregates into time slots of length ``SESSION_GAP``.
All messages in a slot belong to one episode, so reading only has to merge adjacent slots.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.measures import all_not_null
from delaylake.functions.messages import parse_flights
from delaylake.functions.times import elapsed, time_bucket_start, utc_day
from delaylake.streaming.batches import StreamConfig, start_upserting
from delaylake.tables import keyed

SESSION_GAP = timedelta(minutes=30)
LONG_DELAY_MINUTES = 60


def start_tracking(
    messages: DataFrame, slot_table: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain the disruption counts by origin and time slot that ``read_episodes`` reads."""
    is_cancelled = F.col("cancelled") == 1
    is_disrupted = (F.col("dep_delay") >= LONG_DELAY_MINUTES) | is_cancelled
    slot_metrics = (
        parse_flights(messages)
        .filter(all_not_null("origin") & is_disrupted)
        .groupBy("origin", time_bucket_start("msg_ts", SESSION_GAP).alias("slot"))
        .agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("troubled_flights"),
            F.count_if(is_cancelled).alias("cancelled_flights"),
        )
    )
    return start_upserting(
        slot_metrics, slot_table, ["origin", "slot"], utc_day("slot"), run
    )


def read_episodes(spark: SparkSession, slot_table: str) -> DataFrame:
    """Return all episodes so far, including ongoing ones. A late message can merge two episodes."""
    origin_window = Window.partitionBy("origin").orderBy("slot")
    is_within_gap = (
        elapsed(F.lag("last_ts").over(origin_window), "first_ts", SESSION_GAP) <= 1
    )
    return (
        keyed.read(spark, slot_table)
        .withColumn("begins", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("episode", F.sum("begins").over(origin_window))
        .groupBy("origin", "episode")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("troubled_flights").alias("troubled_flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
        )
        .drop("episode")
    )
