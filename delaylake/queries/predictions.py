"""Queries that fit a model to historical flights. Each logs evaluation metrics on the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import predictions
from delaylake.sources.extracts import read_extract

HELD_OUT_FROM = date(2025, 1, 1)


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additive effect of each airline and origin airport on departure delay."""
    return predictions.airline_and_airport_effects(
        read_extract(spark, data_dir, "history_flights")
    )


_BACKFITTING_STEPS = ", ".join(f"""
    carriers_{step + 1} AS MATERIALIZED (
        SELECT op_unique_carrier AS code, count(*) AS departures, avg(excess - effect) AS effect
        FROM timed JOIN origins_{step} ON code = origin GROUP BY op_unique_carrier
    ),
    origins_{step + 1} AS MATERIALIZED (
        SELECT origin AS code, count(*) AS departures, avg(excess - effect) AS effect
        FROM timed JOIN carriers_{step + 1} ON code = op_unique_carrier GROUP BY origin
    )""" for step in range(10))

CARRIER_AIRPORT_EFFECTS_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT op_unique_carrier, origin, dep_delay - avg(dep_delay) OVER () AS excess
    FROM history_flights
    WHERE isfinite(dep_delay) AND op_unique_carrier IS NOT NULL AND origin IS NOT NULL
),
origins_0 AS (SELECT DISTINCT origin AS code, 0 AS effect FROM timed),
{_BACKFITTING_STEPS}
SELECT 'carrier' AS factor, code, departures, effect AS effect_minutes FROM carriers_10
UNION ALL
SELECT 'origin', code, departures, effect FROM origins_10
"""


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each held-out flight at departure time."""
    flights = read_extract(spark, data_dir, "history_flights")
    return predictions.try_arrival_model(flights, HELD_OUT_FROM).predictions


def late_departure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out flight departs at least 15 minutes late."""
    flights = read_extract(spark, data_dir, "history_flights")
    return predictions.try_late_departure_model(flights, HELD_OUT_FROM).predictions


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each held-out flight."""
    flights = read_extract(spark, data_dir, "history_flights")
    return predictions.try_cancellation_model(flights, HELD_OUT_FROM).predictions


def airline_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual mean departure delay per airline and month of the held-out year."""
    flights = read_extract(spark, data_dir, "history_flights")
    return predictions.evaluate_monthly_forecast(
        flights, HELD_OUT_FROM.year
    ).predictions
