"""Airport reports. Each takes a DataFrame of flights.

Flights are pre-aggregated by day, so even the busiest hub's window partition has one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.measures import (
    all_not_null,
    is_finite,
    finite_or_null,
    sum_where,
    totals,
)
from delaylake.operators.correlation import correlate_series
from delaylake.schema import CARRIER, CODE_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS


def traffic_stats(flights: DataFrame) -> DataFrame:
    """Return departures, arrivals, mean delays, cancellation rate and airline count per airport."""
    route_totals = flights.groupBy(*CODE_COLUMNS).agg(*totals(*MEASURE_COLUMNS))
    endpoints = route_totals.select(
        "*", F.posexplode(F.array(*ROUTE_COLUMNS)).alias("end", "airport")
    )
    is_departure = F.col("end") == 0
    is_arrival = F.col("end") == 1

    def avg_where(condition: Column, measure: str) -> Column:
        return F.try_divide(
            sum_where(condition, f"{measure}_sum"),
            sum_where(condition, f"{measure}_count"),
        )

    return (
        endpoints.filter(all_not_null("airport"))
        .groupBy("airport")
        .agg(
            sum_where(is_departure, "total_flights").alias("departures"),
            sum_where(is_arrival, "total_flights").alias("arrivals"),
            avg_where(is_departure, "dep_delay").alias("avg_dep_delay"),
            avg_where(is_arrival, "arr_delay").alias("avg_arr_delay"),
            (avg_where(is_departure, "cancelled") * 100).alias("cancel_pct"),
            F.count_distinct(CARRIER).alias("carriers"),
        )
    )


def rolling_delay(flights: DataFrame, days: int = 28) -> DataFrame:
    """Return daily flight counts per origin, with the count and mean delay over a trailing window."""
    daily_df = (
        flights.filter(all_not_null("origin", "fl_date"))
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("day_flights"),
            F.sum(finite_or_null("dep_delay")).alias("minutes"),
            F.count(finite_or_null("dep_delay")).alias("timed"),
        )
    )
    window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(1 - days, 0)
    )
    flight_count, delay_sum, delay_count = (
        F.sum(c).over(window) for c in ("day_flights", "minutes", "timed")
    )
    return daily_df.select(
        "origin",
        "fl_date",
        "day_flights",
        flight_count.alias(f"flights_{days}d"),
        F.try_divide(delay_sum, delay_count).alias(f"avg_delay_{days}d"),
    )


def disruption_days(
    flights: DataFrame, min_days: int = 30, min_z_score: float = 3
) -> DataFrame:
    """Return the days on which the z-score of an origin's daily mean delay exceeds the threshold."""
    window = Window.partitionBy("origin")
    delay = F.col("avg_dep_delay")
    has_enough_days = F.count("*").over(window) >= min_days
    has_variance = F.min(delay).over(window) < F.max(delay).over(window)
    z_score = F.try_divide(
        delay - F.avg(delay).over(window), F.stddev_samp(delay).over(window)
    )
    scored_df = _daily_departure_delay(flights).withColumn(
        "z_score", F.when(has_enough_days & has_variance, z_score)
    )
    return scored_df.filter(F.col("z_score") > min_z_score)


def delay_correlation(flights: DataFrame, min_shared_days: int = 30) -> DataFrame:
    """Return the correlation of daily mean delays for each airport pair over their shared days."""
    series_df = (
        _daily_departure_delay(flights).drop("departures").toDF("name", "day", "value")
    )
    pairs_df = correlate_series(series_df, min_shared_days)
    return pairs_df.toDF("airport_a", "airport_b", "shared_days", "correlation")


def _daily_departure_delay(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(is_finite("dep_delay") & all_not_null("origin", "fl_date"))
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("departures"), F.avg("dep_delay").alias("avg_dep_delay")
        )
    )
