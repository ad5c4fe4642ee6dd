"""Reports on routes (directed origin-dest pairs). Each takes a DataFrame of flights.

``min_flights`` filters out low-volume routes: a route's flight count must exceed it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    REGULAR_ROUTE_FLIGHTS,
    all_not_null,
    metric_aggregates,
    is_finite,
    finite_or_null,
    metrics_from_totals,
)
from delaylake.functions.times import month_index
from delaylake.operators.kmeans import refine_clusters
from delaylake.operators.quantiles import distributed_ntile, exact_percentiles
from delaylake.schema import CARRIER, CODE_COLUMNS, MEASURE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables.scratch import snapshot

_ARRIVAL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_delay": 1.0}


def quality(flights: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS) -> DataFrame:
    """Return each route's flight count, mean delays and cancellation rate."""
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(*metric_aggregates(*MEASURE_COLUMNS))
    return routes.filter(F.col("total_flights") > min_flights)


def quality_from_aggregates(
    aggregates: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Compute the same metrics as ``quality`` from pre-aggregated sums and counts."""
    routes = aggregates.groupBy(*ROUTE_COLUMNS).agg(
        *metrics_from_totals(*MEASURE_COLUMNS)
    )
    return routes.filter(F.col("total_flights") > min_flights)


def arrival_percentiles(
    flights: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Return exact arrival delay percentiles per route, exposing the tail that a mean hides."""
    valid_flights = flights.filter(is_finite("arr_delay"))
    routes = exact_percentiles(
        valid_flights, ROUTE_COLUMNS, "arr_delay", _ARRIVAL_QUANTILES, above=min_flights
    )
    return routes.withColumnRenamed("value_count", "arrivals")


def worst_per_airline(
    flights: DataFrame, top: int = 3, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Return each airline's routes with the highest mean departure delay."""
    rank_window = Window.partitionBy(CARRIER).orderBy(
        F.desc("avg_dep_delay"), *ROUTE_COLUMNS
    )
    return (
        flights.groupBy(*CODE_COLUMNS)
        .agg(*metric_aggregates("dep_delay"))
        .filter(F.col("total_flights") > min_flights)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(CARRIER, "place", *ROUTE_COLUMNS, "total_flights", "avg_dep_delay")
    )


def carrier_comparison(
    flights: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Return each airline's share and arrival delay rank (1 is best) on multi-airline routes."""
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    route_arrivals = F.sum("arrivals").over(route_window)
    return (
        flights.filter(is_finite("arr_delay") & all_not_null(*CODE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS, CARRIER)
        .agg(F.count("*").alias("arrivals"), F.avg("arr_delay").alias("avg_arr_delay"))
        .select(
            *ROUTE_COLUMNS,
            CARRIER,
            "arrivals",
            (100 * F.col("arrivals") / route_arrivals).alias("share_pct"),
            "avg_arr_delay",
            F.rank().over(route_window.orderBy("avg_arr_delay")).alias("place"),
            (
                (route_arrivals > min_flights) & (F.count("*").over(route_window) > 1)
            ).alias("is_contested"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )


def chronic_spells(
    flights: DataFrame, min_months: int = 3, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Find streaks of at least min_months months in which a route departed late on average."""
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    monthly_totals = (
        flights.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS, F.trunc("fl_date", "month").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            F.count(finite_or_null("dep_delay")).alias("timed"),
            F.sum(finite_or_null("dep_delay")).alias("minutes"),
        )
        .withColumn("route_flights", F.sum("flights").over(route_window))
    )
    is_late = F.try_divide("minutes", "timed") >= LATE_THRESHOLD_MINUTES
    late_months = monthly_totals.filter(
        (F.col("route_flights") > min_flights) & all_not_null("month") & is_late
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = month_index("month") - F.row_number().over(
        route_window.orderBy("month")
    )
    return (
        late_months.withColumn("spell", streak_id)
        .groupBy(*ROUTE_COLUMNS, "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("timed").alias("departures"),
            (F.sum("minutes") / F.sum("timed")).alias("avg_dep_delay"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("spell")
    )


def profile_clusters(
    flights: DataFrame, kinds: int = 5, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Group routes into ``kinds`` k-means clusters by their mean delays and cancellation rate.

    Clusters are initialized from equal-sized buckets of departure delay, so no seed is needed.
    """
    features = ["avg_dep_delay", "avg_arr_delay", "cancel_pct"]
    routes = quality(flights, min_flights).select(
        *ROUTE_COLUMNS, *(finite_or_null(f).alias(f) for f in features)
    )
    profiles = snapshot(routes.filter(all_not_null(*features)))
    initial_clusters = distributed_ntile(
        profiles, ["avg_dep_delay", *ROUTE_COLUMNS], kinds, "cluster_id"
    )
    return refine_clusters(snapshot(initial_clusters), features, "cluster_id")
