"""Airline comparison reports. Each takes a DataFrame of flights.

Window functions run over aggregates, such as monthly airline metrics, never over individual flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    all_not_null,
    metric_aggregates,
    is_finite,
    metrics_from_totals,
    totals,
)
from delaylake.functions.times import month_index
from delaylake.schema import CARRIER, CODE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables.scratch import snapshot_with_metrics

# Departure delay bands and their exclusive upper bounds in minutes.
DELAY_BANDS = {
    "early": 0,
    "on_time": 15,
    "late_15": 60,
    "late_60": 180,
    "late_180": float("inf"),
}


def performance(flights: DataFrame) -> DataFrame:
    """Return the flight count, mean departure delay and cancellation rate for each airline."""
    return flights.groupBy(CARRIER).agg(*metric_aggregates("dep_delay", "cancelled"))


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Return monthly metrics per airline, with the mean delay one month and one year earlier."""
    monthly_df = (
        flights.filter(all_not_null("fl_date"))
        .groupBy(CARRIER, F.trunc("fl_date", "month").alias("month_start"))
        .agg(*metric_aggregates("dep_delay", "cancelled"))
        .withColumn("month", month_index("month_start"))
    )

    def lagged_delay(lag_months: int) -> Column:
        window = Window.partitionBy(CARRIER).orderBy("month")
        return F.first("avg_dep_delay").over(
            window.rangeBetween(-lag_months, -lag_months)
        )

    lag_cols = {
        "prev_month_delay": lagged_delay(1),
        "prev_year_delay": lagged_delay(12),
    }
    return monthly_df.withColumns(lag_cols).drop("month")


def subtotals(flights: DataFrame) -> DataFrame:
    """Cube metrics by year, airline and origin, with flags to distinguish subtotals from nulls."""
    flags = {"by_year": "fl_year", "by_carrier": CARRIER, "by_origin": "origin"}
    # Pre-aggregate to the finest grain so the cube does not expand every flight into eight rows.
    base_totals = flights.groupBy(
        F.year("fl_date").alias("fl_year"), CARRIER, "origin"
    ).agg(*totals("dep_delay", "cancelled"))
    cube_df = base_totals.cube(*flags.values()).agg(
        *((F.grouping(name) == 0).alias(flag) for flag, name in flags.items()),
        *metrics_from_totals("dep_delay", "cancelled"),
    )
    return cube_df.select(
        *flags, *flags.values(), "total_flights", "avg_dep_delay", "cancel_pct"
    )


def delay_bands(flights: DataFrame) -> DataFrame:
    """Return flight counts by departure delay band and the on-time rate per airline and year."""
    band_names = ["cancelled_flights", "unknown_flights", *DELAY_BANDS]
    is_unknown = F.isnull("dep_delay") | ~is_finite("dep_delay")
    band = F.when(F.col("cancelled") == 1, 0).when(is_unknown, 1)
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(F.col("dep_delay") < upper_bound, band_names.index(name))
    counts = (
        flights.select(CARRIER, F.year("fl_date").alias("fl_year"), band.alias("band"))
        .groupBy(CARRIER, "fl_year")
        .agg(
            *(
                F.count_if(F.col("band") == i).alias(name)
                for i, name in enumerate(band_names)
            )
        )
    )
    on_time_count = F.col("early") + F.col("on_time")
    known_delay_count = sum(map(F.col, DELAY_BANDS))
    return counts.withColumn(
        "on_time_pct", F.try_divide(100 * on_time_count, known_delay_count)
    )


def seasonal_profile(flights: DataFrame) -> DataFrame:
    """Return each airline's metrics by month of year and weekday (Monday is 1) and its mean delay."""
    seasonal_df = (
        flights.filter(all_not_null("fl_date"))
        .groupBy(
            CARRIER,
            F.month("fl_date").alias("month_of_year"),
            (F.weekday("fl_date") + 1).alias("day_of_week"),
        )
        .agg(
            *metric_aggregates("dep_delay", "cancelled"),
            F.sum("dep_delay").alias("minutes"),
            F.count("dep_delay").alias("timed"),
        )
    )
    window = Window.partitionBy(CARRIER)
    carrier_avg_delay = F.try_divide(
        F.sum("minutes").over(window), F.sum("timed").over(window)
    )
    return seasonal_df.withColumn("carrier_avg_delay", carrier_avg_delay).drop(
        "minutes", "timed"
    )


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's mean delay with its competitors' on the same routes and months.

    Competitor totals are the route totals minus the airline's own, which avoids a self-join.
    """
    market_keys = [*ROUTE_COLUMNS, "month"]
    carrier_totals = (
        flights.filter(is_finite("dep_delay") & all_not_null("fl_date", *CODE_COLUMNS))
        .withColumn("month", F.trunc("fl_date", "month"))
        .groupBy(*market_keys, CARRIER)
        .agg(F.count("*").alias("flights"), F.sum("dep_delay").alias("minutes"))
    )

    def competitor_total(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy(*market_keys)) - F.col(col_name)

    return (
        carrier_totals.withColumn(
            "benchmark",
            F.try_divide(competitor_total("minutes"), competitor_total("flights")),
        )
        .filter(all_not_null("benchmark"))
        .groupBy(CARRIER)
        .agg(
            F.sum("flights").alias("compared_flights"),
            (F.sum("minutes") / F.sum("flights")).alias("own_avg_delay"),
            (F.sum(F.expr("benchmark * flights")) / F.sum("flights")).alias(
                "rival_avg_delay"
            ),
        )
    )


def delay_recovery(flights: DataFrame) -> DataFrame:
    """Measure how much delay each airline recovers between a late departure and arrival."""
    dep_delay = F.col("dep_delay")
    arr_delay = F.col("arr_delay")
    slope = F.when(
        F.min(dep_delay) < F.max(dep_delay), F.regr_slope(arr_delay, dep_delay)
    )
    return (
        flights.filter(
            is_finite("dep_delay")
            & is_finite("arr_delay")
            & (dep_delay >= LATE_THRESHOLD_MINUTES)
        )
        .groupBy(CARRIER)
        .agg(
            F.count("*").alias("late_departures"),
            F.count_if(arr_delay < LATE_THRESHOLD_MINUTES).alias("recovered_flights"),
            F.avg(dep_delay - arr_delay).alias("avg_minutes_recovered"),
            slope.alias("slope"),
        )
    )


def network_changes(flights: DataFrame) -> DataFrame:
    """Count the routes each airline opened, retained and closed in each year after the first."""
    routes_df = (
        flights.filter(all_not_null("fl_date", *CODE_COLUMNS))
        .select(*CODE_COLUMNS, F.year("fl_date").alias("fl_year"))
        .distinct()
    )
    year = F.col("fl_year")
    served_prev_year = (
        F.lag(year).over(Window.partitionBy(*CODE_COLUMNS).orderBy(year)) == year - 1
    )
    yearly_df, year_range = snapshot_with_metrics(
        routes_df.withColumn("is_kept", served_prev_year)
        .groupBy(CARRIER, year)
        .agg(F.count("*").alias("routes"), F.count_if("is_kept").alias("kept")),
        first=F.min(year),
        last=F.max(year),
    )
    prev_year_df = yearly_df.selectExpr(
        CARRIER, "fl_year + 1 AS fl_year", "routes AS before"
    )
    return (
        yearly_df.unionByName(prev_year_df, allowMissingColumns=True)
        .fillna(0)
        .filter(
            (year > F.lit(year_range["first"])) & (year <= F.lit(year_range["last"]))
        )
        .groupBy(CARRIER, year)
        .agg(
            F.sum(F.col("routes") - F.col("kept")).alias("opened_routes"),
            F.sum("kept").alias("kept_routes"),
            F.sum(F.col("before") - F.col("kept")).alias("closed_routes"),
        )
    )
