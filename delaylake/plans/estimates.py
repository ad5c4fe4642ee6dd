"""Bounded-size summaries for exploring a history table that is too large to scan for each query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.measures import all_not_null, is_finite
from delaylake.operators.quantiles import approx_quantiles
from delaylake.operators.sampling import stratified_sample
from delaylake.schema import CARRIER, CODE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables import catalog
from delaylake.tables.scratch import snapshot_with_metrics

# 2^14 registers make a sketch of at most about 8 kB with a standard error under 1%.
_SKETCH_BITS = 14


def departure_quantiles(flights: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of departure delay per origin and year."""
    valid_flights = flights.filter(is_finite("dep_delay")).withColumn(
        "fl_year", F.year("fl_date")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = approx_quantiles(
        valid_flights, ["origin", "fl_year"], "dep_delay", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "departures")


def store_route_sketches(flights: DataFrame, sketch_table: str) -> None:
    """Store a HyperLogLog sketch of the routes that each airline flew in each month."""
    route_counts = (
        flights.filter(all_not_null("fl_date", *CODE_COLUMNS))
        .withColumn("route", F.xxhash64(*ROUTE_COLUMNS))
        .groupBy(CARRIER, F.trunc("fl_date", "month").alias("month_start"), "route")
        .count()
    )
    sketches = route_counts.groupBy(CARRIER, "month_start").agg(
        F.sum("count").alias("total_flights"),
        F.hll_sketch_agg("route", _SKETCH_BITS).alias("routes"),
    )
    catalog.replace_table(sketches, sketch_table)


def estimate_distinct_routes(spark: SparkSession, sketch_table: str) -> DataFrame:
    """Estimate each airline's distinct routes per year and overall (null year) from sketches."""
    sketches = catalog.read_latest(
        spark, sketch_table, built_by="the route sketch build"
    )
    return (
        sketches.withColumn("fl_year", F.year("month_start"))
        .groupingSets([[CARRIER, "fl_year"], [CARRIER]], CARRIER, "fl_year")
        .agg(
            F.sum("total_flights").alias("total_flights"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for more than min_share of all flights with a known route.

    Partial aggregation emits one counter per route per task, so a heavy-hitter sketch would save
    little. The counts are therefore exact, although callers only need estimates.
    """
    by_route = flights.filter(all_not_null(*ROUTE_COLUMNS)).groupBy(*ROUTE_COLUMNS)
    counts, metrics = snapshot_with_metrics(
        by_route.agg(F.count("*").alias("approx_flights")),
        flights=F.sum("approx_flights"),
    )
    total_flights = metrics["flights"] or 0
    busy_routes = counts.filter(F.col("approx_flights") > min_share * total_flights)
    return busy_routes.withColumn("all_flights", F.lit(total_flights).cast("bigint"))


def sample_by_airline_and_year(
    flights: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample that includes every airline and year."""
    with_year = flights.withColumn("fl_year", F.year("fl_date"))
    return stratified_sample(with_year, [CARRIER, "fl_year"], one_in, seed).select(
        flights.columns
    )
