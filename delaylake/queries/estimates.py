"""Approximate and sampling queries; the tests verify their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import estimates
from delaylake.queries.workspace import Workspace
from delaylake.sources.extracts import read_extract


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of departure delay per airport and year."""
    return estimates.departure_quantiles(
        read_extract(spark, data_dir, "history_flights")
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate each airline's distinct routes per year and overall."""
    workspace = Workspace(spark, data_dir)
    estimates.store_route_sketches(
        workspace.extract("history_flights"), workspace.table("route_sketches")
    )
    return estimates.estimate_distinct_routes(spark, workspace.table("route_sketches"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for more than 0.2% of all flights."""
    return estimates.busiest_routes(read_extract(spark, data_dir, "history_flights"))


APPROX_BUSIEST_ROUTES_SQL = """
SELECT origin, dest, count(*) AS approx_flights, (sum(count(*)) OVER ())::BIGINT AS all_flights
FROM history_flights
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
QUALIFY approx_flights * 500 > all_flights
"""


def history_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 5% stratified sample of history covering every airline and year."""
    flights = read_extract(spark, data_dir, "history_flights")
    return estimates.sample_by_airline_and_year(flights, seed=seed)
