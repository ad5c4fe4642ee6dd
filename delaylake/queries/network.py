"""Graph queries on the airport and route network in the history table."""

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import network
from delaylake.sources.extracts import read_extract


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each airport in the flight network."""
    return network.airport_importance(read_extract(spark, data_dir, "history_flights"))


_PAGERANK_STEPS = ", ".join(f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT airport, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step}
            WHERE airport NOT IN (SELECT origin FROM routes)
        ) / n) AS score
        FROM scores_0 LEFT JOIN (
            SELECT dest, sum(score * share) AS received
            FROM routes JOIN scores_{step} ON airport = origin GROUP BY dest
        ) ON airport = dest
    )""" for step in range(20))

AIRPORT_PAGERANK_SQL = f"""
WITH routes AS MATERIALIZED (
    SELECT origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM history_flights WHERE origin <> dest GROUP BY origin, dest
),
scores_0 AS MATERIALIZED (
    SELECT airport, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT origin AS airport FROM routes UNION SELECT dest FROM routes)
),
{_PAGERANK_STEPS}
SELECT airport, score FROM scores_20
"""


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each airline's route network per year."""
    return network.airline_components(read_extract(spark, data_dir, "history_flights"))


def airport_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs between each pair of airports over regular routes."""
    return network.fewest_legs(read_extract(spark, data_dir, "history_flights"))


def least_delay_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path with the lowest expected arrival delay from the busiest hub to each airport."""
    return network.least_delayed_ways(read_extract(spark, data_dir, "history_flights"))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into densely connected communities."""
    return network.airport_regions(read_extract(spark, data_dir, "history_flights"))
