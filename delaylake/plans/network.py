"""The flight network as a graph of airports and routes. Each job takes a DataFrame of flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.measures import (
    REGULAR_ROUTE_FLIGHTS,
    all_not_null,
    is_finite,
    sum_where,
)
from delaylake.operators.communities import find_communities
from delaylake.operators.components import connected_components
from delaylake.operators.pagerank import pagerank
from delaylake.operators.paths import weighted_shortest_paths, shortest_path_lengths
from delaylake.schema import CARRIER
from delaylake.tables.scratch import snapshot

_ROUTE_TO_EDGE_COLUMNS = {"origin": "src", "dest": "dst"}


def airport_importance(
    flights: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count. The scores sum to 1."""
    return pagerank(_route_edges(flights), iterations, damping).withColumnRenamed(
        "node", "airport"
    )


def airline_components(flights: DataFrame) -> DataFrame:
    """Find the connected components per airline and year, each labelled by its first airport."""
    edges = (
        flights.filter(
            all_not_null("fl_date", CARRIER) & (F.col("origin") != F.col("dest"))
        )
        .withColumn("fl_year", F.year("fl_date"))
        .withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS)
    )
    return connected_components(edges, [CARRIER, "fl_year"]).withColumnRenamed(
        "node", "airport"
    )


def fewest_legs(
    flights: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Return the fewest legs per airport pair, using routes with more than min_flights flights."""
    regular_routes = _route_edges(flights).filter(F.col("weight") > min_flights)
    return shortest_path_lengths(regular_routes).toDF("origin", "dest", "legs")


def least_delayed_ways(
    flights: DataFrame, min_flights: int = REGULAR_ROUTE_FLIGHTS
) -> DataFrame:
    """Find the itinerary with the lowest expected delay from the busiest origin to each airport.

    The cost of a leg is its mean arrival delay, with early arrivals clipped to zero. Only legs
    with more than min_flights finite arrival delays are used.
    """
    clipped_delay = F.when(is_finite("arr_delay"), F.greatest("arr_delay", F.lit(0.0)))
    routes = snapshot(
        flights.filter(all_not_null("origin"))
        .withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("flights"),
            F.count(clipped_delay).alias("timed"),
            F.avg(clipped_delay).alias("cost"),
        )
    )
    origins = routes.groupBy(F.col("src").alias("start")).agg(
        F.sum("flights").alias("flights")
    )
    hub = origins.orderBy(F.desc("flights"), "start").limit(1).select("start")
    edges = routes.filter(
        (F.col("src") != F.col("dst")) & (F.col("timed") > min_flights)
    )
    paths = weighted_shortest_paths(edges, hub).filter(F.col("node") != F.col("start"))
    return paths.toDF("hub", "dest", "expected_delay", "itinerary")


def airport_regions(flights: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Group airports into regions using community detection on the route graph.

    ``community`` is the region's busiest airport. ``flights`` counts the airport's departures and
    arrivals, and ``internal_share`` is the fraction of those that stay within its region.
    """
    routes = snapshot(_route_edges(flights))
    regions = snapshot(find_communities(routes, resolution))
    is_internal = F.col("src_region") == F.col("dst_region")
    airports = (
        routes.join(regions.toDF("src", "src_region"), "src")
        .join(regions.toDF("dst", "dst_region"), "dst")
        .withColumn("node", F.explode(F.array("src", "dst")))
        .withColumn("region", F.expr("if(node = src, src_region, dst_region)"))
        .groupBy("node", "region")
        .agg(
            F.sum("weight").alias("flights"),
            sum_where(is_internal, "weight").alias("internal"),
        )
    )
    region_labels = airports.groupBy("region").agg(
        F.min_by("node", F.struct(-F.col("flights"), "node")).alias("community"),
        F.count("*").alias("community_size"),
    )
    return airports.join(region_labels, "region").select(
        F.col("node").alias("airport"),
        "community",
        "community_size",
        "flights",
        (F.col("internal") / F.col("flights")).alias("internal_share"),
    )


def _route_edges(flights: DataFrame) -> DataFrame:
    """Return one edge per route, weighted by flight count and excluding self-loops."""
    edges = flights.filter(F.col("origin") != F.col("dest")).withColumnsRenamed(
        _ROUTE_TO_EDGE_COLUMNS
    )
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
