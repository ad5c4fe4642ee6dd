"""Weighted PageRank implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import join_null_safe
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

_STEPS_PER_SNAPSHOT = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``node`` after ``iterations`` steps from a uniform distribution.

    ``edges`` has one row per non-null ``src`` and ``dst``, with a positive ``weight``.

    Uniformly distributed rank (teleportation and all rank from dangling nodes) is collected in a
    virtual node with a null ID, whose transition probabilities are the average over all nodes.
    Each iteration is therefore one join and one aggregation, with no global total to collect
    between iterations.
    """
    edges = snapshot(edges)
    endpoints = edges.select("src", "weight").union(edges.select("dst", F.lit(0)))
    nodes, node_metrics = snapshot_with_metrics(
        endpoints.groupBy("src").agg(F.sum("weight").alias("out_weight")),
        count=F.count("*"),
    )
    node_count = max(node_metrics["count"], 1)
    transitions = Lookup.store(_build_transitions(edges, nodes, node_count, damping))

    virtual_rank = 1.0
    ranks = transitions.rows.filter("src IS NULL AND dst IS NULL").select(
        "src", F.lit(virtual_rank).alias("held")
    )
    target_node = F.expr("dst AS src")
    incoming_rank = F.expr("sum(held * share) AS held")
    for completed in range(0, iterations, _STEPS_PER_SNAPSHOT):
        for _ in range(min(_STEPS_PER_SNAPSHOT, iterations - completed)):
            ranks = (
                join_null_safe(ranks, transitions.for_join, ["src"])
                .groupBy(target_node)
                .agg(incoming_rank)
            )
        ranks, rank_metrics = snapshot_with_metrics(
            ranks, pool=F.expr("sum(if(src IS NULL, held, 0))")
        )
        virtual_rank = rank_metrics["pool"] or 0.0
    score = F.coalesce("held", F.lit(0.0)) + virtual_rank / node_count
    return nodes.join(ranks, "src", "left").select(
        F.col("src").alias("node"), score.alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the src-to-dst transition probabilities, including to and from the virtual node."""
    edge_transitions = edges.join(nodes, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    to_virtual = nodes.select(
        "src",
        F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0).alias("share"),
    )
    from_nodes = edge_transitions.unionByName(to_virtual, allowMissingColumns=True)
    from_virtual = from_nodes.groupBy("dst").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return from_nodes.unionByName(from_virtual, allowMissingColumns=True)
