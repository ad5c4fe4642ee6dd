"""Connected components of many graphs at once, by randomised contraction."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.lookup import Lookup, max_row_bytes
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

_HOPS_PER_LEVEL = 4


class _Graph(NamedTuple):
    """Materialized edges, and an upper bound on the size of a node-to-node lookup table."""

    links: DataFrame
    lookup_bytes: int

    def lookup(self, node_mapping: DataFrame) -> Lookup:
        return Lookup(node_mapping, self.lookup_bytes)


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``component`` (smallest member) and ``component_size`` per graph and ``node``.

    The non-null keys identify the graph of each edge from ``src`` to ``dst``; direction is
    ignored. Each node is clustered with the lowest-hash node nearby, and the clusters are
    recursively contracted into a smaller graph. Even a long chain needs only O(log n) levels.

    Every join is broadcast or salted, so neither a hub's edges nor a giant component's members end
    up in a single task. Adaptive query execution would not fix this skew, as it skips joins whose
    other side comes directly from an aggregation.
    """
    graph = _materialize_graph(edges, keys)
    clusters = _label_components(graph, keys, level=0)
    components = clusters.groupBy(*keys, "cluster").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    labelled = graph.lookup(components).joined_to(
        clusters, [*keys, "cluster"], salt="node"
    )
    return labelled.drop("cluster")


def _materialize_graph(edges: DataFrame, keys: Sequence[str]) -> _Graph:
    """Materialize the distinct (node, neighbour) pairs in both directions, plus self-loops."""
    endpoints = F.explode(F.array("src", "dst"))
    distinct_edges = edges.select(*keys, "src", "dst").distinct()
    exploded = distinct_edges.withColumn("node", endpoints).withColumn(
        "neighbour", endpoints
    )
    adjacency = exploded.select(*keys, "node", "neighbour").distinct()
    adjacency, metrics = snapshot_with_metrics(
        adjacency,
        nodes=F.expr("count_if(node = neighbour)"),
        width=max_row_bytes(adjacency),
    )
    # A lookup row holds two nodes, like an edge row, plus at most one numeric value.
    return _Graph(adjacency, 2 * metrics["nodes"] * metrics["width"])


def _label_components(graph: _Graph, keys: Sequence[str], level: int) -> DataFrame:
    """Materialize a ``cluster`` label for each node that identifies its connected component."""
    local_labels = snapshot(_propagate_min_labels(graph, keys, level))
    src_labels = graph.lookup(local_labels.toDF(*keys, "node", "src"))
    dst_labels = graph.lookup(local_labels.toDF(*keys, "neighbour", "dst"))
    cluster_edges = src_labels.joined_to(graph.links, [*keys, "node"], salt="neighbour")
    cluster_edges = dst_labels.joined_to(
        cluster_edges, [*keys, "neighbour"], salt="node"
    )
    contracted = _materialize_graph(cluster_edges.filter("src < dst"), keys)
    if not contracted.lookup_bytes:
        return local_labels
    merged = _label_components(contracted, keys, level + 1).toDF(
        *keys, "cluster", "merged"
    )
    joined = contracted.lookup(merged).joined_to(
        local_labels, [*keys, "cluster"], "left", salt="node"
    )
    return snapshot(
        joined.select(*keys, "node", F.coalesce("merged", "cluster").alias("cluster"))
    )


def _propagate_min_labels(graph: _Graph, keys: Sequence[str], level: int) -> DataFrame:
    def aggregate_min(messages: DataFrame) -> DataFrame:
        by_receiver = messages.groupBy(*keys, F.col("neighbour").alias("node"))
        return by_receiver.agg(F.min("bid").alias("bid"))

    initial_label = F.struct(F.xxhash64(F.lit(level), "node").alias("hash"), "node")
    labels = aggregate_min(graph.links.withColumn("bid", initial_label))
    for _ in range(_HOPS_PER_LEVEL - 1):
        labels = aggregate_min(
            graph.lookup(labels).joined_to(
                graph.links, [*keys, "node"], salt="neighbour"
            )
        )
    return labels.select(*keys, "node", F.col("bid.node").alias("cluster"))
