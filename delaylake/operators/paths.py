"""Shortest paths in a directed graph with edges from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators.lookup import Lookup, estimated_size_bytes
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

_STEPS_PER_SNAPSHOT = 5


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each src to every other reachable dst.

    Runs a breadth-first search from all nodes at once. Edges must be distinct, with no self-loops.
    A large frontier advances one edge at a time. Once it is no larger than the edge list, it is
    extended by all known paths (path doubling), so long chains need few iterations. Paths into a
    hub are spread across tasks before being joined to its outgoing paths, to avoid skew.
    """
    edges, edge_count = _materialize_paths(
        edges.select("src", "dst", F.lit(1).alias("hops")), reach=1
    )
    paths = edges
    reach = 1
    frontier_count = edge_count
    while frontier_count:
        extensions, step_size = (
            (paths, reach) if frontier_count <= edge_count else (edges, 1)
        )
        frontier = paths.rows.filter(F.col("hops") == reach).selectExpr(
            "src", "dst AS via"
        )
        extended_paths = (
            Lookup(extensions.rows.withColumnRenamed("src", "via"), extensions.size)
            .joined_to(frontier, ["via"], salt="src")
            .filter(F.col("src") != F.col("dst"))
            .select("src", "dst", (F.col("hops") + reach).alias("hops"))
        )
        reach += step_size
        candidates = paths.rows.unionByName(extended_paths).groupBy("src", "dst")
        paths, frontier_count = _materialize_paths(
            candidates.agg(F.min("hops").alias("hops")), reach
        )
    return paths.rows


def weighted_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and path (``way``) from each ``start`` to each reachable ``node``.

    Edges must have a non-negative ``cost``. Uses Bellman-Ford, relaxing only the outgoing edges of
    nodes that improved in the previous iteration. A path is replaced only by a strictly cheaper
    one, so paths contain no cycles.
    """
    # A null-cost self-loop carries each node's current best path forward, so an iteration
    # reads the state only once and several iterations fit into one query plan.
    sources = snapshot(sources)
    edges = snapshot(edges.select("src", "dst", "cost"))
    nodes = edges.select("dst").union(sources.select("start")).distinct()
    self_loops = nodes.select("dst", "dst", F.lit(None))
    edge_lookup = Lookup.store(edges.union(self_loops).toDF("node", "next", "step"))
    best_paths = sources.select(
        "start",
        F.col("start").alias("node"),
        F.lit(0.0).alias("cost"),
        F.lit(True).alias("is_new"),
        F.array("start").alias("way"),
    )
    while True:
        for _ in range(_STEPS_PER_SNAPSHOT):
            best_paths = _relax(best_paths, edge_lookup)
        best_paths, metrics = snapshot_with_metrics(
            best_paths, improved=F.max("is_new")
        )
        if not metrics["improved"]:
            return best_paths.drop("is_new")


def _materialize_paths(paths: DataFrame, reach: int) -> tuple[Lookup, int]:
    """Materialize paths to scratch storage and count those with exactly ``reach`` hops."""
    snapshot_df, metrics = snapshot_with_metrics(
        paths,
        size=estimated_size_bytes(paths),
        frontier=F.count_if(F.col("hops") == reach),
    )
    return Lookup(snapshot_df, metrics["size"]), metrics["frontier"]


def _relax(best_paths: DataFrame, edge_lookup: Lookup) -> DataFrame:
    current_sql = "struct(cost, false AS is_new, way)"
    extended_sql = (
        "struct(cost + step AS cost, true AS is_new, array_append(way, next) AS way)"
    )
    return (
        best_paths.join(edge_lookup.for_join, "node")
        .filter("step IS NULL OR is_new")
        .groupBy("start", "next")
        .agg(F.expr(f"min(if(step IS NULL, {current_sql}, {extended_sql})) AS offer"))
        .selectExpr("start", "next AS node", "offer.*")
    )
