"""Parallel Louvain community detection for weighted graphs (Blondel et al., 2008)."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.errors import ConvergenceError
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

# Gains below this fraction of the node's degree are treated as rounding error.
_EPSILON = 1e-9


def find_communities(
    edges: DataFrame, resolution: float = 1.0, max_sweeps: int = 1000
) -> DataFrame:
    """Assign each ``node`` a ``community`` such that no move or merge would increase modularity.

    Edges have a non-null ``src`` and ``dst`` and a positive ``weight``; direction is ignored. A
    higher resolution gives smaller communities. Alternates between moving nodes to the neighbouring
    community with the highest gain and merging whole communities, until neither improves
    modularity. Raises ConvergenceError if that takes more than ``max_sweeps``.
    """
    symmetrise_expr = "stack(4, src, dst, w, dst, src, w, src, src, 0D, dst, dst, 0D)"
    adjacency = edges.withColumn("w", F.col("weight").cast("double")).selectExpr(
        symmetrise_expr
    )
    adjacency = _sum_edge_weights(adjacency.toDF("node", "neighbour", "weight"))
    adjacency, metrics = snapshot_with_metrics(adjacency, weight=F.sum("weight"))
    assignments = _singleton_communities(adjacency)
    has_merged = bool(metrics["weight"])
    sweeps = _sweep_numbers(max_sweeps)
    while has_merged:
        penalty = resolution / metrics["weight"]
        assignments, _ = _run_local_moves(adjacency, assignments, penalty, sweeps)
        contracted = _relabel_nodes(
            _relabel_nodes(adjacency, "node", assignments), "neighbour", assignments
        )
        contracted = snapshot(_sum_edge_weights(contracted))
        merged, has_merged = _run_local_moves(
            contracted, _singleton_communities(contracted), penalty, sweeps
        )
        assignments = _relabel_nodes(assignments, "community", merged)
    return assignments


def _sweep_numbers(limit: int) -> Iterator[int]:
    yield from range(limit)
    raise ConvergenceError(f"the communities were still changing after {limit} sweeps")


def _sum_edge_weights(adjacency: DataFrame) -> DataFrame:
    return adjacency.groupBy("node", "neighbour").agg(F.expr("sum(weight) AS weight"))


def _singleton_communities(adjacency: DataFrame) -> DataFrame:
    """Assign each node its own community. Every node has a self-loop, possibly of zero weight."""
    return adjacency.filter("node = neighbour").selectExpr("node", "node AS community")


def _relabel_nodes(df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    joined = df.join(assignments.toDF(column, "_community"), column)
    return joined.drop(column).withColumnRenamed("_community", column)


def _run_local_moves(
    adjacency: DataFrame, assignments: DataFrame, penalty: float, sweeps: Iterator[int]
) -> tuple[DataFrame, bool]:
    """Move nodes until convergence; return the (node, community) rows and whether any moved.

    Moves that increase modularity individually can reduce it when applied together, so a sweep is
    accepted only if modularity improves. After a rejected sweep fewer nodes move, down to just the
    highest-gain node, which is guaranteed to improve it.
    """
    moves, metrics = _find_best_moves(adjacency, assignments, penalty)
    has_moved = metrics["restless"] > 0
    move_fraction = 1.0
    while metrics["restless"]:
        is_single_move = move_fraction * metrics["restless"] <= 1
        random_value = F.pmod(F.xxhash64(F.lit(next(sweeps)), "node"), 2**32) / 2**32
        is_sampled = (
            F.lit(not is_single_move)
            & ~F.col("gives_way")
            & (random_value < move_fraction)
        )
        should_move = (F.col("node") == metrics["keenest"]) | is_sampled
        proposed = moves.select(
            "node", F.when(should_move, F.col("best")).otherwise(F.col("own"))
        )
        next_moves, next_metrics = _find_best_moves(adjacency, proposed, penalty)
        if is_single_move or next_metrics["quality"] > metrics[
            "quality"
        ] + _EPSILON * abs(metrics["quality"]):
            moves = next_moves
            metrics = next_metrics
            move_fraction = min(1.5 * move_fraction, 1.0)
        else:
            move_fraction /= 2
    return moves.selectExpr("node", "own AS community"), has_moved


def _find_best_moves(
    adjacency: DataFrame, assignments: DataFrame, penalty: float
) -> tuple[DataFrame, dict[str, Any]]:
    """Return each node's current (``own``) and ``best`` community, along with sweep metrics.

    The ``quality`` metric increases with modularity. The windows run over aggregated edges, so each
    window partition holds at most one row per node.
    """
    other_volume_expr = "volume - if(is_own, degree, 0)"
    scored = (
        adjacency.join(assignments.toDF("neighbour", "option"), "neighbour")
        .groupBy("node", "option")
        .agg(
            F.expr("sum(weight) AS weight"),
            # Exclude self-loops: they move with the node, so they favour no community.
            F.expr("sum(if(node = neighbour, 0, weight)) AS pull"),
            F.expr("max(node = neighbour) AS is_own"),
        )
        # Edges are symmetric, so a community's incoming weight is the sum of its members' degrees.
        .selectExpr("*", "sum(weight) OVER (PARTITION BY option) AS volume")
        .selectExpr("*", "sum(weight) OVER (PARTITION BY node) AS degree")
        .selectExpr("*", f"pull - {penalty!r}D * degree * ({other_volume_expr}) AS fit")
        .groupBy("node", "degree")
        .agg(
            F.expr("max(struct(fit, volume, option)) AS other"),
            F.expr("max(struct(fit, volume, option)) FILTER (WHERE is_own) AS here"),
        )
        .selectExpr("*", f"other.fit - here.fit > {_EPSILON} * degree AS gains")
    )
    moves = scored.selectExpr(
        "node",
        "here.option AS own",
        "if(gains, other.option, here.option) AS best",
        "here.fit",
        "if(gains, other.fit - here.fit, 0) AS gain",
        # Defer a singleton's move to a lower-volume community, or the two could just swap labels.
        "here.volume = degree AND (other.volume, other.option) < (here.volume, here.option)"
        " AS gives_way",
    )
    return snapshot_with_metrics(
        moves,
        quality=F.sum("fit"),
        restless=F.expr("count_if(best != own)"),
        keenest=F.expr("max(struct(gain, node)).node"),
    )
