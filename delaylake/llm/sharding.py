"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many small arcs of the ring, and each document is hashed to a point on it. In each
round, every pending document is routed to the first non-full shard clockwise, and each shard accepts
documents up to its capacity. The overflow is retried in the next round. Every round but the last
fills at least one shard, and in practice about half of the remaining ones. Only the first round
processes all documents; the overflow is a few percent. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylake.llm.frames import create_literal_df, partition_by_range, stepwise
from delaylake.operators.lookup import Lookup
from delaylake.operators.running import with_running_aggregates
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

_RING_BITS = 62
_RING_ROW_BYTES = 96


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (zero-based, contiguous within a shard) to every row.

    With zero slack, shard row counts differ by at most one. Otherwise a shard may exceed the mean
    by the fraction ``slack``, and fewer rows move when shards or rows are added. Rows with the same
    key hash to the same point, so they are co-located unless their shard reaches capacity, in which
    case the rest overflow clockwise. Null is treated as a regular key.

    The result depends only on the keys and ids, not on input partitioning. Rows that tie on both
    get distinct slots in arbitrary order. Existing ``shard`` or ``slot`` columns are replaced. All
    other columns are carried through the shuffles, so use ``write_shards`` for rows with text.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    points = df.select(
        _ring_position(key).alias("point"), "doc_id", F.struct("*").alias("row")
    )
    assigned = []
    with stepwise(df.sparkSession):
        pending, metrics = snapshot_with_metrics(points, count=F.count("*"))
        capacities = _shard_capacities(metrics["count"], shards, slack)
        loads = dict.fromkeys(capacities, 0)
        while not assigned or sum(loads.values()) < metrics["count"]:
            ring = _build_hash_ring(df.sparkSession, loads, capacities, virtual_nodes)
            proposals = snapshot(
                _propose_assignments(pending, ring, _cell_bits(shards * virtual_nodes))
            )
            for shard, n_proposed in proposals.groupBy("shard").count().collect():
                loads[shard] = min(loads[shard] + n_proposed, capacities[shard])
            assigned.append(proposals.filter("slot < capacity"))
            pending = proposals.filter("slot >= capacity").select(*points.columns)
    return reduce(DataFrame.union, assigned).select(
        *_passthrough_columns(df), "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
) -> None:
    """Write rows to a new directory as Parquet, with a ``shard=N`` partition per non-empty shard.

    Rows get a ``slot`` column and are sorted by it. Only keys are shuffled during shard assignment,
    and a large shard is written by multiple tasks.
    """
    with stepwise(df.sparkSession):
        keyed = df.select(F.monotonically_increasing_id(), "doc_id", key, F.struct("*"))
        indexed = snapshot(keyed.toDF("row_no", "doc_id", "key", "row"))
        assignments = assign_shards(indexed.drop("row"), shards, "key", slack)
        assigned = indexed.select("row_no", "row").join(assignments, "row_no")
        ordered = assigned.select(*_passthrough_columns(df), "shard", "slot").orderBy(
            "shard", "slot"
        )
        ordered.write.partitionBy("shard").parquet(output_dir)


def _passthrough_columns(df: DataFrame) -> list[Column]:
    """Unpack the input columns from the ``row`` struct, excluding ``shard`` and ``slot``."""
    column_names = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return [F.col("row")[name].alias(name) for name in column_names]


def _shard_capacities(n_rows: int, shards: int, slack: float) -> dict[int, int]:
    if slack:
        return dict.fromkeys(range(shards), math.ceil((1 + slack) * n_rows / shards))
    rows_per_shard, remainder = divmod(n_rows, shards)
    return {shard: rows_per_shard + (shard < remainder) for shard in range(shards)}


def _ring_position(*values: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - _RING_BITS)


def _cell_bits(n_nodes: int) -> int:
    """Return the log2 size of the ring's lookup cells, giving about one cell per virtual node."""
    return _RING_BITS - n_nodes.bit_length()


def _build_hash_ring(
    spark: SparkSession,
    loads: Mapping[int, int],
    capacities: Mapping[int, int],
    virtual_nodes: int,
) -> Lookup:
    """Build a lookup of the non-full shards' arcs (``after``, ``until``], one row per overlapped cell.

    There are at most three rows per virtual node, regardless of data size.
    """
    available_shards = [
        {"shard": shard, "load": load, "capacity": capacities[shard]}
        for shard, load in loads.items()
        if load < capacities[shard]
    ]
    nodes = (
        create_literal_df(
            spark, available_shards, "shard: int, load: long, capacity: long"
        )
        .withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
        .withColumn("until", _ring_position("shard", "node"))
    )
    ring_window = Window.orderBy("until", "shard")
    node_arc = F.struct(
        F.lag("until", default=-1).over(ring_window).alias("after"), "until"
    )
    tail_arc = F.struct(
        F.max("until").over(Window.partitionBy()).alias("after"),
        F.lit(2**_RING_BITS - 1).alias("until"),
    )
    wraparound_arc = F.when(F.row_number().over(ring_window) == 1, tail_arc)
    arcs = nodes.withColumn(
        "arcs", F.array_compact(F.array(node_arc, wraparound_arc))
    ).select("shard", "load", "capacity", F.inline("arcs"))
    n_nodes = len(loads) * virtual_nodes
    bits = _cell_bits(n_nodes)
    cells = F.sequence(F.shiftright("after", bits), F.shiftright("until", bits))
    return Lookup(
        arcs.withColumn("cell", F.explode(cells)), 3 * n_nodes * _RING_ROW_BYTES
    )


def _propose_assignments(pending: DataFrame, ring: Lookup, cell_bits: int) -> DataFrame:
    """Add a candidate shard and slot to each pending row; the slot may exceed the shard's capacity."""
    candidates = (
        pending.withColumn("cell", F.shiftright("point", cell_bits))
        .join(ring.for_join, "cell")
        .filter("after < point AND point <= until")
        .select(*pending.columns, "shard", "load", "capacity", F.lit(1).alias("rows"))
    )
    order_by = ["point", "doc_id"]
    partitioned = partition_by_range(candidates, "shard", *order_by)
    ranked = with_running_aggregates(
        partitioned, ["shard"], F.col("range_no"), order_by, ["rows"]
    )
    slot = F.col("load") + F.coalesce("rows_before", F.lit(0))
    return ranked.select(*pending.columns, "shard", "capacity", slot.alias("slot"))
