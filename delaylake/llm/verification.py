"""Exact Jaccard verification of neighbourhoods of candidate sets, in tiles of bounded size.

A small neighbourhood is one tile. A large one is split into blocks, and a tile is a pair of blocks.
Within a tile, two sets are intersected only if their prefixes have the required number of matches.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    flatten_list_array,
    concat_ranges,
    lengths_to_offsets,
    segment_sums,
)
from delaylake.operators.lookup import Lookup, salted_join
from delaylake.tables.scratch import snapshot

BLOCK_SETS = 256
BLOCK_SHINGLES = 2**19

_GROWTH = 4
_ROOTS = "pivot long, node long, size long, root long"
_LINKS = "src long, dst long, similarity double"


def find_spanning_edges(
    members: DataFrame, prefixed: DataFrame, percent: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as the full similarity graph.

    Each block is first verified together with its pivot. Sets connected to the pivot are resolved
    (``settled``) and need no comparison with each other, which covers most of a large duplicate
    group. The rest are unresolved (``open``), and are verified further until they are resolved or
    have been compared with every other member.
    """

    def merge_roots(tiles: DataFrame) -> DataFrame:
        return snapshot(_in_tiles(tiles, prefixed, percent, _Tile.roots, _ROOTS))

    block_counts = members.groupBy("pivot").agg(_block_count().alias("blocks"))
    large_groups = Lookup.store(block_counts.filter("blocks > 1"))
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    roots = merge_roots(
        large_groups.joined_to(members, ["pivot"], "left")
        .select(
            "pivot",
            block.alias("tile"),
            F.explode(F.array("node", "pivot")).alias("node"),
        )
        .distinct()
        .withColumn("root", F.col("node"))
    )
    if large_groups.size:
        large_group_members = (
            large_groups.joined_to(roots, ["pivot"])
            .filter("node != pivot")
            .drop("blocks")
        )
        roots = reduce(
            DataFrame.union,
            _iter_additional_roots(large_group_members, merge_roots),
            roots,
        )
    return roots.filter("node != root").selectExpr("node AS src", "root AS dst")


def find_similar_pairs(
    members: DataFrame, prefixed: DataFrame, percent: int
) -> DataFrame:
    """Return each distinct pair of similar sets as ``src``, ``dst`` and ``similarity``."""
    members = members.withColumns({"root": F.col("node"), "is_open": F.lit(True)})
    tiles = _all_pairs_tiles(members, _plan_block_layouts(members))
    return _in_tiles(tiles, prefixed, percent, _Tile.links, _LINKS).distinct()


def _iter_additional_roots(
    members: DataFrame, merge_roots: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Compare unresolved sets with progressively more resolved blocks, and finally all blocks.

    One match with a resolved set is enough to resolve a set. Its cost therefore depends on how rare
    its matches are rather than on the group size, unless it has no match in the group at all.
    """
    is_unresolved = F.col("root") != F.col("pivot")
    reach = _GROWTH
    members = members.withColumn("is_open", is_unresolved)
    while (layouts := _plan_block_layouts(members, min_settled=_GROWTH * reach)).size:
        roots = merge_roots(_resolved_block_tiles(members, layouts, reach))
        yield roots
        resolved = (
            roots.filter(~is_unresolved)
            .selectExpr("pivot", "node", "root AS found")
            .distinct()
        )
        members = members.join(resolved, ["pivot", "node"], "left")
        members = members.select(
            "pivot", "node", "size", F.coalesce("found", "root").alias("root")
        )
        members = snapshot(members.withColumn("is_open", is_unresolved))
        reach = _GROWTH * reach
    if (layouts := _plan_block_layouts(members)).size:
        yield merge_roots(_all_pairs_tiles(members, layouts))


def _block_count(condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed, optionally filtered by ``condition``."""
    load = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    filtered_load = load if condition is None else F.when(condition, load).otherwise(0)
    return F.ceil(F.sum(filtered_load) / BLOCK_SHINGLES)


def _plan_block_layouts(members: DataFrame, min_settled: int = 0) -> Lookup:
    """Count the ``open`` and ``settled`` blocks of each neighbourhood with unresolved members."""
    layouts = members.groupBy("pivot").agg(
        _block_count(F.col("is_open")).alias("open"),
        _block_count(~F.col("is_open")).alias("settled"),
    )
    return Lookup.store(layouts.filter(f"open > 0 AND settled >= {min_settled}"))


def _all_pairs_tiles(members: DataFrame, layouts: Lookup) -> DataFrame:
    """Build tiles that pair each unresolved member with all others in its neighbourhood."""
    other_blocks_expr = "sequence(0, if(is_open, open + settled, open) - 1)"
    return _replicate_to_tiles(_assign_blocks(members, layouts), other_blocks_expr)


def _resolved_block_tiles(members: DataFrame, layouts: Lookup, reach: int) -> DataFrame:
    """Build tiles that pair each unresolved member with the first ``reach`` resolved blocks."""
    other_blocks_expr = (
        f"if(is_open, sequence(open, open + {reach - 1}), sequence(0, open - 1))"
    )
    return _replicate_to_tiles(
        _assign_blocks(members, layouts).filter(f"block < open + {reach}"),
        other_blocks_expr,
    )


def _assign_blocks(members: DataFrame, layouts: Lookup) -> DataFrame:
    """Assign each member to a ``block`` by hash. Unresolved blocks are numbered first."""
    block_expr = (
        "if(is_open, pmod(xxhash64(node), open), open + pmod(xxhash64(node), settled))"
    )
    return layouts.joined_to(members, ["pivot"]).selectExpr(
        "*", f"{block_expr} AS block"
    )


def _replicate_to_tiles(block_members: DataFrame, other_blocks_expr: str) -> DataFrame:
    """Replicate each member to the tiles that pair its block with each of the given blocks."""
    tile_expr = "least(block, other) * (open + settled) + greatest(block, other)"
    return block_members.selectExpr(
        "*", f"explode({other_blocks_expr}) AS other"
    ).selectExpr("pivot", f"{tile_expr} AS tile", "node", "root")


def _in_tiles(
    tiles: DataFrame,
    prefixed: DataFrame,
    percent: int,
    method: Callable[["_Tile"], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``method`` to each tile.

    The join is salted to avoid skew, since a large group's pivot appears in all of its tiles.
    """
    sets = prefixed.select(
        "node", "size", "matches", F.size("holders").alias("prefix"), "shingles"
    )
    grouped = salted_join(tiles, sets, ["node"], salt="tile").groupBy("pivot", "tile")
    return grouped.applyInArrow(lambda table: method(_Tile(table, percent)), schema)


class _Tile:
    """The shingle sets of one tile, with shingles dictionary-encoded as ids starting at 0."""

    def __init__(self, table: pa.Table, percent: int):
        self.table, self.percent = table, percent
        self.nodes = table["node"].to_numpy()
        self.sizes = table["size"].to_numpy()
        self.matches = table["matches"].to_numpy()
        shingles, offsets = flatten_list_array(table["shingles"])
        distinct_shingles, self.shingles = np.unique(shingles, return_inverse=True)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.prefix_ends = self.starts + table["prefix"].to_numpy()
        self.marks = np.zeros(len(distinct_shingles), bool)

    def roots(self) -> pa.Table:
        """Merge the roots of similar sets. The pivot probes first and is its component's root."""
        pivot = self.table["pivot"][0].as_py()
        roots = self.table["root"].to_numpy().copy()
        for probe in np.argsort(self.nodes != pivot):
            if roots[probe] != pivot or self.nodes[probe] == pivot:
                match_indices, _ = self._similar(
                    probe, np.flatnonzero(roots != roots[probe])
                )
                roots_to_merge = np.append(roots[match_indices], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = (
                    pivot if pivot in roots_to_merge else roots_to_merge.min()
                )
        return self.table.select(["pivot", "node", "size"]).append_column(
            "root", [roots]
        )

    def links(self) -> pa.Table:
        """Return all similar pairs, with the smaller node id as ``src``."""
        candidates = (np.flatnonzero(self.nodes > node) for node in self.nodes)
        match_indices, similarities = zip(
            *map(self._similar, range(len(self.nodes)), candidates)
        )
        return pa.table(
            {
                "src": np.repeat(
                    self.nodes, [len(indices) for indices in match_indices]
                ),
                "dst": self.nodes[np.concatenate(match_indices)],
                "similarity": np.concatenate(similarities),
            }
        )

    def _similar(self, probe: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        min_prefix_overlap = np.minimum(self.matches[probe], self.matches[others])
        candidates = others[
            self._shared(probe, others, self.prefix_ends) >= min_prefix_overlap
        ]
        overlaps = self._shared(probe, candidates, self.ends)
        union_sizes = self.sizes[probe] + self.sizes[candidates] - overlaps
        is_similar = 100 * overlaps >= self.percent * union_sizes
        return candidates[is_similar], (overlaps / union_sizes)[is_similar]

    def _shared(self, probe: int, others: np.ndarray, ends: np.ndarray) -> np.ndarray:
        probe_shingles = self.shingles[self.starts[probe] : ends[probe]]
        self.marks[probe_shingles] = True
        hits = self.marks[
            self.shingles[concat_ranges(self.starts[others], ends[others])]
        ]
        self.marks[probe_shingles] = False
        return segment_sums(
            hits, lengths_to_offsets(ends[others] - self.starts[others])
        )
