"""Sort the shingles of every set by ascending global frequency.

Sets are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and sends each
hash range, as packed arrays, to the task that sums that range. Only the totals are sent back, in the
same order. A shingle is therefore shuffled once per block that contains it, rather than once per set.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    to_list_array,
    hash_to_bucket,
    flatten_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from delaylake.llm.frames import get_shuffle_partitions
from delaylake.llm.tasks import Batches, map_batches

_SHINGLES_PER_BLOCK = 2**20
_ORDERED_SETS_SCHEMA = (
    "node long, size long, shingles array<long>, holders array<long>, centrality double"
)


def order_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort the ``shingles`` of each set (``node``, ``size``) by document frequency, added as ``holders``.

    Shingles unique to one set would sort first and never match, so they are dropped.
    ``centrality``, the mean log frequency, is highest at the centre of a near-duplicate cluster.
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_blocks = max(
        get_shuffle_partitions(sets.sparkSession),
        math.ceil(n_shingles / _SHINGLES_PER_BLOCK),
    )

    def group_by_block() -> GroupedData:
        block = F.pmod(F.xxhash64("node"), n_blocks).alias("block")
        return sets.select(block, "node", "size", "shingles").groupBy("block")

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block(block, buckets=n_blocks)

    counts_schema = "block long, bucket int, holders array<long>"
    counts = group_by_block().applyInArrow(
        count_block, f"{counts_schema}, shingles array<long>"
    )
    totals = map_batches(
        counts.repartitionById(n_blocks, "bucket"), _sum_bucket_counts, counts_schema
    )
    return (
        group_by_block()
        .cogroup(totals.groupBy("block"))
        .applyInArrow(_order_block, _ORDERED_SETS_SCHEMA)
    )


def _count_block(block: pa.Table, buckets: int) -> pa.Table:
    shingles, _ = flatten_list_array(block["shingles"])
    unique_shingles, counts = np.unique(shingles.view(np.uint64), return_counts=True)
    bucket_ids = hash_to_bucket(unique_shingles, buckets)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "shingles": to_list_array(unique_shingles.view(np.int64), offsets),
            "holders": to_list_array(counts, offsets),
        }
    )


def _sum_bucket_counts(batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    partial_counts = pa.Table.from_batches(batches)
    shingles, offsets = flatten_list_array(partial_counts["shingles"])
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(
        inverse, flatten_list_array(partial_counts["holders"])[0]
    ).astype(np.int64)
    keys = partial_counts.select(["block", "bucket"])
    yield from keys.append_column(
        "holders", to_list_array(totals[inverse], offsets)
    ).to_batches()


def _order_block(block: pa.Table, totals: pa.Table) -> pa.Table:
    shingles, offsets = flatten_list_array(block["shingles"])
    _, inverse = np.unique(shingles.view(np.uint64), return_inverse=True)
    doc_freqs = flatten_list_array(totals.sort_by("bucket")["holders"])[0][inverse]
    is_shared = doc_freqs > 1
    shingles = shingles[is_shared]
    doc_freqs = doc_freqs[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]
    for segment in map(slice, offsets[:-1], offsets[1:]):
        order = np.lexsort((shingles[segment], doc_freqs[segment]))
        shingles[segment], doc_freqs[segment] = (
            shingles[segment][order],
            doc_freqs[segment][order],
        )
    log_freq_sums = segment_sums(np.log2(doc_freqs).astype(np.int64), offsets)
    return pa.table(
        {
            "node": block["node"],
            "size": block["size"],
            "shingles": to_list_array(shingles, offsets),
            "holders": to_list_array(doc_freqs, offsets),
            "centrality": log_freq_sums / block["size"].to_numpy(),
        }
    )
