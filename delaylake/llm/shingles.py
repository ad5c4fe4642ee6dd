"""Word shingle sets for documents, and counts of the shingles unique to each document."""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import (
    Words,
    to_list_array,
    hash_to_bucket,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from delaylake.llm.documents import DOCUMENT_KEY, key_columns
from delaylake.llm.frames import get_shuffle_partitions
from delaylake.llm.tasks import Batches, map_batches, split_batches

# 2**64 divided by the golden ratio, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_SHINGLE_SETS_SCHEMA = """
    doc_id long, id_key long, content_key long, set_key binary, size long, shingles array<long>
"""
_SHINGLE_STATS_SCHEMA = "id_key long, size long, private long, is_ambiguous boolean"
# The stats job shuffles packed arrays, since one row per shingle would be far more expensive.
_PACKED_BUCKETS_SCHEMA = "bucket int, holds_sizes boolean, owners binary, values binary"


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Build the set of hashed ``shingles`` for each document.

    Rows also include ``doc_id``, ``DOCUMENT_KEY``, the set's ``size`` and its 128-bit ``set_key``.
    """

    def to_shingle_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, offsets = hash_shingles(batch["text"], width)
            set_keys = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
            set_columns = {
                "set_key": set_keys,
                "size": np.diff(offsets),
                "shingles": to_list_array(hashes.view(np.int64), offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOCUMENT_KEY)} | set_columns
            )

    texts = docs.select(F.col("doc_id").cast("long"), *key_columns(), "text")
    return map_batches(texts, to_shingle_sets, _SHINGLE_SETS_SCHEMA)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.vocabulary_hashes()[words.codes]
    text_indices = offsets_to_segment_ids(words.offsets)
    words_remaining = words.offsets[1:][text_indices] - np.arange(len(text_indices))
    hashes = word_hashes.copy()
    for step in range(1, width):
        extended_hashes = _mix_hash(hashes[:-step]) + word_hashes[step:]
        np.copyto(hashes[:-step], extended_hashes, where=words_remaining[:-step] > step)
    is_shingle = (words_remaining >= width) | run_start_mask(text_indices)
    hashes = hashes[is_shingle]
    text_indices = text_indices[is_shingle]
    offsets = lengths_to_offsets(is_shingle)[words.offsets]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes) | run_start_mask(text_indices)
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size`` and unshared shingle count (``private``) per ``id_key``.

    Shingles are compared by a truncated hash, so ``private`` may slightly undercount but never
    overcounts. ``is_ambiguous`` flags the keys of duplicate and null ids, whose stats are invalid.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    df = docs.select(F.col("doc_id").cast("long"), "text")
    for task in (
        partial(_partition_shingles, width, buckets),
        partial(_count_unshared_shingles, buckets),
    ):
        df = map_batches(df, task, _PACKED_BUCKETS_SCHEMA).repartitionById(
            buckets, "bucket"
        )
    return map_batches(df, _aggregate_shingle_stats, _SHINGLE_STATS_SCHEMA)


def _partition_shingles(width: int, buckets: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        hashes, offsets = hash_shingles(batch["text"], width)
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        # Two occurrences prove that a shingle is shared, so emit at most two per batch.
        order = np.argsort(hashes)
        keep_mask = np.ones(len(hashes), bool)
        keep_mask[order[2:]] = hashes[order[2:]] != hashes[order[:-2]]
        hashes = hashes[keep_mask]
        shingle_doc_ids = doc_ids[offsets_to_segment_ids(offsets)[keep_mask]]
        yield _pack(hash_to_bucket(hashes, buckets), False, shingle_doc_ids, hashes)

        # Emit null ids twice so that their key is flagged as ambiguous.
        repeats = 1 + batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        doc_ids = np.repeat(doc_ids, repeats)
        sizes = np.repeat(np.diff(offsets), repeats)
        yield _pack(_id_to_bucket(doc_ids, buckets), True, doc_ids, sizes)


def _count_unshared_shingles(buckets: int, batches: Batches) -> Batches:
    (shingle_doc_ids, shingles), (doc_ids, sizes) = _unpack(batches)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    unshared_indices = order[is_run_start & np.roll(is_run_start, -1)]
    unshared_doc_ids, counts = np.unique(
        shingle_doc_ids[unshared_indices], return_counts=True
    )
    yield _pack(
        _id_to_bucket(unshared_doc_ids, buckets), False, unshared_doc_ids, counts
    )
    yield _pack(_id_to_bucket(doc_ids, buckets), True, doc_ids, sizes)


def _aggregate_shingle_stats(batches: Batches) -> Batches:
    (unshared_doc_ids, counts), (doc_ids, sizes) = _unpack(batches)
    keys, first_indices, key_counts = np.unique(
        doc_ids, return_index=True, return_counts=True
    )
    unshared_counts = np.bincount(
        np.searchsorted(keys, unshared_doc_ids), counts, len(keys)
    )
    yield pa.record_batch(
        {
            "id_key": keys,
            "size": sizes[first_indices].astype(np.int64),
            "private": unshared_counts.astype(np.int64),
            "is_ambiguous": key_counts > 1,
        }
    )


def _pack(
    buckets: np.ndarray, holds_sizes: bool, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack document ids and the low 32 bits of their values into one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, doc_ids, values = (
        buckets[order],
        doc_ids[order],
        values.astype(np.uint32)[order],
    )
    starts = np.flatnonzero(run_start_mask(buckets))
    bounds = list(pairwise([*starts.tolist(), len(buckets)]))
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "holds_sizes": np.full(len(starts), holds_sizes),
            "owners": pa.array(
                [doc_ids[start:end].tobytes() for start, end in bounds], pa.binary()
            ),
            "values": pa.array(
                [values[start:end].tobytes() for start, end in bounds], pa.binary()
            ),
        }
    )


def _unpack(batches: Batches) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unpack a bucket into two (doc_ids, values) pairs: non-size rows first, then size rows."""
    buffers = [(bytearray(), bytearray()) for _ in range(2)]
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, values = buffers[row["holds_sizes"]]
            doc_ids += row["owners"]
            values += row["values"]
    return [
        (np.frombuffer(doc_ids, np.int64), np.frombuffer(values, np.uint32))
        for doc_ids, values in buffers
    ]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER


def _id_to_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return hash_to_bucket(_mix_hash(doc_ids.view(np.uint64)), buckets)
