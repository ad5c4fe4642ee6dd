"""Tests for consistent-hash sharding: parity with a Python reference, and rebalancing cost."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylake.llm import sharding
from delaylake.llm.sharding import assign_shards, write_shards
from delaylake.session import session_setting
from tests.builders import values
from tests.llm.corpora import collect_sorted


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_assignments_match_reference_hash_ring(spark):
    docs_df = make_doc_ids(spark, 503)
    nodes_df = spark.range(15).selectExpr(
        "int(id % 5) AS shard", "int(id div 5 + 1) AS node"
    )
    ring = collect_sorted(
        nodes_df.select(sharding._ring_position("shard", "node"), "shard")
    )
    pending = collect_sorted(
        docs_df.select(sharding._ring_position("doc_id"), "doc_id")
    )
    capacities = [101, 101, 101, 100, 100]
    loads = Counter()
    expected = []
    while pending:
        available_nodes = [
            (position, shard)
            for position, shard in ring
            if loads[shard] < capacities[shard]
        ]
        batch, pending = pending, []
        for doc_position, doc_id in batch:
            _, shard = available_nodes[
                bisect_left(available_nodes, (doc_position,)) % len(available_nodes)
            ]
            if loads[shard] < capacities[shard]:
                expected.append((doc_id, shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append((doc_position, doc_id))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert collect_sorted(
            assign_shards(docs_df.repartition(4), 5, virtual_nodes=3)
        ) == sorted(expected)


def test_skewed_key_spans_shards_while_most_keys_stay_colocated(spark):
    docs_df = make_doc_ids(spark, 3000).withColumn(
        "key", F.expr("if(doc_id < 1000, null, doc_id div 4)")
    )
    sharded_df = assign_shards(docs_df, 8, key="key")
    assert_balanced_and_contiguous(sharded_df, 8)
    shards_per_key = Counter(key for key, _ in set(values(sharded_df, "key", "shard")))
    assert shards_per_key.pop(None) >= 3
    assert sum(num_shards > 1 for num_shards in shards_per_key.values()) < 8


@pytest.mark.parametrize("slack", [0, 0.1])
def test_adding_shard_causes_near_minimal_reassignment(spark, slack):
    before, after = (
        dict(
            values(
                assign_shards(make_doc_ids(spark, 9000), num_shards, slack=slack),
                "doc_id",
                "shard",
            )
        )
        for num_shards in (8, 9)
    )
    assert max(Counter(after.values()).values()) <= 1000 * (1 + slack) + 1
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1600


def test_preserves_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded_df = assign_shards(
        odd_docs.withColumn("SLOT", F.lit("old")), 20, virtual_nodes=8
    )
    assert_balanced_and_contiguous(sharded_df, 20)
    assert [row[:-2] for row in collect_sorted(sharded_df)] == collect_sorted(odd_docs)


def test_writes_every_row_to_assigned_shard_in_slot_order(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 3, key="text")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [row[:-2] for row in collect_sorted(written_df)] == collect_sorted(odd_docs)
    columns = ("doc_id", "text", "shard", "slot")
    assert values(written_df, *columns) == values(
        assign_shards(odd_docs, 3, key="text"), *columns
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        assert pq.read_table(sorted(shard_dir.glob("*.parquet")))[
            "slot"
        ].to_pylist() == list(range(6))
