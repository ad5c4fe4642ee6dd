"""Lookup joins that handle skewed join keys.

A hot key, such as a hub, a large file or a heavily duplicated flight, leaves most of a shuffle join
to one task. Broadcasting the lookup avoids the shuffle but is only safe for small tables. Spark
estimates size from compressed files, so the lookup is measured explicitly first.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.tables.scratch import snapshot_with_metrics

BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16
# Salt the most frequent keys in a sample, so any unsalted key has under 0.1% of the rows.
_SAMPLED_SHARE = 0.01
_SALTED_KEYS = 1000
# Salt buckets are hash-partitioned. With one per task, some tasks would get several and some none.
_SHARES_PER_TASK = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a flat schema and its estimated in-memory size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, rows: DataFrame) -> "Lookup":
        """Materialize a DataFrame to scratch storage and estimate its size in the same pass."""
        snapshot_df, metrics = snapshot_with_metrics(
            rows, size=estimated_size_bytes(rows)
        )
        return cls(snapshot_df, metrics["size"])

    @classmethod
    def measure(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup from an already materialized or cached DataFrame, estimating its size."""
        return cls(rows, rows.agg(estimated_size_bytes(rows)).first()[0])

    @property
    def for_join(self) -> DataFrame:
        """The right side of a join, with a broadcast hint if small or a sort-merge hint otherwise.

        In a sort-merge join, adaptive query execution splits skewed partitions across tasks.
        """
        return self.rows.hint("broadcast" if self.size <= BROADCAST_BYTES else "merge")

    def joined_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt: str | None = None,
    ) -> DataFrame:
        """Join to a batch DataFrame on the left: broadcast if small, else use ``salted_join``."""
        if self.size <= BROADCAST_BYTES:
            return rows.join(self.for_join, list(keys), how)
        return salted_join(rows, self.rows, keys, how, salt)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: str | None = None,
) -> DataFrame:
    """Perform an inner or left sort-merge join, salting hot keys to spread them across tasks.

    Rows with a hot key are split into salt buckets, and the matching lookup rows are replicated to
    each bucket. The bucket is derived from the ``salt`` column if given, else the partition ID.
    """
    num_buckets = _salt_bucket_count(rows, keys)
    salt_expr = F.hash(salt) if salt else F.spark_partition_id()
    salted_df = rows.withColumn("_share", F.pmod(salt_expr, num_buckets))
    replicated_df = lookup.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_share"], how).drop(
        "_share"
    )


def estimated_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the DataFrame's size in bytes as a ``Lookup``."""
    return F.coalesce(F.sum(_row_bytes(rows)), F.lit(0))


def max_row_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the largest row's size in a ``Lookup``."""
    return F.coalesce(F.max(_row_bytes(rows)), F.lit(0))


def _row_bytes(rows: DataFrame) -> Column:
    var_length_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    lengths_sql = "".join(
        f" + coalesce(octet_length(`{name}`), 0)" for name in var_length_cols
    )
    return F.expr(f"{_BYTES_PER_FIELD * len(rows.columns)}L{lengths_sql}")


def _salt_bucket_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt bucket count: its sample count rounded up to a power of four, capped.

    This keeps lookup replication small relative to the number of matching rows. Sampling only
    affects how work is distributed, never the join result.
    """
    max_buckets = _SHARES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    key_counts = (
        rows.select(key_hash.alias("key"))
        .sample(_SAMPLED_SHARE, 0)
        .groupBy("key")
        .count()
    )
    tiers = defaultdict(list)
    for key, count in (
        key_counts.filter("count > 1").orderBy(F.desc("count")).take(_SALTED_KEYS)
    ):
        tiers[min(4 ** math.ceil(math.log(count, 4)), max_buckets)].append(key)
    hot_key_cases = (
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in tiers.items()
    )
    return F.coalesce(*hot_key_cases, F.lit(1))
