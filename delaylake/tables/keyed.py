"""Tables with one row per key that support upserts.

Parquet files are immutable, so these tables are partitioned into shards and an upsert rewrites only
the affected shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.operators.frames import cached, join_null_safe
from delaylake.tables import catalog

SHARD = "shard"


def hash_shard(keys: Sequence[str], num_shards: int) -> Column:
    """Return a hash-based shard for keys without a natural partition column, such as a date."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards))


def create(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create the table if it does not exist."""
    catalog.create_table(
        spark, table, StructType([*schema]).add(SHARD, "string"), [SHARD]
    )


def upsert(
    updates_df: DataFrame, table: str, keys: Sequence[str], shard: Column
) -> None:
    """Insert new rows and replace existing rows by key. This operation is idempotent.

    The input must have one row per key. Keys are matched with null-safe equality, and ``shard``
    must be derived from the key columns alone.
    """
    spark = updates_df.sparkSession
    sharded_df = updates_df.withColumn(
        SHARD, F.coalesce(shard.cast("string"), F.lit("none"))
    )
    if not catalog.list_partitions(spark, table):
        _write_shards(sharded_df, table)
        return
    with cached(sharded_df):
        affected_shards = [
            row[SHARD] for row in sharded_df.select(SHARD).distinct().collect()
        ]
        if affected_shards:
            target_df = catalog.read_latest(spark, table).filter(
                F.col(SHARD).isin(affected_shards)
            )
            _write_shards(
                join_null_safe(target_df, sharded_df, keys, "left_anti").unionByName(
                    sharded_df
                ),
                table,
            )


def read(spark: SparkSession, table: str) -> DataFrame:
    """Read the table's current rows without the shard column."""
    return catalog.read_latest(spark, table, built_by="the stream that fills it").drop(
        SHARD
    )


def _write_shards(df: DataFrame, table: str) -> None:
    """Overwrite shards. Each small shard becomes one file; AQE splits large ones across tasks."""
    catalog.overwrite_partitions(df.hint("rebalance", SHARD), table)
