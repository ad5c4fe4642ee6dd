"""General-purpose DataFrame utilities."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaylake.session import session_setting


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    # By default, a cached plan does not coalesce shuffle partitions, however small they are.
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_setting(rows.sparkSession, config_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns, including null flags because xxhash64 skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def create_df_from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. a job report) via Arrow, so reads need no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
