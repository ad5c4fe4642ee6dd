"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.session import session_setting
from delaylake.tables.scratch import snapshot

SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[None]:
    """Configure the session for a block that materialises each step in scratch space.

    A completed step's shuffle files are no longer needed, so Spark can delete them without waiting
    for garbage collection. Small Arrow batches limit Python worker memory usage.
    """
    with (
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        session_setting(spark, *SMALL_ARROW_BATCHES),
    ):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def constant(value: Any, data_type: str) -> Column:
    """Return a list or mapping as one literal. ``F.lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame of job parameters in the JVM, with a schema like ``a: int, b: string``."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant(records, f"array<struct<{schema}>>"))
    )


def partition_by_range(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Range-partition and materialise ``df``, adding a ``range_no`` that follows the sort order.

    The ranges have similar row counts even if the leading columns are skewed, so they serve as
    buckets for ``with_running_aggregates``. Range bounds are sampled, so the result is materialised
    to keep them stable across reads.
    """
    return snapshot(
        df.repartitionByRange(*sort_cols).withColumn("range_no", F.spark_partition_id())
    )
