"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from delaylake.errors import DelayLakeError
from delaylake.tables.files import SharedPath

_snapshot_folders: dict[str, str] = {}
_interim_folder: ContextVar[str | None] = ContextVar("interim_folder", default=None)


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the application's scratch directory."""
    app_dir = (
        f"{_get_checkpoint_dir(spark)}/delaylake-{spark.sparkContext.applicationId}"
    )
    return f"{app_dir}/{uuid.uuid4().hex}"


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch space and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it computes the
    rows only once and still allows column pruning and predicate pushdown. The files are kept until
    the application exits, unless they belong to an ``interim`` result.
    """
    path = f"{_interim_folder.get() or _get_snapshot_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def snapshot_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a ``snapshot`` and aggregate metrics computed in the same pass."""
    return run_with_metrics(rows, aggregates, snapshot)


@contextmanager
def interim(spark: SparkSession, steps: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Run ``steps`` and yield its result, which is readable until the context exits.

    Snapshots created by ``steps`` are deleted on exit. Those created in the ``with`` body are kept.
    """
    temp_dir = f"{_get_snapshot_folder(spark)}/{uuid.uuid4().hex}"
    context = copy_context()
    context.run(_interim_folder.set, temp_dir)
    with SharedPath(spark, temp_dir).claim_for_block():
        yield context.run(steps)


def run_with_metrics(
    rows: DataFrame,
    aggregates: Mapping[str, Column],
    action: Callable[[DataFrame], Any],
) -> tuple[Any, dict[str, Any]]:
    """Run an action that scans all rows once and return its result with the observed metrics.

    Metrics are collected in the action's final stage, where retried tasks are counted only once.
    """
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return action(rows.observe(observation, *metric_columns)), observation.get


def _get_snapshot_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _snapshot_folders:
        snapshot_dir = new_folder(spark)
        SharedPath(spark, snapshot_dir).claim_until_exit()
        _snapshot_folders[app_id] = snapshot_dir
    return _snapshot_folders[app_id]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise DelayLakeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="delaylake-"))
    return sc.getCheckpointDir()
