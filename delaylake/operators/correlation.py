"""Pearson correlation between time series with missing values, as a blocked matrix product."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.tables.scratch import snapshot_with_metrics

_RESULT_SCHEMA = "name_a string, name_b string, shared bigint, correlation double"


def correlate_series(
    points: DataFrame, min_shared_days: int, block_size: int = 128
) -> DataFrame:
    """Compute pairwise correlations between daily series over their shared days.

    ``points`` has one row per ``name`` and ``day``, with a finite ``value``. The result has one row
    per pair with at least ``min_shared_days`` in common: ``name_a`` < ``name_b``, the ``shared``
    day count and ``correlation``, which is null if either series is constant on those days.

    A self-join on day would shuffle one row per pair per day. Instead the series are hashed into
    blocks, and each task multiplies the matrices of two blocks. A task holds about 2 * block_size
    series, each bounded by the number of distinct days, and emits only final results.
    """
    series, metrics = snapshot_with_metrics(
        points.groupBy("name")
        .agg(
            F.collect_list(F.struct(F.unix_date("day").alias("day"), "value")).alias(
                "points"
            )
        )
        .where(F.size("points") >= min_shared_days)
        .select(
            "name",
            F.col("points.day").alias("days"),
            F.col("points.value").alias("levels"),
        ),
        names=F.count("*"),
    )
    num_blocks = max(1, math.ceil(metrics["names"] / block_size))
    tile_keys = ["low_block", "high_block"]
    return (
        series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .groupBy(*tile_keys)
        .applyInPandas(_make_tile_correlator(min_shared_days), _RESULT_SCHEMA)
    )


def _make_tile_correlator(
    min_shared_days: int,
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the per-tile function from closures, so executors do not need this package."""

    def to_matrix(tile: pd.DataFrame) -> np.ndarray:
        all_days = np.unique(np.concatenate(tile["days"].to_numpy()))
        matrix = np.full((len(tile), len(all_days)), np.nan)
        for row, (days, values) in enumerate(zip(tile["days"], tile["levels"])):
            matrix[row, np.searchsorted(all_days, days)] = values
        return matrix

    def correlate_pair(first: np.ndarray, second: np.ndarray) -> float:
        pair = np.stack([first, second])[:, ~np.isnan(first) & ~np.isnan(second)]
        return np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan

    def correlate_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("name")
        values = to_matrix(tile)
        observed = (~np.isnan(values)).astype(float)
        centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        left, right = (np.flatnonzero(tile["block"] == block) for block in key)

        shared_days = observed[left] @ observed[right].T
        pair_mask = shared_days >= max(min_shared_days, 1)
        if key[0] == key[1]:
            pair_mask = np.triu(pair_mask, 1)
        rows, columns = np.nonzero(pair_mask)
        x = left[rows]
        y = right[columns]
        n = shared_days[pair_mask]

        def sum_products(
            left_matrix: np.ndarray, right_matrix: np.ndarray
        ) -> np.ndarray:
            return (left_matrix[left] @ right_matrix[right].T)[pair_mask]

        sum_x = sum_products(centred, observed)
        sum_y = sum_products(observed, centred)
        sum_xx = sum_products(centred**2, observed)
        sum_yy = sum_products(observed, centred**2)
        sq_dev_x = sum_xx - sum_x**2 / n
        sq_dev_y = sum_yy - sum_y**2 / n
        with np.errstate(invalid="ignore", divide="ignore"):
            correlations = (
                sum_products(centred, centred) - sum_x * sum_y / n
            ) / np.sqrt(sq_dev_x * sq_dev_y)
        # Near-zero variance on the shared days causes catastrophic cancellation, so recompute.
        for pair in np.flatnonzero(
            (sq_dev_x <= 1e-6 * sum_xx) | (sq_dev_y <= 1e-6 * sum_yy)
        ):
            correlations[pair] = correlate_pair(values[x[pair]], values[y[pair]])

        names = tile["name"].to_numpy()
        return pd.DataFrame(
            {
                "name_a": names[np.minimum(x, y)],
                "name_b": names[np.maximum(x, y)],
                "shared": n.astype("int64"),
                "correlation": pd.array(np.clip(correlations, -1, 1), dtype="Float64"),
            }
        )

    return correlate_tile
