"""Range filters for predicate pushdown and data skipping."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELLS = 2**14


def covering_range_filter(values_df: DataFrame, max_ranges: int = 128) -> Column:
    """Build a range predicate that covers every value in a single-column integer DataFrame.

    The ranges exclude the largest gaps between values. Unlike a join, the predicate is pushed down
    to the Parquet reader, which skips files and pages outside the ranges.
    """
    [name] = values_df.columns
    min_value, max_value = values_df.agg(F.min(name), F.max(name)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.expr(f"`{name}` div {(max_value - min_value) // _CELLS + 1}")
    bucket_bounds = (
        values_df.dropna().groupBy(bucket).agg(F.min(name), F.max(name)).toArrow()
    )
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in bucket_bounds.columns[1:])
    split_indices = np.sort(np.argsort(ends[:-1] - starts[1:])[: max_ranges - 1])
    ranges = zip(
        [min_value, *starts[split_indices + 1]], [*ends[split_indices], max_value]
    )
    return F.expr(
        " OR ".join(f"`{name}` >= {low} AND `{name}` <= {high}" for low, high in ranges)
    )
