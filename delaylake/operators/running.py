"""Running sum, min and max over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add aggregates over each group's preceding rows (``<value>_before``) and all its rows
    (``<value>_overall``).

    A plain window would send a whole group to one task. Instead, each bucket is a separate window
    partition, starting with an offset row that aggregates all preceding buckets. ``bucket`` must be
    non-decreasing in the sort order, and ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``.
    ``<value>_before`` is null for the first row of a group.
    """
    bucketed_df = df.withColumns({"_bucket": bucket, "_is_row": F.lit(True)})
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(*(agg_func(name).alias(f"_{name}") for name in value_cols))
        .select(
            *keys,
            "_bucket",
            F.lit(False).alias("_is_row"),
            *(
                agg_func(f"_{name}").over(preceding_buckets).alias(name)
                for name in value_cols
            ),
            *(
                agg_func(f"_{name}").over(all_buckets).alias(f"_{name}_all")
                for name in value_cols
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *df.columns,
            "_is_row",
            *(
                agg_func(name).over(preceding_rows).alias(f"{name}_before")
                for name in value_cols
            ),
            *(
                F.first(f"_{name}_all").over(preceding_rows).alias(f"{name}_overall")
                for name in value_cols
            ),
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def magnitude_bucket(col_name: str) -> Column:
    """Return a log-scale bucket of finite numbers for ``with_running_aggregates``.

    Buckets are narrow near zero and wide in the tails.
    """
    return F.floor(4 * F.signum(col_name) * F.log1p(F.abs(col_name)))
