"""Percentiles and ranks of finite values, computed without loading a whole group into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import row_hash
from delaylake.operators.lookup import Lookup
from delaylake.operators.running import magnitude_bucket, with_running_aggregates
from delaylake.tables.scratch import snapshot


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    above: int = 0,
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each group, using value counts.

    Quantile q is at position q * (n - 1) of the sorted values, with linear interpolation.
    Groups with at most ``above`` values are filtered out before sorting.
    """
    counts = snapshot(df.groupBy(*keys, value_col).agg(F.count("*").alias("copies")))
    if above:
        keyed_df = counts.withColumn("_group", row_hash(keys))
        group_sizes = keyed_df.groupBy("_group").agg(F.sum("copies").alias("size"))
        large_groups = Lookup.store(
            group_sizes.filter(F.col("size") > above).drop("size")
        )
        counts = large_groups.joined_to(keyed_df, ["_group"], "left_semi").drop(
            "_group"
        )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("not_above") > position, F.col(value_col)))

    def percentile(quantile: float) -> Column:
        position = (F.col("value_count") - 1) * quantile
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (position - F.floor(position)) * (high - low)

    return (
        _with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys, "value_count")
        .agg(
            *(percentile(quantile).alias(name) for name, quantile in quantiles.items())
        )
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``exact_percentiles`` with a small mergeable sketch per group; supports streaming.

    Each estimate is one of the group's n values, within rank_error * n of the exact rank.
    """
    sketch = F.percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    agg_df = df.groupBy(*keys).agg(
        F.count("*").alias("value_count"), sketch.alias("estimates")
    )
    quantile_cols = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    )
    return agg_df.select(*keys, "value_count", *quantile_cols)


def rank_in_population(
    probes: DataFrame, population: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each distinct (keys, value) in ``probes`` within its group in ``population``.

    Returns ``value_count``, the group size, and ``not_above``, the number of values less than or
    equal to the probe value. The inputs are unioned and sorted together to avoid a non-equi join.
    """

    def tag_source(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(*keys, value_col, F.lit(is_probe).alias("is_probe"))

    counts = (
        tag_source(population, False)
        .unionByName(tag_source(probes, True))
        .groupBy(*keys, value_col)
        .agg(
            F.count_if(~F.col("is_probe")).alias("copies"),
            F.max("is_probe").alias("is_probe"),
        )
    )
    ranked_df = _with_cumulative_counts(snapshot(counts), keys, value_col).filter(
        "is_probe"
    )
    return ranked_df.select(*keys, value_col, "value_count", "not_above")


def distributed_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Assign rows to equal-sized tiles numbered from 0, like ``ntile`` without a single-task sort.

    The first ``order_by`` column must contain finite numbers. Earlier tiles take the remainder.
    """
    numbered_df = with_running_aggregates(
        df.withColumn("_one", F.lit(1)),
        [],
        magnitude_bucket(order_by[0]),
        order_by,
        ["_one"],
    )
    row_index = F.coalesce("_one_before", F.lit(0))
    row_count = F.col("_one_overall")
    tile_size = F.floor(row_count / num_tiles)
    remainder = row_count % num_tiles
    tile = F.greatest(
        row_index / (tile_size + 1), F.try_divide(row_index - remainder, tile_size)
    )
    return numbered_df.select(*df.columns, F.floor(tile).cast("int").alias(output_col))


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count (``not_above``) and group size (``value_count``) to value counts."""
    running_df = with_running_aggregates(
        counts, keys, magnitude_bucket(value_col), [value_col], ["copies"]
    )
    cumulative_count = F.coalesce("copies_before", F.lit(0)) + F.col("copies")
    return running_df.withColumns(
        {"not_above": cumulative_count, "value_count": F.col("copies_overall")}
    )
