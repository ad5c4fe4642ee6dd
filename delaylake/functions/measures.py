"""Delay and cancellation metrics, and the partial aggregates used to roll them up.

Averages ignore nulls, are null when there are no values, and propagate NaN and infinities. Reports
that need to exclude non-finite values should apply ``finite_or_null`` first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15
# A route needs more than this many flights to count as regular and have meaningful metrics.
REGULAR_ROUTE_FLIGHTS = 50

# Maps each measure to its output metric name and the scale factor applied to its mean.
_METRIC_SPECS = {
    "dep_delay": ("avg_dep_delay", 1),
    "arr_delay": ("avg_arr_delay", 1),
    "cancelled": ("cancel_pct", 100),
}
_PARTIAL_AGGREGATES = ("sum", "count")


def is_finite(col_name: str) -> Column:
    """Return whether the value is finite, or null for null input."""
    return F.expr(_is_finite_sql(col_name))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN {_is_finite_sql(col_name)} THEN {col_name} END")


def all_not_null(*col_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def metric_aggregates(*measures: str) -> list[Column]:
    """Return aggregate expressions for total_flights and each measure's output metric."""
    return [
        F.expr("count(*) AS total_flights"),
        *(_metric_column(m, f"avg({m})") for m in measures),
    ]


def totals(*measures: str) -> list[Column]:
    """Return additive aggregates over flights: total_flights, <measure>_sum and <measure>_count."""
    partial_aggs = (
        F.expr(f"{agg}({m}) AS {m}_{agg}")
        for agg in _PARTIAL_AGGREGATES
        for m in measures
    )
    return [F.expr("count(*) AS total_flights"), *partial_aggs]


def merge_totals(*measures: str) -> list[Column]:
    """Return aggregate expressions that roll up ``totals`` rows to a coarser grain."""
    partial_cols = (
        f"{measure}_{agg}" for agg in _PARTIAL_AGGREGATES for measure in measures
    )
    return [
        F.expr(f"sum({name}) AS {name}") for name in ("total_flights", *partial_cols)
    ]


def metrics_from_totals(*measures: str) -> list[Column]:
    """Return aggregates over ``totals`` rows, equal to ``metric_aggregates`` on the raw flights."""
    means = (
        _metric_column(m, f"try_divide(sum({m}_sum), sum({m}_count))") for m in measures
    )
    return [F.expr("sum(total_flights) AS total_flights"), *means]


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a count column over the rows matching a condition; 0 if none match."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _is_finite_sql(col_name: str) -> str:
    """Build a range predicate that supports Parquet pushdown. Spark orders NaN above infinity."""
    return f"{col_name} > double('-inf') AND {col_name} < double('inf')"


def _metric_column(measure: str, mean_sql: str) -> Column:
    name, factor = _METRIC_SPECS[measure]
    return F.expr(f"{mean_sql} * {factor} AS {name}")
