"""Reports that combine and compare live and historical flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.measures import (
    all_not_null,
    metric_aggregates,
    is_finite,
    metrics_from_totals,
    sum_where,
    totals,
)
from delaylake.operators.lookup import Lookup
from delaylake.operators.quantiles import rank_in_population
from delaylake.plans import routes
from delaylake.schema import CARRIER, CODE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables.scratch import snapshot_with_metrics


def unified_airlines(live: DataFrame, history: DataFrame) -> DataFrame:
    """Return airline metrics across historical and live flights.

    Only live flights after the last historical date are included, to avoid double counting.
    """
    measures = ("dep_delay", "cancelled")
    history_totals, metrics = snapshot_with_metrics(
        history.groupBy(CARRIER).agg(
            *totals(*measures), F.max("fl_date").alias("last_day")
        ),
        cutoff=F.max(F.unix_date("last_day")),
    )
    new_flights = live.filter(all_not_null("fl_date"))
    if metrics["cutoff"] is not None:
        new_flights = new_flights.filter(
            F.col("fl_date") > F.date_from_unix_date(F.lit(metrics["cutoff"]))
        )
    live_totals = new_flights.groupBy(CARRIER).agg(
        *totals(*measures), F.lit(True).alias("is_live")
    )
    return (
        live_totals.unionByName(
            history_totals.drop("last_day").withColumn("is_live", F.lit(False))
        )
        .groupBy(CARRIER)
        .agg(
            sum_where(~F.col("is_live"), "total_flights").alias("history_rows"),
            sum_where(F.col("is_live"), "total_flights").alias("live_rows"),
            *metrics_from_totals(*measures),
        )
        .drop("total_flights")
    )


def layer_overlap(live: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each airline's flight count and mean delay on dates present in both layers.

    A rollover deletes the live rows for these dates, so this shows whether history fully covers
    them. The history scan is limited to the live date range.
    """

    def aggregate_daily(flights: DataFrame, layer: str) -> DataFrame:
        by_day = flights.filter(all_not_null("fl_date")).groupBy("fl_date", CARRIER)
        return by_day.agg(*metric_aggregates("dep_delay"), F.lit(layer).alias("layer"))

    day = F.unix_date("fl_date")
    live_daily, date_range = snapshot_with_metrics(
        aggregate_daily(live, "live"), first=F.min(day), last=F.max(day)
    )
    start_date, end_date = (
        F.date_from_unix_date(F.lit(date_range[bound])) for bound in ("first", "last")
    )
    history_daily = aggregate_daily(
        history.filter(F.col("fl_date").between(start_date, end_date)), "history"
    )
    layers = ("history", "live")
    comparison_df = (
        history_daily.unionByName(live_daily)
        .groupBy("fl_date", CARRIER)
        .agg(
            *(
                F.expr(f"sum(if(layer = '{n}', total_flights, 0)) AS {n}_rows")
                for n in layers
            ),
            *(
                F.expr(f"max(if(layer = '{n}', avg_dep_delay, NULL)) AS {n}_delay")
                for n in layers
            ),
        )
    )
    max_counts = (
        F.max(f"{layer}_rows").over(Window.partitionBy("fl_date")) for layer in layers
    )
    return (
        comparison_df.withColumn("in_both", F.least(*max_counts) > 0)
        .filter("in_both")
        .drop("in_both")
    )


def routes_against_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each live route's mean departure delay with its historical baseline.

    Only routes flown regularly in the historical data have a baseline.
    """
    live_stats = (
        live.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("live_flights"),
            F.avg("dep_delay").alias("live_avg_delay"),
        )
    )
    baseline_df = routes.quality(history).selectExpr(
        *ROUTE_COLUMNS, "avg_dep_delay AS history_avg_delay"
    )
    excess_delay = F.col("live_avg_delay") - F.col("history_avg_delay")
    return live_stats.join(baseline_df, list(ROUTE_COLUMNS), "left").withColumn(
        "excess_delay", excess_delay
    )


def delay_percentiles(live: DataFrame, history: DataFrame) -> DataFrame:
    """For each live flight, return the fraction of its route's past delays at or below its own."""
    valid_live = live.filter(is_finite("dep_delay"))
    valid_history = history.filter(
        is_finite("dep_delay") & all_not_null(*ROUTE_COLUMNS)
    )
    ranks = Lookup.store(
        rank_in_population(valid_live, valid_history, ROUTE_COLUMNS, "dep_delay")
    )
    return ranks.joined_to(valid_live, [*ROUTE_COLUMNS, "dep_delay"], "left").select(
        "ingest_ts",
        *CODE_COLUMNS,
        "dep_delay",
        F.coalesce("value_count", F.lit(0)).alias("history_rows"),
        F.try_divide("not_above", "value_count").alias("share_not_above"),
    )
