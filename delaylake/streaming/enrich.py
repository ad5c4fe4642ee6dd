"""Streaming jobs that enrich live flights with historical baselines and model predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.measures import is_finite
from delaylake.functions.messages import parse_flights
from delaylake.operators.effects import EffectsModel
from delaylake.operators.frames import create_df_from_records
from delaylake.operators.lookup import Lookup
from delaylake.plans import predictions, routes
from delaylake.schema import CODE_COLUMNS, POSITION_COLUMNS, ROUTE_COLUMNS
from delaylake.streaming import batches
from delaylake.streaming.batches import StreamConfig
from delaylake.tables import segments


def start_route_alerts(
    messages: DataFrame,
    history: DataFrame,
    table: str,
    run: StreamConfig,
    excess_minutes: float = 30,
) -> StreamingQuery:
    """Append an alert for each departure delay more than excess_minutes above its route's average.

    Only regular routes are checked. Their baselines are computed from history once, at job startup.
    """
    baselines = routes.quality(history).select(
        *ROUTE_COLUMNS, F.col("avg_dep_delay").alias("usual_delay")
    )
    baseline_lookup = Lookup.store(baselines.filter(is_finite("usual_delay")))

    def build_alerts(flights: DataFrame) -> DataFrame:
        return (
            baseline_lookup.joined_to(flights, ROUTE_COLUMNS, salt="msg_offset")
            .filter(F.col("dep_delay") > F.col("usual_delay") + excess_minutes)
            .select(*POSITION_COLUMNS, *CODE_COLUMNS, "dep_delay", "usual_delay")
        )

    return _start_batch_join(parse_flights(messages), build_alerts, table, run)


def start_arrival_scoring(
    messages: DataFrame, model_dir: str, table: str, run: StreamConfig
) -> StreamingQuery:
    """Score each departed flight with a saved model and append its predicted arrival delay."""
    model = EffectsModel.load(messages.sparkSession, model_dir)

    def score_flights(flights: DataFrame) -> DataFrame:
        scored_df = predictions.predict_arrivals(model, flights)
        return scored_df.select(
            *POSITION_COLUMNS, "dep_delay", "arr_delay", "predicted_arr_delay"
        )

    return _start_batch_join(
        parse_flights(messages).filter(is_finite("dep_delay")),
        score_flights,
        table,
        run,
    )


def _start_batch_join(
    flights: DataFrame,
    join_fn: Callable[[DataFrame], DataFrame],
    table: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Join each micro-batch separately, since hot keys can only be detected and salted per batch."""
    spark = flights.sparkSession
    segments.create(
        spark, table, join_fn(create_df_from_records(spark, [], flights.schema)).schema
    )
    return batches.start(
        flights, run, lambda batch: batch.append(join_fn(batch.rows), table)
    )
