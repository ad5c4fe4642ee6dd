"""Detect late departures that follow a late arrival (the feeder) of the same airline and airport.

A stream-stream join would pair every late arrival at a hub with every late departure. Instead, time
is bucketed into slots of length ``FEEDER_LOOKBACK``, keeping only each slot's first and last
feeder. A departure matches if and only if the first feeder in its own slot precedes it, or the last
feeder in the previous slot is within the lookback. Unmatched departures are buffered in a state
table, since their feeder's message may arrive later.
"""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.functions.measures import LATE_THRESHOLD_MINUTES
from delaylake.functions.messages import parse_flights
from delaylake.functions.times import to_microseconds, time_bucket_index
from delaylake.operators.frames import cached
from delaylake.operators.lookup import Lookup
from delaylake.schema import CARRIER, POSITION_COLUMNS
from delaylake.streaming import batches
from delaylake.streaming.batches import MicroBatch, StreamConfig
from delaylake.tables import segments

FEEDER_LOOKBACK = timedelta(hours=2)

# A cell is one (airline, airport) hash bucket in one time slot. State tables are clustered by cell.
_CELLS_PER_SLOT = 1024
_JOIN_KEYS = [CARRIER, "origin", "cell"]
_DEPARTURE_COLUMNS = [*POSITION_COLUMNS, "msg_ts", CARRIER, "origin", "dep_delay"]
# Predicates for the feeders known after ("now") and before the current batch.
_AS_OF_FILTERS = {"now": "true", "before": "NOT is_new"}


def start_flagging(
    messages: DataFrame, table: str, run: StreamConfig
) -> StreamingQuery:
    """Append each knock-on departure once, as soon as both it and a feeder have been received.

    State is stored in ``<table>_feeders`` and ``<table>_waiting``. Each batch reads only the cells
    relevant to its own flights. Departures that have since been matched are pruned from the waiting
    table during compaction.
    """
    feeder_table = f"{table}_feeders"
    waiting_table = f"{table}_waiting"
    late_flights = (
        parse_flights(messages)
        .filter(
            f"{CARRIER} IS NOT NULL AND greatest(dep_delay, arr_delay) >= {LATE_THRESHOLD_MINUTES}"
        )
        .withColumn("slot", time_bucket_index("msg_ts", FEEDER_LOOKBACK))
        .drop("msg_value", "fl_date", "cancelled")
    )

    def process_batch(batch: MicroBatch) -> None:
        def match_feeders(departures: DataFrame, feeders: DataFrame) -> DataFrame:
            bounds_lookup = Lookup.measure(
                cache_stack.enter_context(cached(_get_feeder_bounds(feeders)))
            )
            joined_df = bounds_lookup.joined_to(
                departures, _JOIN_KEYS, "left", "msg_offset"
            )
            return joined_df.select(
                *departures.columns, *map(_has_feeder, _AS_OF_FILTERS)
            )

        def read_state(state_table: str, cells: DataFrame) -> DataFrame:
            return batch.earlier(state_table, near=cells).withColumn(
                "is_new", F.lit(False)
            )

        def prune_matched(waiting_df: DataFrame) -> DataFrame:
            known_feeders = read_state(feeder_table, _shift_cells(waiting_df, -1, 0))
            return (
                match_feeders(waiting_df, known_feeders)
                .filter("NOT fed_before")
                .select(waiting_df.columns)
            )

        with ExitStack() as cache_stack:
            flights = cache_stack.enter_context(cached(batch.rows))
            departures = _select_late_departures(flights)
            feeders = _feeders(flights)
            candidate_cells = _shift_cells(departures, -1, 0).union(
                _shift_cells(feeders, -1, 0, 1)
            )
            match_results = match_feeders(
                _mark_as_new(departures).union(
                    read_state(waiting_table, _shift_cells(feeders, 0, 1))
                ),
                _mark_as_new(feeders).union(read_state(feeder_table, candidate_cells)),
            )
            newly_matched_df = match_results.filter(
                "fed_now AND (is_new OR NOT fed_before)"
            )
            unmatched_df = match_results.filter("is_new AND NOT fed_now")
            batch.append(newly_matched_df.select(_DEPARTURE_COLUMNS), table, "msg_ts")
            batch.append(
                unmatched_df.select(departures.columns),
                waiting_table,
                "cell",
                prune_matched,
            )
            batch.append(feeders, feeder_table, "cell")

    segments.create(
        messages.sparkSession, table, late_flights.select(_DEPARTURE_COLUMNS).schema
    )
    segments.create(
        messages.sparkSession,
        waiting_table,
        _select_late_departures(late_flights).schema,
    )
    segments.create(messages.sparkSession, feeder_table, _feeders(late_flights).schema)
    return batches.start(late_flights, run, process_batch)


def _select_late_departures(flights: DataFrame) -> DataFrame:
    late_departures = flights.filter(
        f"origin IS NOT NULL AND dep_delay >= {LATE_THRESHOLD_MINUTES}"
    )
    return late_departures.select(*_DEPARTURE_COLUMNS, _cell_id("origin"))


def _feeders(flights: DataFrame) -> DataFrame:
    """Return each slot's first and last late arrival, with dest renamed to origin for the join."""
    return (
        flights.filter(f"dest IS NOT NULL AND arr_delay >= {LATE_THRESHOLD_MINUTES}")
        .groupBy(CARRIER, "dest", _cell_id("dest"))
        .agg(F.min("msg_ts"), F.max("msg_ts"))
        .toDF(*_JOIN_KEYS, "first_ts", "last_ts")
    )


def _cell_id(airport_col: str) -> Column:
    bucket = F.pmod(F.xxhash64(CARRIER, airport_col), _CELLS_PER_SLOT)
    return (F.col("slot") * _CELLS_PER_SLOT + bucket).alias("cell")


def _shift_cells(df: DataFrame, *slot_offsets: int) -> DataFrame:
    """Return each row's cell ID shifted by each slot offset, within the same hash bucket."""
    shifted_cells = (
        F.col("cell") + offset * _CELLS_PER_SLOT for offset in slot_offsets
    )
    return df.select(F.explode(F.array(*shifted_cells)).alias("cell"))


def _mark_as_new(df: DataFrame) -> DataFrame:
    return df.withColumn("is_new", F.lit(True))


def _get_feeder_bounds(feeders: DataFrame) -> DataFrame:
    """Return the slot's first feeder time and the previous slot's last for each join key.

    Both bounds are computed once per entry in ``_AS_OF_FILTERS``.
    """
    bound_aggs = [
        F.expr(
            f"{agg_fn}({bound}_ts) FILTER (WHERE ahead = {offset} AND {predicate}) AS {bound}_{moment}"
        )
        for moment, predicate in _AS_OF_FILTERS.items()
        for agg_fn, bound, offset in (("min", "first", 0), ("max", "last", 1))
    ]
    exploded_df = feeders.selectExpr("*", "explode(array(0, 1)) AS ahead")
    target_cell = F.col("cell") + F.col("ahead") * _CELLS_PER_SLOT
    return (
        exploded_df.withColumn("cell", target_cell).groupBy(_JOIN_KEYS).agg(*bound_aggs)
    )


def _has_feeder(moment: str) -> Column:
    same_slot_match = f"first_{moment} < msg_ts"
    prev_slot_match = f"unix_micros(msg_ts) - unix_micros(last_{moment}) <= {to_microseconds(FEEDER_LOOKBACK)}"
    return F.expr(
        f"coalesce({same_slot_match} OR {prev_slot_match}, false) AS fed_{moment}"
    )
