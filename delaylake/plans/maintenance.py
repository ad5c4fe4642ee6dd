"""Rollover of closed days into history, which keeps the live table small."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from delaylake.schema import FLIGHT_COLUMNS
from delaylake.tables import history, segments

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RolloverCounts:
    """Counts of live rows moved to history, dropped as already covered by it, and kept."""

    moved: int
    covered: int
    kept: int


def roll_over(
    spark: SparkSession,
    live_table: str,
    history_table: str,
    complete_through: date,
    closed_through: date,
) -> RolloverCounts:
    """Move the closed days out of the live table.

    Rows dated after complete_through, up to and including closed_through, are added to history.
    Earlier rows are dropped, since history already covers them. Later and undated rows are kept.

    History is written first, as a load unit whose name changes only after the rows are removed
    from the live table. A retry after an interrupted run therefore overwrites that unit, while a
    run after a successful one writes any late-arriving rows as a new unit.
    """
    if closed_through < complete_through:
        raise ValueError(
            f"closed_through {closed_through} is before {complete_through}"
        )
    flight_date = F.col("fl_date")
    should_move = (flight_date > complete_through) & (flight_date <= closed_through)
    is_covered = flight_date <= complete_through
    should_keep = flight_date.isNull() | (flight_date > closed_through)
    reason = f"rollover-after-{complete_through}"
    with segments.rewriting(spark, live_table) as segment_names:
        flights = segments.read(spark, live_table, segment_names)
        counts = RolloverCounts(
            *flights.agg(
                *map(F.count_if, (should_move, is_covered, should_keep))
            ).first()
        )
        if counts.moved:
            load_unit = f"{reason}-{segments.count_rewrites(spark, live_table, reason)}"
            history.prepare_table(spark, history_table)
            history.replace_unit(
                flights.filter(should_move).select(*FLIGHT_COLUMNS),
                history_table,
                load_unit,
            )
        if counts.moved or counts.covered:
            segments.rewrite(
                flights.filter(should_keep),
                live_table,
                segment_names,
                counts.kept,
                reason,
            )
    log.info("rolled %s over: %s", live_table, counts)
    return counts
