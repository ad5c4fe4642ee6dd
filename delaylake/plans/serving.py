"""Dashboard queries: rankings from the gold tables, and the live panel.

Every call reads the table's latest state. Rankings sort NaN first and null last, and break ties
by airline or airport code, so the order is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylake.operators.ranking import rank_rows
from delaylake.schema import CARRIER, CODE_COLUMNS, ROUTE_COLUMNS
from delaylake.tables import catalog, live


def airlines_by_delay(
    spark: SparkSession, airline_table: str, top: int | None = None
) -> DataFrame:
    """Rank airlines by mean departure delay, highest first."""
    airlines = rank_rows(
        _read_gold(spark, airline_table), [F.desc("avg_dep_delay"), CARRIER], top
    )
    return airlines.select(CARRIER, "total_flights", "avg_dep_delay", "place")


def airlines_by_cancellations(spark: SparkSession, airline_table: str) -> DataFrame:
    """Rank airlines by cancellation rate, highest first."""
    airlines = rank_rows(
        _read_gold(spark, airline_table), [F.desc("cancel_pct"), CARRIER]
    )
    return airlines.select(CARRIER, "cancel_pct", "place")


def worst_routes(spark: SparkSession, route_table: str, top: int = 10) -> DataFrame:
    """Return the routes with the highest mean departure delay."""
    return rank_rows(
        _read_gold(spark, route_table), [F.desc("avg_dep_delay"), *ROUTE_COLUMNS], top
    )


@dataclass(frozen=True)
class LivePanel:
    """Metrics for the live panel. Create a new instance for each refresh."""

    flights: DataFrame

    @classmethod
    def refresh(cls, spark: SparkSession, live_table: str) -> "LivePanel":
        """Create a panel from the current contents of the live table."""
        return cls(live.read(spark, live_table))

    def total_flights(self) -> DataFrame:
        """Return one row with the count of flights processed, including malformed messages."""
        return self.flights.agg(F.count("*").alias("total_flights"))

    def airline_delays(self) -> DataFrame:
        """Rank airlines by mean departure delay, highest first, with the total count per row."""
        airlines = self.flights.groupBy(CARRIER).agg(
            F.avg("dep_delay").alias("avg_delay"), F.count("*").alias("flights")
        )
        total_processed = (
            F.sum("flights").over(Window.partitionBy()).alias("total_processed")
        )
        ranked = rank_rows(airlines, [F.desc("avg_delay"), CARRIER])
        return ranked.select(CARRIER, "avg_delay", "place", total_processed)

    def recent_flights(self, top: int = 10) -> DataFrame:
        """Return the most recent flights by flight date, then by send time (``ingest_ts``)."""
        display_columns = [*CODE_COLUMNS, "dep_delay", "cancelled"]
        sort_keys = [F.desc("fl_date"), F.desc("ingest_ts"), *display_columns]
        return rank_rows(self.flights.drop("arr_delay"), sort_keys, top).select(
            "place", "fl_date", *display_columns
        )


def _read_gold(spark: SparkSession, table: str) -> DataFrame:
    return catalog.read_latest(spark, table, built_by="the gold build")
