"""Subcommand that prints the dashboard."""

import logging
import time
from argparse import Namespace

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from delaylake.cli.lake import Commands, Lake, add_command
from delaylake.errors import MissingTableError
from delaylake.plans import serving
from delaylake.tables import catalog, segments

log = logging.getLogger(__name__)

# A refresh fails if another process replaces files mid-read; a retry picks up the new files.
_ATTEMPTS = 3


def add_commands(commands: Commands) -> None:
    """Register the dashboard subcommand."""
    parser = add_command(commands, panel)
    parser.add_argument(
        "--every", type=float, default=2, help="seconds between refreshes"
    )
    parser.add_argument(
        "--once", action="store_true", help="print the panel once and end"
    )


def panel(lake: Lake, args: Namespace) -> None:
    """Print the all-time rankings once and refresh the live metrics periodically."""
    has_rankings, failures = False, 0
    while True:
        try:
            has_rankings = has_rankings or _print_batch_rankings(lake)
            _print_live_figures(lake)
        except (Py4JJavaError, PySparkException) as error:
            failures += 1
            if failures == _ATTEMPTS:
                raise
            log.warning("the refresh failed and will be repeated: %.200s", error)
        else:
            failures = 0
            if args.once:
                return
        time.sleep(args.every)


def _print_batch_rankings(lake: Lake) -> bool:
    lake.open(lake.airlines, lake.routes)
    try:
        rankings = {
            "Airlines by delay": serving.airlines_by_delay(lake.spark, lake.airlines),
            "Most cancelled": serving.airlines_by_cancellations(
                lake.spark, lake.airlines
            ),
            "Worst routes": serving.worst_routes(lake.spark, lake.routes),
        }
    except MissingTableError as error:
        print(f"No rankings yet: {error}")
        return False
    for title, ranking in rankings.items():
        _print_table(lake, title, ranking.toArrow())
    return True


def _print_live_figures(lake: Lake) -> None:
    if not catalog.exists(lake.spark, lake.live):
        lake.open(lake.live)
    delays, recent = (
        _read_live_metrics(lake)
        if catalog.exists(lake.spark, lake.live)
        else (None, None)
    )
    total = delays["total_processed"][0].as_py() if delays else 0
    print(f"Flights processed: {total:,}", flush=True)
    if total:
        _print_table(lake, "Live delays", delays.drop_columns("total_processed"))
        _print_table(lake, "Most recent flights", recent)


def _read_live_metrics(lake: Lake) -> tuple[pa.Table, pa.Table]:
    """Read the live metrics, retrying after a concurrent compaction since rows may be missing."""
    while True:
        rewrite_count = segments.count_rewrites(lake.spark, lake.live)
        catalog.sync_partitions(lake.spark, lake.live)
        live_panel = serving.LivePanel.refresh(lake.spark, lake.live)
        metrics = (
            live_panel.airline_delays().toArrow(),
            live_panel.recent_flights().toArrow(),
        )
        if segments.count_rewrites(lake.spark, lake.live) == rewrite_count:
            return metrics


def _print_table(lake: Lake, title: str, rows: pa.Table) -> None:
    print(title)
    lake.spark.createDataFrame(rows).show(len(rows), truncate=24)
