"""Subcommands for the speed layer."""

from argparse import ArgumentParser, Namespace
from datetime import date

from delaylake.cli.lake import (
    Commands,
    Lake,
    add_command,
    add_output_options,
    add_topic_options,
    topic_from_args,
    write_output,
)
from delaylake.errors import DelayLakeError
from delaylake.functions.messages import as_messages
from delaylake.plans import maintenance
from delaylake.sources.topics import Start
from delaylake.streaming import (
    boards,
    closed_hours,
    enrich,
    episodes,
    ingest,
    knock_on,
    monitor,
)
from delaylake.streaming.batches import StreamConfig, await_termination
from delaylake.tables import history, keyed, live, segments

_INGESTS = {
    "all": ingest.start_ingest,
    "readable": ingest.start_checked_ingest,
    "different": ingest.start_deduplicating_ingest,
}
# Streaming queries whose only input is the message stream, keyed by sink table name.
_STREAMS = {
    "airline_totals": boards.start_airline_totals,
    "airline_quantiles": boards.start_airline_quantiles,
    "current_delay": boards.start_current_delay,
    "airline_hours": boards.start_airline_hours,
    "airport_windows": boards.start_airport_windows,
    "flight_days": boards.start_flight_days,
    "route_status": boards.start_route_status,
    "troubled_slots": episodes.start_tracking,
    "knock_on_delays": knock_on.start_flagging,
    "closed_hours": closed_hours.start_closing,
}
_APPENDING_STREAMS = ("knock_on_delays", "route_alerts", "predicted_arrivals")
# Reader function for each sink table.
_READERS = {
    **dict.fromkeys(_STREAMS, keyed.read),
    "troubled_slots": episodes.read_episodes,
    "closed_hours": closed_hours.read_account,
    **dict.fromkeys(_APPENDING_STREAMS, segments.read),
}


def add_commands(commands: Commands) -> None:
    """Register the speed layer subcommands."""
    parser = add_command(commands, ingest_live)
    _add_stream_options(parser)
    mode_options = parser.add_mutually_exclusive_group()
    mode_options.add_argument(
        "--keep", choices=_INGESTS, default="all", help="which messages to store"
    )
    mode_options.add_argument(
        "--monitor", action="store_true", help="also record throughput and lag"
    )

    parser = add_command(commands, stream)
    parser.add_argument("table", choices=_READERS)
    parser.add_argument(
        "--model", help="folder of the saved model, for predicted_arrivals"
    )
    _add_stream_options(parser)

    parser = add_command(commands, show_stream)
    parser.add_argument("table", choices=[*_READERS, "quarantine", "lag"])
    add_output_options(parser)

    parser = add_command(commands, import_live)
    parser.add_argument("name", help="name under which the flights are stored once")
    parser.add_argument("path", help="Parquet file or folder of flights")

    parser = add_command(commands, compact)
    parser.add_argument(
        "--table", choices=_APPENDING_STREAMS, help="default: the live table"
    )
    parser.add_argument("--file-bytes", type=int, default=segments.TARGET_FILE_BYTES)

    parser = add_command(commands, roll_over)
    parser.add_argument(
        "complete_through", type=date.fromisoformat, help="last day in history"
    )
    parser.add_argument(
        "closed_through", type=date.fromisoformat, help="last day to move"
    )

    parser = add_command(commands, replay)
    parser.add_argument(
        "path", help="Parquet file or folder of flights with an ingest_ts"
    )
    add_topic_options(parser)


def ingest_live(lake: Lake, args: Namespace) -> None:
    """Append messages from a topic to the live table until stopped."""
    topic = topic_from_args(args)
    config = _run_config_from_args(args)
    if args.monitor:
        await_termination(
            monitor.start_monitored_ingest(lake.spark, topic, lake.live, config)
        )
    else:
        await_termination(
            _INGESTS[args.keep](
                topic.stream(lake.spark, config.progress), lake.live, config
            )
        )


def stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming query that updates a live metrics table until stopped."""
    table = lake.table(args.table)
    config = _run_config_from_args(args)
    messages = topic_from_args(args).stream(lake.spark, config.progress)
    if args.table == "route_alerts":
        flights = history.read(lake.spark, lake.history)
        await_termination(enrich.start_route_alerts(messages, flights, table, config))
    elif args.table == "predicted_arrivals":
        if not args.model:
            raise DelayLakeError(
                "predicted_arrivals needs --model; see train-arrival-model"
            )
        await_termination(
            enrich.start_arrival_scoring(messages, args.model, table, config)
        )
    else:
        await_termination(_STREAMS[args.table](messages, table, config))


def show_stream(lake: Lake, args: Namespace) -> None:
    """Show a stream's output so far, or the ingest job's quarantine table or lag metrics."""
    if args.table == "quarantine":
        result = segments.read(lake.spark, ingest.quarantine_table(lake.live))
    elif args.table == "lag":
        result = monitor.read_batch_metrics(lake.spark, lake.live)
    else:
        result = _READERS[args.table](lake.spark, lake.table(args.table))
    write_output(result, lake, args)


def import_live(lake: Lake, args: Namespace) -> None:
    """Import recorded flights, e.g. from a legacy system, into the live table."""
    live.import_rows(lake.spark.read.parquet(args.path), lake.live, args.name)


def compact(lake: Lake, args: Namespace) -> None:
    """Compact the small files created by frequent appends."""
    if args.table:
        segments.compact(lake.spark, lake.table(args.table), args.file_bytes)
    else:
        live.compact(lake.spark, lake.live, args.file_bytes)


def roll_over(lake: Lake, args: Namespace) -> None:
    """Move closed days from the live table to the history table."""
    maintenance.roll_over(
        lake.spark, lake.live, lake.history, args.complete_through, args.closed_through
    )


def replay(lake: Lake, args: Namespace) -> None:
    """Publish recorded flights to a topic to test or backfill the speed layer."""
    topic_from_args(args).send(as_messages(lake.spark.read.parquet(args.path)))


def _add_stream_options(parser: ArgumentParser) -> None:
    add_topic_options(parser)
    parser.add_argument(
        "--progress", required=True, help="shared folder for this job's progress"
    )
    parser.add_argument(
        "--start", choices=list(Start), help="where to begin the first time"
    )
    parser.add_argument(
        "--interval", default=StreamConfig.interval, help="time between micro-batches"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="end when all messages are read"
    )
    parser.add_argument(
        "--state-partitions", type=int, default=StreamConfig.state_partitions
    )


def _run_config_from_args(args: Namespace) -> StreamConfig:
    return StreamConfig(
        args.progress, args.interval, args.catch_up, args.state_partitions
    )
