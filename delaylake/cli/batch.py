"""Subcommands for the batch layer."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from delaylake.cli.lake import (
    Commands,
    Lake,
    add_command,
    add_output_options,
    write_output,
)
from delaylake.plans import (
    corrections,
    estimates,
    gold,
    increments,
    loads,
    predictions,
    quality,
    yearly,
)
from delaylake.plans.uploads import Upload, build_file_inventory
from delaylake.sources.csv_tree import read_csv_tree
from delaylake.sources.text_tree import list_files, read_lines
from delaylake.tables import history


def add_commands(commands: Commands) -> None:
    """Register the batch layer subcommands."""
    csv_jobs = (
        reload_history,
        load_years,
        run_batch,
        check_upload,
        load_upload,
        merge_corrections,
    )
    parsers = {job: add_command(commands, job) for job in csv_jobs}
    for parser in parsers.values():
        parser.add_argument("folder", help="root of a tree of CSV files")
    for job in (reload_history, load_years, run_batch):
        read_options = parsers[job].add_mutually_exclusive_group()
        read_options.add_argument(
            "--multi-line", action="store_true", help="fields hold line breaks"
        )
        if job is not run_batch:
            read_options.add_argument(
                "--mixed-layouts",
                action="store_true",
                help="files differ in their columns",
            )
    parsers[load_years].add_argument(
        "--years", type=int, nargs="+", help="default: all found"
    )
    parsers[load_years].add_argument(
        "--mode", choices=list(yearly.LoadMode), default="replace"
    )
    parsers[check_upload].add_argument("check", choices=["files", "headers", "losses"])
    add_output_options(parsers[check_upload])
    parsers[load_upload].add_argument(
        "--keep",
        choices=["sound-lines", "last-per-flight", "all"],
        default="sound-lines",
        help="which records to store; the last two keep flight numbers for merge-corrections",
    )

    parser = add_command(commands, diff_redelivery)
    parser.add_argument("old_folder")
    parser.add_argument("new_folder")
    parser.add_argument("--years", type=int, nargs="+", help="default: all found")
    add_output_options(parser)

    add_command(commands, ingest_export).add_argument(
        "path", help="Parquet file or folder"
    )
    add_command(commands, build_gold)
    add_command(commands, build_airports)
    add_command(commands, split_history)
    add_output_options(add_command(commands, sketch_routes))
    add_command(commands, train_arrival_model).add_argument(
        "model", help="new folder for it"
    )

    parser = add_command(commands, refresh_routes)
    parser.add_argument("increment", help="name under which the flights count once")
    parser.add_argument("path", help="Parquet file or folder of flights")


def reload_history(lake: Lake, args: Namespace) -> None:
    """Overwrite the history table with all CSV files under a folder."""
    if args.mixed_layouts:
        loads.reload_from_records(_upload(lake, args.folder).records(), lake.history)
    else:
        loads.reload_from_csv(lake.spark, args.folder, lake.history, args.multi_line)


def load_years(lake: Lake, args: Namespace) -> None:
    """Load year folders into the history table; a failed year does not block the others."""

    def read_folder(spark: SparkSession, folder: str) -> DataFrame:
        if args.mixed_layouts:
            return Upload.from_tree(spark, folder).records()
        return read_csv_tree(spark, folder, args.multi_line)

    outcomes = yearly.load_year_folders(
        lake.spark, args.folder, lake.history, args.years, args.mode, read_folder
    )
    yearly.require_no_failures(outcomes)


def run_batch(lake: Lake, args: Namespace) -> None:
    """Reload history from CSV files and rebuild the gold tables."""
    loads.run_batch_layer(
        lake.spark,
        args.folder,
        lake.history,
        lake.airlines,
        lake.routes,
        args.multi_line,
    )


def check_upload(lake: Lake, args: Namespace) -> None:
    """Report an upload's file inventory, header audit or cast failures."""
    if args.check == "files":
        report = build_file_inventory(
            read_lines(lake.spark, args.folder), list_files(lake.spark, args.folder)
        )
    elif args.check == "headers":
        report = _upload(lake, args.folder).audit_headers()
    else:
        report = quality.count_cast_failures(_upload(lake, args.folder).records())
    write_output(report, lake, args)


def load_upload(lake: Lake, args: Namespace) -> None:
    """Overwrite the history table with an upload, parsing each file using its own header."""
    upload = _upload(lake, args.folder)
    if args.keep == "sound-lines":
        quarantine_tables = lake.table("quarantined_lines"), lake.table("refused_files")
        upload.load_strictly(lake.history, *quarantine_tables)
    elif args.keep == "last-per-flight":
        corrections.load_deduplicated_history(upload.records(), lake.history)
    else:
        corrections.load_initial_delivery(upload.records(), lake.history)


def merge_corrections(lake: Lake, args: Namespace) -> None:
    """Upsert flights from corrected CSV files into the history table."""
    changes = _upload(lake, args.folder).records()
    corrections.merge_corrections(
        changes, lake.history, lake.table("unkeyed_corrections")
    )


def diff_redelivery(lake: Lake, args: Namespace) -> None:
    """Show what loading redelivered year folders would change."""
    old, new = (
        _upload(lake, folder).records() for folder in (args.old_folder, args.new_folder)
    )
    years = args.years or yearly.find_years(lake.spark, args.new_folder)
    write_output(corrections.compare_deliveries(old, new, years), lake, args)


def ingest_export(lake: Lake, args: Namespace) -> None:
    """Overwrite the history table with a Parquet export."""
    loads.ingest_export(lake.spark, args.path, lake.history)


def build_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild the airline and route tables from history."""
    gold.build_gold_tables(lake.spark, lake.history, lake.airlines, lake.routes)


def build_airports(lake: Lake, args: Namespace) -> None:
    """Rebuild the airport table from history."""
    gold.build_airports(lake.spark, lake.history, lake.table("airport_stats"))


def refresh_routes(lake: Lake, args: Namespace) -> None:
    """Incrementally update the route table; history is read once after each gold build."""
    tables = lake.table("route_totals"), lake.routes
    if not increments.is_incremental_initialized(lake.spark, lake.routes):
        increments.start(history.read(lake.spark, lake.history), *tables)
    increments.add(lake.spark.read.parquet(args.path), args.increment, *tables)


def split_history(lake: Lake, args: Namespace) -> None:
    """Validate history and write the valid and invalid flights to separate tables."""
    flights = history.read(lake.spark, lake.history)
    quality.validate_and_quarantine(
        flights, lake.table("sound_flights"), lake.table("unsound_flights")
    )


def sketch_routes(lake: Lake, args: Namespace) -> None:
    """Store monthly route sketches and use them to estimate distinct routes per airline."""
    table = lake.table("route_sketches")
    estimates.store_route_sketches(history.read(lake.spark, lake.history), table)
    write_output(estimates.estimate_distinct_routes(lake.spark, table), lake, args)


def train_arrival_model(lake: Lake, args: Namespace) -> None:
    """Train the arrival delay model on all history and save it."""
    predictions.fit_arrival_model(history.read(lake.spark, lake.history)).save(
        args.model
    )


def _upload(lake: Lake, folder: str) -> Upload:
    return Upload.from_tree(lake.spark, folder)
