"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from delaylake.cli import batch, dashboard, live, reports
from delaylake.cli.lake import Lake
from delaylake.errors import DelayLakeError
from delaylake.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "delaylake", description="Flight-delay analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="shared folder that holds the tables"
    )
    parser.add_argument(
        "--database", default="flights", help="name of the tables' database"
    )
    parser.add_argument("--spark-log", default="ERROR", help="level of Spark's own log")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, live, dashboard, reports):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code (non-zero on failure)."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("delaylake").setLevel(logging.INFO)
    spark = spark or build_session(
        f"delaylake {args.command}", {"spark.log.level": args.spark_log}
    )
    lake = Lake(spark, args.database, args.warehouse)
    try:
        lake.open()
        args.job(lake, args)
    except DelayLakeError as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
