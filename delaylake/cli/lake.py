"""Shared CLI helpers: the database, its table names and common options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from delaylake.sources.topics import FolderTopic, KafkaTopic, Start, Topic
from delaylake.tables import catalog

Commands = argparse._SubParsersAction


@dataclass(frozen=True)
class Lake:
    """A database of flight tables in a warehouse folder."""

    spark: SparkSession
    database: str
    folder: str

    def open(self, *tables: str) -> None:
        """Create the database if needed and sync the catalog with writes from other processes.

        If ``tables`` are given, only those are synced.
        """
        catalog.open_database(self.spark, self.database, self.folder, tables or None)

    def table(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{name}"

    @property
    def history(self) -> str:
        """Qualified name of the history table."""
        return self.table("history_flights")

    @property
    def live(self) -> str:
        """Qualified name of the live table."""
        return self.table("realtime_flights")

    @property
    def airlines(self) -> str:
        """Qualified name of the gold airline table."""
        return self.table("airline_stats")

    @property
    def routes(self) -> str:
        """Qualified name of the gold route table."""
        return self.table("route_stats")


def add_command(
    commands: Commands, job: Callable[[Lake, argparse.Namespace], None]
) -> argparse.ArgumentParser:
    """Register a subcommand named after ``job``, using its docstring as the help text."""
    name = job.__name__.replace("_", "-")
    parser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
    parser.set_defaults(job=job)
    return parser


def add_output_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by ``write_output``."""
    parser.add_argument(
        "--save-as", metavar="TABLE", help="store the whole result in this table"
    )
    parser.add_argument("--rows", type=int, default=40, help="rows to print otherwise")


def write_output(result: DataFrame, lake: Lake, args: argparse.Namespace) -> None:
    """Overwrite the ``--save-as`` table with the result, or print its first rows if unset."""
    if args.save_as:
        catalog.replace_table(result, lake.table(args.save_as))
    else:
        result.show(args.rows, truncate=60)


def add_topic_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by ``topic_from_args``."""
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    source.add_argument("--topic-folder", help="folder of Parquet files of messages")
    parser.add_argument(
        "--topic", default="flights_live", help="name of the Kafka topic"
    )
    parser.set_defaults(start=Start.LATEST)


def topic_from_args(args: argparse.Namespace) -> Topic:
    """Build a Kafka or folder-backed topic from the parsed arguments."""
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, args.start)
    return FolderTopic(args.topic_folder, args.start)
