"""The command line of the corpus operators: each reads Parquet and writes a new folder."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from delaylake.errors import DelayLakeError
from delaylake.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language_model,
    licenses,
    line_templates,
    mixing,
    preferences,
    quality,
    sharding,
)
from delaylake.llm.vocabulary import Vocabulary
from delaylake.session import build_session

log = logging.getLogger(__name__)

# A job returns the rows to write, unless it writes them itself.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    parser = argparse.ArgumentParser("python -m delaylake.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(job: Job, settings: type | None = None) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("source", help="Parquet file or folder to read")
        command.add_argument("target", help="new folder to write")
        for field in fields(settings) if settings else ():
            kind = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            command.add_argument(
                "--" + field.name.replace("_", "-"), default=field.default, **kind
            )
        command.set_defaults(job=job)
        return command

    add(filter_quality, quality.QualityRules)
    add(dedup_lines, line_templates.TemplateRules)
    add(dedup_exact)
    add(scan_licenses)
    add(score, language_model.Training).add_argument(
        "--train-on", help="default: the source"
    )
    add(encode).add_argument(
        "--vocabulary", help="JSON file; default: from $TOKENIZER_DIR"
    )
    add(format_preferences).add_argument(
        "--rejected", required=True, help="the rejected turns"
    )

    command = add(dedup_near)
    command.add_argument("--width", type=int, default=5, help="words in a shingle")
    command.add_argument(
        "--percent", type=int, default=80, help="similarity from which to link"
    )
    command = add(mix)
    command.add_argument(
        "--weights", type=json.loads, required=True, help='like {"web": 1}'
    )
    command.add_argument("--max-copies", type=int, default=3)
    command = add(shard)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument(
        "--key", default="doc_id", help="column that decides where a row goes"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit code, which is not 0 if the job failed."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(
        f"delaylake.llm {args.command}", {"spark.log.level": "ERROR"}
    )
    try:
        result = args.job(spark.read.parquet(args.source), args)
    except DelayLakeError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.write.parquet(args.target)
    return 0


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop short and repetitive documents."""
    return quality.filter_by_quality(
        docs, _settings_from_args(quality.QualityRules, args)
    )


def dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the lines whose template recurs across documents."""
    return line_templates.drop_template_lines(
        docs, _settings_from_args(line_templates.TemplateRules, args)
    )


def dedup_exact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of each group of similar texts."""
    return jaccard.drop_near_duplicates(docs, args.width, args.percent)


def scan_licenses(files: DataFrame, args: Namespace) -> DataFrame:
    """Find the licence of each file, given with its repo and path."""
    return licenses.scan_licenses(files)


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a language model and score each document with it."""
    examples = docs.sparkSession.read.parquet(args.train_on) if args.train_on else docs
    model = language_model.train_language_model(
        examples, _settings_from_args(language_model.Training, args)
    )
    return language_model.score_documents(docs, model)


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat and drop documents until the sources' words follow their weights."""
    return mixing.mix_sources(docs, args.weights, args.max_copies)


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Turn each text into token ids."""
    return bpe.encode_documents(
        docs, Vocabulary.load(docs.sparkSession, args.vocabulary)
    )


def format_preferences(chosen: DataFrame, args: Namespace) -> DataFrame:
    """Turn chosen and rejected conversations into a prompt and two masked completions."""
    return preferences.format_preferences(
        chosen, chosen.sparkSession.read.parquet(args.rejected)
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Deal documents into shards of equally many rows."""
    sharding.write_shards(docs, args.target, args.shards, args.key)


def _settings_from_args[Settings](
    settings: type[Settings], args: Namespace
) -> Settings:
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )
