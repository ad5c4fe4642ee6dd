"""Tests for the Kafka and folder topic sources that run without a broker."""

import os

import pytest

from delaylake.errors import MissingTableError
from delaylake.plans.topic_health import audit_offsets
from delaylake.queries.ingest import live_stream_ingest
from delaylake.schema import MESSAGE_SCHEMA
from delaylake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Start,
    count_unread,
    from_kafka_records,
)
from tests.builders import NOON, make_df, message, messages, values
from tests.compare import assert_same_rows


def test_kafka_starting_offsets_default_to_latest_unless_overridden():
    # The broker address is a placeholder.
    assert KafkaTopic("broker:9092", "flights").options()["startingOffsets"] == "latest"
    options = KafkaTopic("broker:9092", "flights", Start.EARLIEST).options()
    assert (options["subscribe"], options["startingOffsets"]) == ("flights", "earliest")


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    actual_df = from_kafka_records(
        make_df(spark, [(None, b"{}", "flights", 3, 9, NOON)], schema)
    )
    assert_same_rows(actual_df, make_df(spark, [(3, 9, NOON, b"{}")], MESSAGE_SCHEMA))


def test_kafka_backlog_is_computed_from_progress_report():
    report = {
        "endOffset": {"flights": {"0": 5, "1": 9}},
        "latestOffset": {"flights": {"0": 8, "1": 9}},
    }
    assert count_unread(report, "flights") == 3
    assert count_unread({"endOffset": None}, "flights") == 0


def test_folder_backlog_excludes_offset_gaps_and_skipped_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint_dir = str(tmp_path / "progress")
    topic.publish(messages(spark, message(1)))
    assert topic.unread(spark, checkpoint_dir, stored=0) == 0
    topic.publish(messages(spark, message(5), message(2**40), message(0, partition=1)))
    assert topic.unread(spark, checkpoint_dir, stored=1) == 2


def test_folder_backlog_reads_each_file_only_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), Start.EARLIEST)
    checkpoint_dir = str(tmp_path / "progress")
    topic.publish(messages(spark, message(0), message(1)))
    assert topic.unread(spark, checkpoint_dir, stored=0) == 2
    [counted_file] = tmp_path.glob("topic/*.parquet")
    # Corrupt the file so that reading it again would fail.
    counted_file.write_bytes(b"not parquet")
    os.utime(counted_file, (1, 1))
    topic.publish(messages(spark, message(2)))
    assert topic.unread(spark, checkpoint_dir, stored=1) == 2


def test_streaming_missing_extract_raises_instead_of_returning_empty(spark, tmp_path):
    with pytest.raises(MissingTableError, match="live_messages"):
        live_stream_ingest(spark, str(tmp_path))
