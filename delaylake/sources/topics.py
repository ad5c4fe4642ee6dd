"""Live message topics. Each provides a stream with the columns of ``MESSAGE_SCHEMA``."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.schema import MESSAGE_SCHEMA
from delaylake.tables.files import AtomicJsonStore, SharedPath

# Maps partition ID to offset. May cover only a subset of the partitions.
Offsets = Mapping[int, int]

_ROW_IDS_PER_TASK = 2**33


class Start(StrEnum):
    """Where a job without a checkpoint starts: after the backlog, or at the first message."""

    LATEST = "latest"
    EARLIEST = "earliest"


class Topic(Protocol):
    """A message source for a streaming job, which is identified by its checkpoint directory."""

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read the messages as a stream. An existing checkpoint overrides the start position."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def unread(self, spark: SparkSession, checkpoint_dir: str, stored: int) -> int:
        """Return the backlog of a job whose completed batches have written ``stored`` messages."""

    def send(self, messages: DataFrame) -> None:
        """Append messages, given as msg_ts and msg_value columns, to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    servers: str
    name: str
    start: Start = Start.LATEST
    max_batch_messages: int = 50_000_000
    max_task_messages: int = 500_000

    def options(self) -> dict[str, str]:
        """Return the connector options. A hot partition is split across several tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": Start(self.start).value,
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            "maxRecordsPerPartition": str(self.max_task_messages),
        }

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read the messages as a stream. The connector checkpoints its own starting offsets."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        options = replace(self, start=Start.EARLIEST).options()
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def unread(self, spark: SparkSession, checkpoint_dir: str, stored: int) -> int:
        """Return the offset lag as of the query's last progress report."""
        query = spark.streams.get(read_stream_id(spark, checkpoint_dir))
        if not (last_progress := query and query.lastProgress):
            return 0
        return count_unread(json.loads(last_progress.json)["sources"][0], self.name)

    def send(self, messages: DataFrame) -> None:
        """Write the message payloads. Kafka assigns their partitions, offsets and timestamps."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select(F.col("msg_value").alias("value")).write.save(
            format="kafka", **options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as an archive. New messages arrive as new files."""

    path: str
    start: Start = Start.LATEST
    max_batch_bytes: int = 64 * 2**30

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read the messages as a stream. An existing checkpoint overrides the start position."""
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            .parquet(_as_glob(self.path))
        )
        return _filter_from_offsets(
            messages, self._first_offsets(spark, checkpoint_dir)
        )

    def unread(self, spark: SparkSession, checkpoint_dir: str, stored: int) -> int:
        """Compute the backlog from a running message count saved in the checkpoint directory.

        Only files newer than the last one counted are opened. A file that arrives with an older
        modification time is missed until the job has stored more messages than the running count.
        """
        count_store = AtomicJsonStore(SharedPath(spark, checkpoint_dir) / "published")
        total, last_mtime = count_store.read() or (0, 0)
        mtime = F.unix_micros("_metadata.file_modification_time")
        messages = _filter_from_offsets(
            self.read(spark), self._first_offsets(spark, checkpoint_dir)
        )
        new_messages = messages.select(mtime.alias("changed")).filter(
            F.col("changed") > last_mtime
        )
        new_count, max_mtime = new_messages.agg(F.count("*"), F.max("changed")).first()
        total = max(total + new_count, stored)
        count_store.write([total, max_mtime or last_mtime])
        return total - stored

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and event time."""
        messages.select(*MESSAGE_SCHEMA.names).to(MESSAGE_SCHEMA).write.parquet(
            self.path, "append"
        )

    def send(self, messages: DataFrame) -> None:
        """Append messages without a shuffle, using Spark partition IDs as topic partitions."""
        end_offset = F.coalesce(
            lookup_by_partition(self._end_offsets(messages.sparkSession)), F.lit(0)
        )
        row_index = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK
        partitioned_df = messages.withColumn(
            "msg_partition", F.spark_partition_id().cast("bigint")
        )
        self.publish(partitioned_df.withColumn("msg_offset", end_offset + row_index))

    def _first_offsets(self, spark: SparkSession, checkpoint_dir: str) -> Offsets:
        """Return starting offsets for partitions with a backlog to skip, fixed on the first run."""
        offsets_file = SharedPath(spark, checkpoint_dir) / "start-offsets.json"
        if not offsets_file.exists():
            offsets_file.write_json(
                self._end_offsets(spark) if Start(self.start) is Start.LATEST else {}
            )
        return {
            int(partition): offset
            for partition, offset in offsets_file.read_json().items()
        }

    def _end_offsets(self, spark: SparkSession) -> Offsets:
        if not SharedPath(spark, self.path).exists():
            return {}
        by_partition = self.read(spark).groupBy("msg_partition")
        return dict(by_partition.agg(F.max("msg_offset") + 1).collect())


def lookup_by_partition(mapping: Mapping[int, int]) -> Column:
    """Look up the value for each message's partition, or null if it has no entry."""
    keys, values = (
        F.lit(list(items)).cast("array<bigint>")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), "msg_partition")


def read_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Read the streaming query ID from the checkpoint metadata. It is stable across restarts."""
    return (SharedPath(spark, checkpoint_dir) / "metadata").read_json()["id"]


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").alias("msg_value"),
    )


def count_unread(source_progress: dict, topic: str) -> int:
    """Compute the total offset lag from a Kafka source's entry in a progress report."""
    consumed_offsets, latest_offsets = (
        (source_progress.get(key) or {}).get(topic, {})
        for key in ("endOffset", "latestOffset")
    )
    return sum(
        end - consumed_offsets.get(partition, end)
        for partition, end in latest_offsets.items()
    )


def _filter_from_offsets(messages: DataFrame, start_offsets: Offsets) -> DataFrame:
    """Keep messages at or after the starting offsets. Unlisted partitions are not filtered.

    Simple comparisons are pushed down to the Parquet reader, which skips files of older messages.
    """
    clauses = [
        f"(msg_partition != {p} OR msg_offset >= {offset})"
        for p, offset in start_offsets.items()
    ]
    return messages.filter(" AND ".join(clauses)) if clauses else messages


def _as_glob(path: str) -> str:
    """Return a glob matching only this path. The file source requires one to read a single file."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)
