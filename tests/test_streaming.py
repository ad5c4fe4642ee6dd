"""Multi-batch streaming tests covering restarts, batch replays and late messages."""

import logging
import time
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from delaylake.operators import lookup
from delaylake.plans import predictions
from delaylake.plans.serving import LivePanel
from delaylake.queries import streams
from delaylake.schema import POSITION_COLUMNS
from delaylake.session import session_setting
from delaylake.sources.extracts import read_extract
from delaylake.sources.topics import FolderTopic, Start
from delaylake.streaming import (
    batches,
    boards,
    closed_hours,
    enrich,
    episodes,
    knock_on,
    monitor,
)
from delaylake.streaming.batches import StreamConfig, await_termination
from delaylake.tables import catalog, keyed, segments
from tests.builders import NOON, Stop, message, messages, values
from tests.compare import assert_matches_sql, assert_same_rows


class StreamHarness:
    """Publish messages to a test topic and restart the streaming job for each delivery."""

    def __init__(self, spark, table, folder):
        self.spark, self.table = spark, table
        self.topic = FolderTopic(str(folder / "topic"), Start.EARLIEST)
        self.run = StreamConfig(
            str(folder / "progress"), catch_up=True, state_partitions=2
        )

    def catch_up(self, start, **options):
        stream_df = self.topic.stream(self.spark, self.run.progress)
        await_termination(start(stream_df, self.table, self.run, **options))

    def deliver(self, start, *rows, **options):
        self.topic.publish(messages(self.spark, *rows))
        self.catch_up(start, **options)

    def crash_after_writing(self, start, **options):
        """Fail a micro-batch after its writes complete, so Spark replays it on restart."""
        original_start = batches.start

        def start_failing(df, config, handler, *mode):
            def handle_and_fail(batch):
                handler(batch)
                raise Stop

            return original_start(df, config, handle_and_fail, *mode)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(batches, "start", start_failing)
            with pytest.raises(StreamingQueryException, match="Stop"):
                self.catch_up(start, **options)

    def deliver_with_mishaps(self, start, messages_df):
        """Deliver three out-of-order batches, replaying the last two and compacting in the last."""
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(batches, "SEGMENTS_BEFORE_COMPACTING", 2)
            for bucket in range(3):
                self.topic.publish(
                    messages_df.filter(F.pmod(F.hash(*POSITION_COLUMNS), 3) == bucket)
                )
                if bucket:
                    self.crash_after_writing(start)
                self.catch_up(start)
            self.catch_up(start)


@pytest.fixture
def job(spark, db, tmp_path):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield StreamHarness(spark, f"{db}.result", tmp_path)


def test_route_alerts_are_unaffected_by_restarts_and_replays(spark, job, odd_dir):
    def start(stream_df, table, config):
        flights_df = read_extract(spark, odd_dir, "history_flights")
        return enrich.start_route_alerts(stream_df, flights_df, table, config)

    job.deliver_with_mishaps(start, read_extract(spark, odd_dir, "live_messages"))
    assert_matches_sql(
        segments.read(spark, job.table), streams.STREAM_ROUTE_ALERTS_SQL, odd_dir
    )


def test_arrival_scoring_is_unaffected_by_restarts_and_replays(
    spark, job, odd_dir, tmp_path
):
    def start(stream_df, table, config):
        return enrich.start_arrival_scoring(
            stream_df, str(tmp_path / "model"), table, config
        )

    flights_df = read_extract(spark, odd_dir, "history_flights")
    predictions.fit_arrival_model(flights_df).save(str(tmp_path / "model"))
    job.deliver_with_mishaps(start, read_extract(spark, odd_dir, "live_messages"))
    expected_df = streams.stream_arrival_scoring(spark, odd_dir)
    assert_same_rows(segments.read(spark, job.table), expected_df)


def test_quantiles_are_unaffected_by_restarts_and_replays(spark, job):
    messages_df = messages(
        spark, *(message(n, dep_delay=float(n)) for n in range(1, 101))
    )
    job.deliver_with_mishaps(boards.start_airline_quantiles, messages_df)
    assert [row[:3] for row in values(keyed.read(spark, job.table))] == [
        ("AA", 100, 50.0)
    ]


@pytest.mark.parametrize("start", [knock_on.start_flagging])
def test_late_message_does_not_scan_intervening_hours(job, monkeypatch, start):
    def make_delayed_flight(offset, hour):
        return message(offset, 60 * hour, dep_delay=20.0, arr_delay=20.0)

    def spy_on_earlier(
        batch, table, near=None, original_earlier=batches.MicroBatch.earlier
    ):
        df = original_earlier(batch, table, near)
        plan = df._jdf.queryExecution().executedPlan().toString()
        reads.append((df.count(), "PushedFilters: [Or(" in plan))
        return df

    reads = []
    job.deliver(start, *(make_delayed_flight(hour, hour) for hour in range(37)))
    monkeypatch.setattr(batches.MicroBatch, "earlier", spy_on_earlier)
    job.deliver(start, make_delayed_flight(100, 0), make_delayed_flight(101, 36))
    assert reads and all(
        row_count <= 4 and has_pushdown for row_count, has_pushdown in reads
    )


def test_current_delay_decays_across_periods_and_long_gaps(spark, job):
    rows = [message(0, minute=-(10**6), dep_delay=999.0)]
    rows += [message(1 + n, minute=60 * n, dep_delay=float(n)) for n in range(140)]
    job.deliver(boards.start_current_delay, *rows)
    assert keyed.read(spark, job.table).first().current_delay == pytest.approx(138)


def test_hourly_counts_include_messages_arriving_days_late(spark, job):
    for offset, minute in enumerate([0, 6000, 6001, 1]):
        job.deliver(boards.start_airline_hours, message(offset, minute))
    assert values(keyed.read(spark, job.table), "total_flights") == [2, 2]


def test_late_message_merges_two_episodes(spark, job):
    def deliver_and_get_sizes(*minutes):
        job.deliver(
            episodes.start_tracking,
            *(message(int(m), m, cancelled=1.0) for m in minutes),
        )
        return values(episodes.read_episodes(spark, job.table), "troubled_flights")

    assert deliver_and_get_sizes(10, 70, 100.001) == [1, 1, 1]
    assert deliver_and_get_sizes(40) == [1, 3]


def test_inbound_flight_matches_within_two_hours_even_if_out_of_order(
    spark, job, monkeypatch
):
    monkeypatch.setattr(batches, "SEGMENTS_BEFORE_COMPACTING", 3)
    departures = [
        message(*args, dep_delay=15.0) for args in enumerate([10, 10.001, 130, 130.001])
    ]
    for batch in (departures[:2], departures[2:]):
        job.deliver(knock_on.start_flagging, *batch)
    for offset in (8, 9):
        job.deliver(
            knock_on.start_flagging, message(offset, 10, dest="AAA", arr_delay=15.0)
        )
    assert values(segments.read(spark, job.table), "msg_offset") == [1, 2]
    assert values(segments.read(spark, f"{job.table}_waiting"), "msg_offset") == [0, 3]


class ClosedHoursHarness:
    """Feed the closed-hours job messages specified per partition as minutes after NOON."""

    def __init__(self, job):
        self.job, self.offsets = job, count()

    def publish(self, *partitions):
        rows = [
            message(next(self.offsets), minute, partition)
            for partition, minutes in enumerate(partitions)
            for minute in minutes
        ]
        self.job.topic.publish(messages(self.job.spark, *rows))

    def deliver(self, *partitions, **options):
        self.publish(*partitions)
        self.job.catch_up(closed_hours.start_closing, **options)

    def account(self):
        hour = (F.unix_seconds("hour_start") - NOON.timestamp()) / 3600
        df = closed_hours.read_account(self.job.spark, self.job.table).withColumn(
            "hour", hour
        )
        return values(df, "hour", "status", "total_flights")


def test_closed_hour_is_published_once_and_late_messages_are_diverted(spark, job):
    harness = ClosedHoursHarness(job)
    harness.deliver([0, 500, 500, 500], [179] * 3)
    assert harness.account() == [(0, "open", 1), (2, "open", 3), (8, "open", 3)]

    harness.publish([], [59, 180, 180, 180])
    job.crash_after_writing(closed_hours.start_closing)
    harness.deliver()
    harness.deliver([30])
    assert harness.account() == [
        (0, "diverted", 1),
        (0, "final", 2),
        (2, "open", 3),
        (3, "open", 3),
        (8, "open", 3),
    ]
    assert values(
        closed_hours.read_late_messages(spark, job.table), *POSITION_COLUMNS
    ) == [(0, 11)]


@pytest.mark.parametrize("partitions", [1, 2])
@pytest.mark.parametrize(("days_ahead", "strays"), [(30, 1), (36_500, 9)])
def test_batch_of_only_clock_skewed_messages_closes_no_hours(
    job, partitions, days_ahead, strays
):
    harness = ClosedHoursHarness(job)
    harness.deliver(*[[0, 1, 2]] * partitions)
    harness.deliver([days_ahead * 24 * 60] * strays)
    harness.deliver(*[[3, 180, 181, 182]] * partitions)
    assert harness.account() == [
        (0, "final", 4 * partitions),
        (3, "open", 3 * partitions),
        (days_ahead * 24, "open", strays),
    ]


def test_lagging_partition_keeps_hours_open_until_idle_timeout(job):
    harness = ClosedHoursHarness(job)
    harness.deliver([0] * 3, [0] * 3)
    harness.deliver([600] * 3)
    harness.deliver([], [5])
    assert harness.account() == [(0, "open", 7), (10, "open", 3)]
    harness.deliver([601], idle_after=timedelta(0))
    assert harness.account() == [(0, "final", 7), (10, "open", 4)]
