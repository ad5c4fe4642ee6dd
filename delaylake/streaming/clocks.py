"""Track a topic's event-time watermark while tolerating producer clock skew.

All timestamps are in microseconds since the Unix epoch.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOCK_SAMPLE_SIZE = 5


class Clock(NamedTuple):
    """A partition's recent event times, watermark (``time``) and last receive time."""

    recent: Sequence[int] = ()
    time: int | None = None
    heard_at: int = 0

    def after(self, event_times: Sequence[int], received_at: int) -> "Clock":
        """Return the clock updated with new event times.

        The watermark is the latest time ever reached by a majority of the last
        ``CLOCK_SAMPLE_SIZE`` messages, so outliers neither advance it nor hold it back.
        """
        recent = [*self.recent, *event_times][-CLOCK_SAMPLE_SIZE:]
        candidates = sorted(recent, reverse=True)[CLOCK_SAMPLE_SIZE // 2 :]
        previous = [] if self.time is None else [self.time]
        return Clock(recent, max(candidates + previous, default=None), received_at)


def advance_clocks(
    clocks: Mapping[int, Clock], messages: DataFrame
) -> dict[int, Clock]:
    """Return each partition's clock after a batch of messages with a ``received_at`` column.

    Messages whose event time is later than their receive time are ignored.
    """
    newest_first = Window.partitionBy("msg_partition").orderBy(F.desc("msg_offset"))
    sample = F.struct("msg_offset", F.unix_micros("msg_ts").alias("sent"))
    partition_samples = (
        messages.filter("msg_ts <= received_at")
        # This filter lets each task shuffle only its last few messages per topic partition.
        .withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= CLOCK_SAMPLE_SIZE)
        .groupBy("msg_partition")
        .agg(
            F.sort_array(F.collect_list(sample))["sent"],
            F.max(F.unix_micros("received_at")),
        )
    )
    return dict(clocks) | {
        partition: clocks.get(partition, Clock()).after(event_times, received_at)
        for partition, event_times, received_at in partition_samples.collect()
    }


def get_global_watermark(clocks: Mapping[int, Clock], idle_timeout: int) -> int | None:
    """Return the minimum watermark across active partitions, or None if there is none yet.

    A partition is excluded until it has enough messages to set a watermark, and whenever its last
    receive time is more than idle_timeout behind that of the most recently active partition.
    """
    now = max((clock.heard_at for clock in clocks.values()), default=0)
    watermarks = {
        clock.time for clock in clocks.values() if now - clock.heard_at <= idle_timeout
    }
    return min(watermarks - {None}, default=None)
