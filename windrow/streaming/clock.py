"""Heartbeat clock and watermark handling for closing a streaming job's windows.

Spark's watermark advances only when rows arrive, so the last windows of an idle or finished topic
would never close. Each job therefore also reads heartbeat ticks from a directory in its checkpoint.
This avoids writing to the topic, which other jobs may share.
"""

import json
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, timestamp_seconds

from windrow.functions.times import SessionWindow, Tumbling, add_seconds
from windrow.operators.reuse import add_optimization_barrier
from windrow.sources.files import stream_files
from windrow.storage import Location, ScratchDirectory

# In seconds: a watermark delay so long that no real timestamp can close a window, and a tick far
# enough in the future to close every window despite that delay.
UNLIMITED_LATENESS = 4 * 10**12
END_OF_TIME = 9 * 10**12

# Exceeds the number of seconds between year 1 and the Unix epoch.
_PRE_EPOCH_OFFSET = 7 * 10**10

# Only the latest tick matters. A few older ones are retained for in-flight batches.
_RETAINED_TICKS = 8


class Clock:
    """A source of heartbeat ticks that advance event time even when no messages arrive."""

    def __init__(self, spark: SparkSession, tick_dir: Location):
        self._folder = tick_dir.make_folder()
        self._last_tick = tick_dir / "end"
        self._recent: deque[ScratchDirectory] = deque()
        self._ticks = stream_files(
            spark, str(tick_dir), "value string", "text", {"ignoreMissingFiles": "true"}
        )

    def with_ticks(self, stream_df: DataFrame, time_col: str) -> DataFrame:
        """Union the stream with tick rows, which are null in every column except `time_col`."""
        ticks_df = self._ticks.select(
            timestamp_seconds(col("value").cast("long")).alias(time_col)
        )
        return stream_df.unionByName(ticks_df, allowMissingColumns=True)

    def tick(self, epoch_seconds: int) -> None:
        """Signal that all input published before `epoch_seconds` is available to the job."""
        self._recent.append(ScratchDirectory(self._folder))
        (self._recent[-1].location / "tick").write_text(str(epoch_seconds))
        if len(self._recent) > _RETAINED_TICKS:
            self._recent.popleft().remove()

    def end(self) -> None:
        """Signal the end of input, which closes every window."""
        if not self.has_ended():
            self._last_tick.write_text(str(END_OF_TIME))

    def has_ended(self) -> bool:
        return self._last_tick.exists()


@dataclass(frozen=True)
class Watermark:
    """Spark's watermark on the event-time column `time`, for one run of a job.

    Spark initializes the watermark to the Unix epoch and drops older rows. Timestamps are therefore
    shifted forward by a whole number of windows while in the state store, and `restore` shifts
    them back.
    """

    clock: Clock
    windows: Tumbling | SessionWindow
    time: str
    lateness: int

    @property
    def shift(self) -> int:
        return _PRE_EPOCH_OFFSET - _PRE_EPOCH_OFFSET % self.windows.seconds

    def apply(self, stream_df: DataFrame) -> DataFrame:
        """Add ticks, shift event time and set a watermark that every row and tick can advance."""
        with_ticks_df = self.clock.with_ticks(stream_df, self.time)
        shifted_df = with_ticks_df.withColumn(
            self.time, add_seconds(self.time, self.shift)
        )
        return add_optimization_barrier(
            shifted_df.withWatermark(self.time, f"{self.lateness} seconds"), self.time
        )

    def restore(self, aggregated_df: DataFrame, *time_cols: str) -> DataFrame:
        """Undo the timestamp shift in the given columns of an aggregation result."""
        return aggregated_df.withColumns(
            {name: add_seconds(name, -self.shift) for name in time_cols}
        )

    def has_closed(self, query_checkpoint: Location, batch_id: int) -> Column:
        """Return whether each row's window was closed as of the batch's checkpointed watermark."""
        offset_log_entry = (
            query_checkpoint / f"offsets/{max(batch_id, 0)}"
        ).read_text()
        watermark_ms = (
            json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]
            - 1000 * self.shift
        )
        return self.windows.end(self.time) <= timestamp_millis(lit(watermark_ms))
