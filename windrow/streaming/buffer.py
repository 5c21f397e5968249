"""Buffer streaming rows in Parquet files until their window closes.

Spark's state store suits aggregates, but jobs that need a window's raw rows would push every row
through it one key at a time. Files can buffer them at scan speed. Each batch is read and parsed
once, during staging. The same pass counts its rows and partitions them into held, late and rejected
directories, so each downstream step reads only the rows it needs.
"""

import json
from collections import Counter
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from windrow.functions.times import Tumbling, add_seconds
from windrow.operators.reuse import value_counts
from windrow.parquet import write_splittable_parquet
from windrow.session import scoped_settings
from windrow.storage import Location, ScratchDirectory
from windrow.streaming.clock import END_OF_TIME

_PARTITION_COLUMN = "staged_as"

# Allowing more concurrent writers than the three partitions need avoids a sort in each task.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class BatchOutput(NamedTuple):
    """All rows of the windows closed by a batch, plus the batch's late and rejected rows.

    None means there are no rows.
    """

    closed: DataFrame | None
    late: DataFrame | None
    rejected: DataFrame | None


@dataclass
class _BufferState:
    """Buffer state after a batch. Times are epoch seconds, and spans are [min, max] time ranges."""

    open_from: int = -END_OF_TIME
    batch_span: list[int] | None = None
    held_spans: dict[str, list[int]] = field(default_factory=dict)
    rejected: int = 0
    late: int = 0
    window_sizes: list[list[int]] = field(default_factory=list)


class WindowBuffer:
    """Buffers a window until the watermark (max row time minus allowed lateness) reaches its end.

    Only rows matching `keep` are buffered and emitted, and rows matching `reject` are returned
    immediately. All rows advance the watermark.
    """

    def __init__(
        self,
        directory: Location,
        window: Tumbling,
        time: str,
        keep: Column,
        reject: Column,
    ):
        self._folder = directory
        self._window = window
        self._time = col(time)
        self._keep = keep
        self._reject = reject
        self._made: dict[str, ScratchDirectory] = {}
        self._open_from = -END_OF_TIME

    def has_closed(self, epoch_seconds: float) -> bool:
        """Return whether all windows ending by this time were emitted and finalized by `settle`."""
        return epoch_seconds < self._open_from + self._window.seconds

    def release(
        self, batch_df: DataFrame, batch_id: int, lateness_seconds: int
    ) -> BatchOutput:
        """Stage the next micro-batch and return its output. A replay returns the same rows."""
        batch_name = str(batch_id)
        prev_state = self._progress(batch_id - 1)
        if not (self._folder / batch_name).exists():
            self._stage(batch_df, batch_name, prev_state, lateness_seconds)
        state = self._progress(batch_id)

        def read_staged(
            batch_names: list[str], partition: str, predicate: Column
        ) -> DataFrame | None:
            paths = [str(self._part(name, partition)) for name in batch_names]
            reader = batch_df.sparkSession.read.schema(batch_df.schema)
            return reader.parquet(*paths).filter(predicate) if paths else None

        was_closed = self._is_before(prev_state.open_from)
        is_closed = self._is_before(state.open_from)
        has_late = state.batch_span and state.batch_span[0] < prev_state.open_from
        return BatchOutput(
            closed=read_staged(
                _batches_for_closed_windows(batch_name, prev_state, state),
                "held",
                self._keep & is_closed & ~was_closed,
            ),
            late=read_staged(
                [batch_name] if has_late else [], "late", self._keep & was_closed
            ),
            rejected=read_staged(
                [batch_name] if state.rejected else [], "rejected", self._reject
            ),
        )

    def closed_sizes(self, batch_id: int) -> dict[int, int]:
        """Return staged row counts for the windows closed by a batch, keyed by window start."""
        prev_state = self._progress(batch_id - 1)
        state = self._progress(batch_id)
        sizes = Counter()
        for batch_name in _batches_for_closed_windows(str(batch_id), prev_state, state):
            sizes.update(dict(self._progress(int(batch_name)).window_sizes))
        return {
            start: sizes[start]
            for start in sizes
            if prev_state.open_from <= start < state.open_from
        }

    def late_count(self, batch_id: int) -> int:
        """Return a batch's late row count from staging, or 0 if its checkpoint lacks the count."""
        return self._progress(batch_id).late

    def settle(self, batch_id: int) -> None:
        """Finalize a written batch, deleting this instance's files not needed even for a replay."""
        self._open_from = self._progress(batch_id).open_from
        for batch_name in self._made.keys() - self._needed(batch_id):
            self._made.pop(batch_name).remove()

    def unused_paths(self) -> list[str]:
        """List batch directories staged by earlier runs that no later run will read."""
        batch_dirs = {
            int(path.name): path
            for path in self._folder.glob("*")
            if path.name.isdigit()
        }
        required_batches = self._needed(max(batch_dirs, default=0))
        return [
            str(path)
            for path in batch_dirs.values()
            if path.name not in required_batches
        ]

    def _needed(self, batch_id: int) -> set[str]:
        return {
            str(batch_id),
            str(batch_id - 1),
            *self._progress(batch_id - 1).held_spans,
        }

    def _stage(
        self,
        batch_df: DataFrame,
        batch_name: str,
        prev_state: _BufferState,
        lateness_seconds: int,
    ) -> None:
        epoch_seconds = when(self._keep, unix_seconds(self._time))
        observation = Observation()
        watermark = unix_seconds(
            self._window.start(add_seconds(F.max(self._time), -lateness_seconds))
        )
        was_closed = self._is_before(prev_state.open_from)
        is_late = self._keep & was_closed
        is_buffered = self._keep & ~was_closed
        window_start = unix_seconds(self._window.start(self._time))
        observed_df = batch_df.observe(
            observation,
            greatest(watermark, lit(prev_state.open_from)).alias("open_from"),
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            count_if(self._reject).alias("rejected"),
            count_if(is_late).alias("late"),
            value_counts(when(is_buffered, window_start)).alias("window_sizes"),
        )
        # A row can match both `keep` and `reject`, or neither.
        keep_label = when(is_buffered, "held").when(is_late, "late")
        reject_label = when(self._reject, "rejected")
        labeled_df = observed_df.withColumn(
            _PARTITION_COLUMN, explode(array(keep_label, reject_label))
        ).dropna(subset=_PARTITION_COLUMN)
        scratch_dir = self._made[batch_name] = ScratchDirectory(self._folder)
        with scoped_settings(batch_df.sparkSession, _UNSORTED_WRITE_CONF):
            write_splittable_parquet(
                labeled_df, str(scratch_dir.location / "rows"), _PARTITION_COLUMN
            )
        metrics = observation.get
        open_from = metrics["open_from"]
        min_time = metrics["first"]
        max_time = metrics["last"]
        buffered_spans = {
            name: span
            for name, span in prev_state.held_spans.items()
            if span[1] >= open_from
        }
        if max_time is not None and max_time >= open_from:
            buffered_spans[batch_name] = [max(min_time, open_from), max_time]
        span = None if max_time is None else [min_time, max_time]
        sizes = sorted(map(list, metrics["window_sizes"]))
        state = _BufferState(
            open_from, span, buffered_spans, metrics["rejected"], metrics["late"], sizes
        )
        (scratch_dir.location / "progress.json").write_text(json.dumps(asdict(state)))
        scratch_dir.rename(batch_name)

    def _part(self, batch_name: str, partition: str) -> Location:
        """Locate a partition of a staged batch. Older checkpoints use one unpartitioned directory."""
        data_dir = self._folder / batch_name / "rows"
        partition_dir = data_dir / f"{_PARTITION_COLUMN}={partition}"
        return partition_dir if partition_dir.exists() else data_dir

    def _progress(self, batch_id: int) -> _BufferState:
        if batch_id < 0:
            return _BufferState()
        return _BufferState(
            **json.loads((self._folder / f"{batch_id}/progress.json").read_text())
        )

    def _is_before(self, epoch_seconds: int) -> Column:
        return self._time < timestamp_seconds(lit(epoch_seconds))


def _batches_for_closed_windows(
    batch_name: str, prev_state: _BufferState, state: _BufferState
) -> list[str]:
    """List the staged batches that may contain rows of the windows closed by `batch_name`."""

    def overlaps_closed_windows(span: list[int] | None) -> bool:
        if span is None or prev_state.open_from == state.open_from:
            return False
        return span[0] < state.open_from and span[1] >= prev_state.open_from

    spans = prev_state.held_spans | {batch_name: state.batch_span}
    return [name for name, span in spans.items() if overlaps_closed_windows(span)]
