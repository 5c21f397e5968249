"""A streaming job that writes its results, invalid rows and late rows from a single query."""

import hashlib
import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windrow.functions.times import SessionWindow, Tumbling
from windrow.loads import Load
from windrow.operators.reuse import cached, add_optimization_barrier
from windrow.schemas import MESSAGE_SCHEMA, quarantine_schema
from windrow.session import scoped_settings
from windrow.sinks.tables import Table, open_table
from windrow.sources.files import repartition_input, stream_files
from windrow.sources.topics import normalize_address, open_topic
from windrow.storage import Location
from windrow.streaming.buffer import WindowBuffer
from windrow.streaming.clock import UNLIMITED_LATENESS, Clock, Watermark
from windrow.streaming.options import StreamOptions, build_query_settings

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, Load], None]

# Also receives the known sizes of the batch's windows, keyed by window start in epoch seconds.
WindowWriter = Callable[[DataFrame, Load, Mapping[int, int]], None]

# Builds the stream and batch writer for a run, given that run's allowed lateness.
_QueryPlanner = Callable[[int], tuple[DataFrame, BatchWriter]]

_ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ALLOW_MULTIPLE_STATEFUL_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# A query copies the session's settings on startup, so starts must be serialized across threads.
_QUERY_START_LOCK = threading.Lock()


class Output(Protocol):
    """A table, topic or archive that a job writes to."""

    address: str
    location: Location | None

    def read(self) -> DataFrame:
        """Return the current contents of the output."""


class StreamJob:
    """A streaming job, defined in `windrow.jobs` and run with `catch_up`, `follow` or `drain`.

    A job recreated with the same inputs and output resumes from its checkpoint. Invalid rows go to
    its `quarantine` table, and rows that arrive after their window closes go to its `late` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        inputs: Sequence[str],
        output: Output | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.name = name
        self.output = output
        self.options = options
        self.quarantine: Table | None = None
        self.late: Table | None = None
        self.checkpoint = self._find_checkpoint(inputs).with_atomic_renames()
        self._clock: Clock | None = None
        self._buffer: WindowBuffer | None = None
        self._watermark: Watermark | None = None
        self._chained_state = False
        self._plan: _QueryPlanner | None = None

    def messages(self, topic: str) -> DataFrame:
        """Read a topic's messages as a stream."""
        return open_topic(self.spark, topic).stream(self.options.source_options)

    def rows(self, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet files under `path` as a stream."""
        return repartition_input(
            stream_files(self.spark, path, schema, options=self.options.source_options)
        )

    def screen(
        self, stream_df: DataFrame, raw_schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Set up the quarantine for rows with a non-null `reason`, or fail on them in strict mode.

        The quarantine stores their `raw_schema` columns. The returned stream still includes these
        rows, to be routed by one of the `write` methods.
        """
        if self.options.strict:
            row_json = to_json(struct("reason", *raw_schema.names))
            error = raise_error(concat(lit(f"{self.name} met a bad row: "), row_json))
            reason = when(col("reason").isNotNull(), error).cast("string")
            return add_optimization_barrier(stream_df.withColumn("reason", reason))
        address = self.options.quarantine or self._beside_output("quarantine")
        self.quarantine = open_table(self.spark, address, quarantine_schema(raw_schema))
        return stream_df

    def write(
        self,
        stream_df: DataFrame,
        writer: BatchWriter,
        columns: Sequence[Column | str] = ("*",),
    ) -> Self:
        """Pass `columns` of each batch's valid rows to `writer`, reading the batch only once.

        After a failure, the writer is called again with the same load.
        """
        output_df = stream_df.select(*columns)
        if self.quarantine:
            result_col = when(~self._is_bad(), struct(*columns)).alias("result")
            output_df, writer = stream_df.select(
                result_col, self._rejected()
            ), self._sorting_out(writer)
        self._plan = lambda lateness: (output_df, writer)
        return self

    def write_aggregates(
        self,
        stream_df: DataFrame,
        window: Tumbling | SessionWindow,
        aggregate: Callable[[Watermark], DataFrame],
        writer: BatchWriter,
        time_col: str = "publish_time",
        chained_state: object = None,
    ) -> Self:
        """Pass each window's aggregated rows to `writer` when the window closes.

        `aggregate` receives the watermark to apply to `stream_df` and keeps its windows in Spark's
        state store. Stateful aggregation silently drops late rows, so the same batches are also
        scanned separately to capture them. For chained aggregations, `chained_state` describes
        the second one.
        """

        def plan_query(lateness: int) -> tuple[DataFrame, BatchWriter]:
            def write_batch(batch_df: DataFrame, load: Load) -> None:
                # Chained stateful operators detect late rows using the previous batch's watermark.
                watermark_batch_id = (
                    load.sequence - 1 if self._chained_state else load.sequence
                )
                is_late = watermark.has_closed(
                    self.checkpoint / "result", watermark_batch_id
                )
                late_col = when(
                    is_late & ~self._is_bad(), struct(*raw_schema.names)
                ).alias("late")
                self._sorting_out(writer)(
                    batch_df.select("result", self._rejected(), late_col), load
                )

            watermark = self._watermark = Watermark(clock, window, time_col, lateness)
            aggregated_df = aggregate(watermark).select(struct("*").alias("result"))
            return (
                aggregated_df.unionByName(stream_df, allowMissingColumns=True),
                write_batch,
            )

        raw_schema = stream_df.drop("reason").schema
        clock = self._start_clock((window, chained_state), raw_schema)
        self._plan, self._chained_state = plan_query, chained_state is not None
        return self

    def write_windows(
        self,
        messages_df: DataFrame,
        window: Tumbling,
        writer: WindowWriter,
        keep: Column,
    ) -> Self:
        """When a window closes, pass all its messages matching `keep` to `writer` in one batch."""

        def plan_query(lateness: int) -> tuple[DataFrame, BatchWriter]:
            def write_batch(batch_df: DataFrame, load: Load) -> None:
                closed_df, late_df, rejected_df = buffer.release(
                    batch_df, load.sequence, lateness
                )
                if rejected_df is not None:
                    self.quarantine.append(rejected_df, load)
                if late_df is not None:
                    self._keep_late(
                        late_df,
                        buffer.late_count(load.sequence) or late_df.count(),
                        load,
                    )
                if closed_df is not None:
                    writer(closed_df, load, buffer.closed_sizes(load.sequence))
                buffer.settle(load.sequence)

            return clock.with_ticks(messages_df, "publish_time"), write_batch

        clock = self._start_clock(window, MESSAGE_SCHEMA)
        buffer_dir = self.checkpoint / "held"
        buffer = self._buffer = WindowBuffer(
            buffer_dir, window, "publish_time", keep, self._is_bad()
        )
        self._plan = plan_query
        return self

    def catch_up(self) -> Self:
        """Process all available input, then stop. Open windows carry over to the next run."""
        self._refuse_if_drained()
        self._process_available(self._lateness())
        return self

    def drain(self) -> Self:
        """Process all available input and close every window, permanently ending a windowed job.

        No window closes until that input has been read, regardless of input order or batch size.
        """
        if self._clock and not self._clock.has_ended():
            if self.options.limits_batches:
                self._process_available(UNLIMITED_LATENESS)
            self._clock.end()
        self._process_available(UNLIMITED_LATENESS)
        return self

    def follow(self, interval: float = 30.0, until: datetime | None = None) -> Self:
        """Process new input every `interval` seconds, also closing windows by wall-clock time.

        Runs indefinitely, or until all windows ending at or before `until` have been written.
        """
        self._refuse_if_drained()
        trigger = {"processingTime": f"{round(interval * 1000)} milliseconds"}
        with self._started(trigger, self._lateness()) as query:
            while True:
                now = datetime.now(UTC)
                if query.awaitTermination(interval):
                    return self
                if until and now >= until and self._has_written(query, until):
                    return self
                # A tick must not advance the watermark past a backlog, or those rows would be late.
                if self._clock and (not self.options.limits_batches or _is_idle(query)):
                    self._clock.tick(int(now.timestamp()))

    def step_through(self, arrivals: Iterable[object]) -> Self:
        """Process the input that arrives during each iteration of `arrivals` as one batch."""
        self._refuse_if_drained()
        trigger = {"processingTime": "0 seconds"}
        settings = {_NO_DATA_BATCHES_KEY: "false"}
        with self._started(trigger, self._lateness(), settings) as query:
            for _ in arrivals:
                # The first call can return early on a source poll that predates the new input.
                query.processAllAvailable()
                query.processAllAvailable()
        return self

    def unused_paths(self) -> list[str]:
        """Return stale checkpoint paths that are safe to delete while the job is not running."""
        return self._buffer.unused_paths() if self._buffer else []

    def _is_bad(self) -> Column:
        return col("reason").isNotNull() if self.quarantine else lit(False)

    def _rejected(self) -> Column:
        fields = self.quarantine.schema.names if self.quarantine else [lit(0)]
        return when(self._is_bad(), struct(*fields)).alias("rejected")

    def _sorting_out(self, writer: BatchWriter) -> BatchWriter:
        """Wrap `writer` to route the `result`, `rejected` and `late` structs to their sinks."""

        def route_batch(batch_df: DataFrame, load: Load) -> None:
            with cached(batch_df.dropna(how="all")) as cached_df:
                output_dfs = {
                    name: cached_df.dropna(subset=name).select(f"{name}.*")
                    for name in batch_df.columns
                }
                writer(output_dfs.pop("result"), load)
                counts = (
                    cached_df.agg(*(count(name).alias(name) for name in output_dfs))
                    .first()
                    .asDict()
                )
                if counts["rejected"]:
                    self.quarantine.append(output_dfs["rejected"], load)
                if counts.get("late"):
                    self._keep_late(output_dfs["late"], counts["late"], load)

        return route_batch

    def _keep_late(self, late_df: DataFrame, row_count: int, load: Load) -> None:
        self.late.append(late_df, load)
        address = self.late.address
        log.warning(
            "%s, batch %d: %d late rows kept in %s",
            self.name,
            load.sequence,
            row_count,
            address,
        )

    def _start_clock(self, window_config: object, raw_schema: StructType) -> Clock:
        """Set up the clock and late table. Raise if the checkpoint's window config differs."""
        config_file = self.checkpoint / "windows"
        if not config_file.exists():
            config_file.write_text(repr(window_config))
        elif (saved_config := config_file.read_text()) != repr(window_config):
            raise ValueError(
                f"{self.checkpoint} belongs to the windows {saved_config}, not {window_config!r}"
            )
        self.late = open_table(
            self.spark, self._beside_output("late"), raw_schema.toNullable()
        )
        self._clock = Clock(self.spark, self.checkpoint / "clock")
        return self._clock

    def _lateness(self) -> int:
        lateness = self.options.allowed_lateness
        return UNLIMITED_LATENESS if lateness is None else lateness

    def _has_written(self, query: StreamingQuery, cutoff: datetime) -> bool:
        progress = query.lastProgress
        if (
            progress is None
            or self._buffer
            and not self._buffer.has_closed(cutoff.timestamp())
        ):
            return False
        if watermark := progress.eventTime.get("watermark"):
            return datetime.fromisoformat(watermark) >= cutoff + timedelta(
                0, self._watermark.shift
            )
        return _is_idle(query) or datetime.fromisoformat(progress.timestamp) >= cutoff

    def _process_available(self, lateness: int) -> None:
        with self._started({"availableNow": True}, lateness) as query:
            query.awaitTermination()

    @contextmanager
    def _started(
        self,
        trigger: Mapping[str, Any],
        lateness: int,
        overrides: Mapping[str, str] | None = None,
    ) -> Iterator[StreamingQuery]:
        # Without chained state, a row is late if and only if an earlier batch closed its window.
        settings = build_query_settings(self.spark, self.checkpoint) | dict(
            overrides or {}
        )
        settings[_ALLOW_MULTIPLE_STATEFUL_KEY] = str(self._chained_state).lower()
        stream_df, writer = self._plan(lateness)
        with _QUERY_START_LOCK, scoped_settings(self.spark, settings):
            query = (
                stream_df.writeStream.foreachBatch(self._with_load(writer))
                .trigger(**trigger)
                .start(checkpointLocation=str(self.checkpoint / "result"))
            )
        try:
            yield query
        finally:
            query.stop()

    def _with_load(self, writer: BatchWriter) -> Callable[[DataFrame, int], None]:
        # Spark disables adaptive execution for stateful streams, but the writers run batch queries.
        settings = {_ADAPTIVE_ENABLED_KEY: self.spark.conf.get(_ADAPTIVE_ENABLED_KEY)}

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scoped_settings(batch_df.sparkSession, settings):
                writer(batch_df, Load(f"{self.name}-{query_id}", batch_id))

        return write_batch

    def _find_checkpoint(self, inputs: Sequence[str]) -> Location:
        if self.options.checkpoint:
            return Location(self.spark, self.options.checkpoint)
        if not (self.output and self.output.location):
            raise ValueError(
                f"Name a checkpoint: the output of {self.name} has no folder for one"
            )
        addresses = "\n".join(
            normalize_address(self.spark, address) for address in inputs
        )
        digest = hashlib.sha256(addresses.encode()).hexdigest()
        return self.output.location / f"_checkpoints/{self.name}-{digest[:12]}"

    def _beside_output(self, suffix: str) -> str:
        """Return a side table's address: next to the output directory, or else in the checkpoint."""
        if self.output and self.output.location:
            return get_side_table_address(self.output.address, suffix)
        return str(self.checkpoint / suffix)

    def _refuse_if_drained(self) -> None:
        if self._clock and self._clock.has_ended():
            raise RuntimeError(
                f"{self.name} has been drained, so all further input would be late"
            )


def get_side_table_address(output_address: str, suffix: str) -> str:
    """Return the address of an output's side table, such as its `quarantine` or `late` table."""
    return f"{output_address.rstrip('/')}_{suffix}"


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    is_busy = status["isDataAvailable"] or status["isTriggerActive"]
    return query.lastProgress is not None and not is_busy
