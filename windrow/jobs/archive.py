"""Streaming jobs that group a topic's records by window and send them to files or a custom writer.

A record is any payload that is one JSON object; its fields are not validated. Other payloads are
quarantined. Redeliveries are not deduplicated.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, octet_length
from pyspark.sql.types import StructType

from windrow.functions.json import parse_trusted_fields
from windrow.functions.times import RECORD_WINDOW_MINUTES, Tumbling
from windrow.loads import Load
from windrow.operators.records import (
    PUBLISH_TIME_FIELD,
    WINDOW_START_FIELD,
    validate_records,
    enrich_records,
)
from windrow.operators.user_code import Record, map_groups
from windrow.operators.votes import VOTE_FIELDS
from windrow.sinks.tables import open_table
from windrow.sinks.window_files import (
    WindowArchive,
    WindowFileSink,
    WindowObjectSink,
    WindowSizes,
    extract_window_start,
)
from windrow.streaming.job import StreamJob, WindowWriter
from windrow.streaming.options import DEFAULT_OPTIONS, StreamOptions

ARCHIVED_FIELDS = (*VOTE_FIELDS, PUBLISH_TIME_FIELD, WINDOW_START_FIELD)

# Takes complete groups as rows of `window_start`, `key` and `record`; returns the rows to store.
GroupWriter = Callable[[DataFrame], DataFrame]


def records_to_files(
    spark: SparkSession,
    input_topic: str,
    output_path: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    num_shards: int | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Write each window's records, with their time fields, as one JSON Lines file when it closes.

    `window_size` is in minutes. With `num_shards`, a window is sharded into up to that many files.
    """
    return _build_archive_job(
        WindowFileSink(spark, output_path),
        input_topic,
        window_size,
        num_shards,
        options,
    )


def records_to_sharded_files(
    spark: SparkSession,
    input_topic: str,
    output_path: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    num_shards: int = 5,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Archive each window as up to `num_shards` files, so a large window is written in parallel."""
    return records_to_files(
        spark, input_topic, output_path, window_size, num_shards, options
    )


def records_to_objects(
    spark: SparkSession,
    input_topic: str,
    output_prefix: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    num_shards: int = 5,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Archive each window as up to `num_shards` objects, in a store that cannot rename or append.

    `options` must set a separate checkpoint location, which also stores invalid and late rows.
    """
    sink = WindowObjectSink(spark, output_prefix)
    return _build_archive_job(sink, input_topic, window_size, num_shards, options)


def records_to_writer(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    writer: GroupWriter,
    result_schema: StructType,
    key: Column | None = None,
    window_size: float = RECORD_WINDOW_MINUTES,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Pass each (window, key) group to a custom writer when the window closes.

    `key` is any expression over the message columns and the JSON string in `record`. Without it,
    each window is one group. The writer receives all groups that close together as one DataFrame,
    so even the largest can be distributed across the cluster; use `make_group_writer` to wrap a
    plain Python function. After a failure the writer may receive a group again, but its output
    rows are appended only once.
    """

    def write_groups(records_df: DataFrame, load: Load, sizes: WindowSizes) -> None:
        table.append(
            writer(records_df.select("window_start", group_key.alias("key"), "record")),
            load,
        )

    group_key = lit(0) if key is None else key
    window = Tumbling.of_minutes(window_size)
    table = open_table(spark, output_table, result_schema)
    job = StreamJob(spark, "record_groups", [input_topic], table, options)
    return _write_records(job, input_topic, window, write_groups)


def make_group_writer(
    func: Callable[[datetime, Any, Iterator[Record]], Iterable[Mapping] | None],
    result_schema: StructType,
) -> GroupWriter:
    """Create a writer that calls `func(window_start, key, records)` once per group, on an executor.

    Records are parsed lazily through an iterator, but a single task processes the entire group.
    """

    def process_group(
        group_key: tuple, rows: Iterator[Record]
    ) -> Iterable[Mapping] | None:
        return func(*group_key, (json.loads(row["record"]) for row in rows))

    return lambda groups_df: map_groups(
        groups_df, ["window_start", "key"], process_group, result_schema
    )


def read_vote_archive(
    spark: SparkSession, path: str, since: date | None = None
) -> DataFrame:
    """Read archived records with their `file`, vote and time fields as strings, and `other_keys`.

    `other_keys` lists the names of all remaining fields, sorted and comma-separated.
    """
    archive_df = WindowArchive(spark, path).read(since)
    fields = parse_trusted_fields(col("record"), ARCHIVED_FIELDS)
    return archive_df.select("file", inline(array(fields)))


def count_late_records_by_window(
    job: StreamJob, window_size: float = RECORD_WINDOW_MINUTES
) -> DataFrame:
    """Count an archive job's `archived` and `late` records per window."""
    file_counts_df = job.output.read().groupBy("file").count()
    archived_df = file_counts_df.select(
        extract_window_start("file").alias("window_start"), "count"
    )
    window_start = (
        Tumbling.of_minutes(window_size).start("publish_time").alias("window_start")
    )
    late_df = job.late.read().select(
        window_start, octet_length("payload").alias("bytes"), "delivered_at"
    )
    return (
        archived_df.unionByName(late_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("archived"),
            count("bytes").alias("late"),
            coalesce(F.sum("bytes"), lit(0)).alias("late_bytes"),
            F.max("delivered_at").alias("last_late_at"),
        )
    )


def _build_archive_job(
    sink: WindowFileSink | WindowObjectSink,
    topic: str,
    window_size: float,
    num_shards: int | None,
    options: StreamOptions,
) -> StreamJob:
    def write_to_sink(records_df: DataFrame, load: Load, sizes: WindowSizes) -> None:
        sink.write(records_df, load, window, num_shards, sizes)

    window = Tumbling.of_minutes(window_size)
    job = StreamJob(sink.spark, "records", [topic], sink, options)
    return _write_records(job, topic, window, write_to_sink)


def _write_records(
    job: StreamJob, topic: str, window: Tumbling, writer: WindowWriter
) -> StreamJob:
    def enrich_and_write(
        closed_windows_df: DataFrame, load: Load, sizes: WindowSizes
    ) -> None:
        writer(enrich_records(closed_windows_df, window), load, sizes)

    validated_df = job.screen(validate_records(job.messages(topic)))
    return job.write_windows(
        validated_df, window, enrich_and_write, keep=col("record").isNotNull()
    )
