"""Streaming jobs that ingest and aggregate the vote topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    count,
    lit,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType

from windrow.functions.times import (
    RECORD_WINDOW,
    RECORD_WINDOW_MINUTES,
    SessionWindow,
    Tumbling,
)
from windrow.loads import Load
from windrow.operators.joins import lookup_join
from windrow.operators.records import time_fields
from windrow.operators.reuse import cached
from windrow.operators.votes import VOTE_FIELDS, validate_votes, filter_valid_votes
from windrow.schemas import (
    TIMESTAMP_NTZ,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    optional,
    required,
)
from windrow.sinks.keyed import KeyedTable, keep_max_row
from windrow.sinks.seen import SeenMessageStore
from windrow.sinks.tables import open_table
from windrow.streaming.clock import Watermark
from windrow.streaming.job import BatchWriter, StreamJob
from windrow.streaming.options import DEFAULT_OPTIONS, StreamOptions

_VOTE_STRUCT_FIELDS = required(Date=TIMESTAMP_NTZ, Number=LONG, Vote=STRING)

VOTES_SCHEMA = StructType(
    _VOTE_STRUCT_FIELDS + required(DataflowTimestamp=TIMESTAMP, WindowStart=TIMESTAMP)
)
UNIQUE_VOTES_SCHEMA = StructType(
    optional(message_id=LONG) + required(publish_time=TIMESTAMP) + _VOTE_STRUCT_FIELDS
)
CURRENT_VOTES_SCHEMA = StructType(
    required(
        run_id=LONG,
        Number=LONG,
        Date=TIMESTAMP_NTZ,
        Vote=STRING,
        publish_time=TIMESTAMP,
    )
    + optional(message_id=LONG, delivered_at=TIMESTAMP)
)
WINDOW_TALLY_SCHEMA = StructType(
    required(window_start=TIMESTAMP, name=STRING, votes=LONG, share=DOUBLE)
)
SESSIONS_SCHEMA = StructType(
    required(
        publisher_id=LONG,
        first_published=TIMESTAMP,
        last_published=TIMESTAMP,
        deliveries=LONG,
    )
)


def votes_to_table(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append every valid vote to a table, with its publish time and window start.

    `window_size` is in minutes. The job does not wait for windows to close, so no vote is late.
    """
    time_columns = [
        col.alias(name)
        for name, col in time_fields(Tumbling.of_minutes(window_size)).items()
    ]
    table = open_table(spark, output_table, VOTES_SCHEMA)
    job = StreamJob(spark, "votes", [input_topic], table, options)
    return _write_votes(job, input_topic, table.append, [*VOTE_FIELDS, *time_columns])


def unique_votes_to_table(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append valid vote messages to a table, deduplicating redeliveries however late they arrive.

    Message fingerprints are stored in the table's directory, so the job has no streaming state that
    grows or expires. Duplicates share a publish time, so a batch is compared only with the
    fingerprints for the hours it covers.
    """

    def append_unseen(batch_df: DataFrame, load: Load) -> None:
        with cached(seen_store.unseen(batch_df, load)) as unseen_df:
            table.append(unseen_df, load)
            seen_store.remember(unseen_df, load)

    table = open_table(spark, output_table, UNIQUE_VOTES_SCHEMA)
    seen_store = SeenMessageStore(table.location / "_seen")
    job = StreamJob(spark, "unique_votes", [input_topic], table, options)
    columns = [*UNIQUE_VOTES_SCHEMA.names, _message_fingerprint().alias("fingerprint")]
    return _write_votes(job, input_topic, append_unseen, columns)


def upsert_votes(
    spark: SparkSession,
    input_topic: str,
    output_path: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Upsert the latest vote for each (`run_id`, `Number`) key, regardless of arrival order.

    The latest vote is determined by publish time, then message ID, then delivery time. Votes
    without a `run_id` are dropped.
    """

    def upsert_batch(votes_df: DataFrame, load: Load) -> None:
        table.merge(votes_df.dropna(subset="run_id"), load)

    keep_latest = keep_max_row(
        "publish_time", "message_id", "delivered_at", "Date", "Vote"
    )
    table = KeyedTable(
        spark, output_path, CURRENT_VOTES_SCHEMA, ["run_id", "Number"], keep_latest
    )
    job = StreamJob(spark, "upsert_votes", [input_topic], table, options)
    return _write_votes(job, input_topic, upsert_batch, CURRENT_VOTES_SCHEMA.names)


def windowed_vote_tally(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    window: Tumbling = RECORD_WINDOW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append each name's vote count and share when a window closes, deduplicating redeliveries.

    Spark's state store holds a fingerprint of each vote until its window closes.
    """

    def count_votes(watermark: Watermark) -> DataFrame:
        projected_df = validated_df.select(
            "publish_time", *VOTE_FIELDS, _message_fingerprint().alias("fingerprint")
        )
        votes_df = filter_valid_votes(watermark.apply(projected_df))
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
        deduplicated_df = votes_df.groupBy(
            window.bounds("publish_time"), "Vote", "fingerprint"
        ).count()
        tally_df = (
            deduplicated_df.groupBy("window", "Vote")
            .count()
            .select("window.start", "Vote", "count")
        )
        return watermark.restore(
            tally_df.toDF("window_start", "name", "votes"), "window_start"
        )

    def append_tally(tally_df: DataFrame, load: Load) -> None:
        totals_df = tally_df.groupBy("window_start").agg(F.sum("votes").alias("total"))
        with cached(totals_df, measure=True):
            share = F.col("votes") / F.col("total")
            table.append(
                lookup_join(tally_df, totals_df, "window_start").withColumn(
                    "share", share
                ),
                load,
            )

    table = open_table(spark, output_table, WINDOW_TALLY_SCHEMA)
    job = StreamJob(spark, "windowed_vote_tally", [input_topic], table, options)
    validated_df = job.screen(validate_votes(job.messages(input_topic)))
    messages_df = validated_df.drop(*VOTE_FIELDS)
    return job.write_aggregates(
        messages_df, window, count_votes, append_tally, chained_state="per name"
    )


def publisher_sessions(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    gap_seconds: int = 60,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append each publisher's sessions: deliveries published at most `gap_seconds` apart."""

    def aggregate_sessions(watermark: Watermark) -> DataFrame:
        sessions_df = (
            watermark.apply(messages_df.select("publisher_id", "publish_time"))
            .filter(F.col("publisher_id").isNotNull())
            .groupBy("publisher_id", session_window.bounds("publish_time"))
            .agg(
                F.min("publish_time").alias("first_published"),
                F.max("publish_time").alias("last_published"),
                count("*").alias("deliveries"),
            )
        )
        return watermark.restore(sessions_df, "first_published", "last_published")

    table = open_table(spark, output_table, SESSIONS_SCHEMA)
    job = StreamJob(spark, "publisher_sessions", [input_topic], table, options)
    messages_df = job.messages(input_topic)
    session_window = SessionWindow(gap_seconds)
    return job.write_aggregates(
        messages_df, session_window, aggregate_sessions, table.append
    )


def _write_votes(
    job: StreamJob, topic: str, writer: BatchWriter, columns: Sequence[Column | str]
) -> StreamJob:
    validated_df = job.screen(validate_votes(job.messages(topic)))
    return job.write(
        validated_df,
        lambda batch_df, load: writer(filter_valid_votes(batch_df), load),
        columns,
    )


def _message_fingerprint() -> Column:
    """Return a SHA-256 hash of the fields that are identical across a message's redeliveries."""
    numeric_fields = array(
        "message_id", unix_micros("publish_time"), "publisher_id", "run_id"
    )
    envelope = concat(
        array_join(numeric_fields.cast("array<string>"), ",", ""), lit(",")
    )
    return unhex(sha2(concat(envelope.cast("binary"), "payload"), 256))
