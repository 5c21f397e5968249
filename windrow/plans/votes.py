"""Queries on the content of the recorded vote topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod
from pyspark.sql.types import StructType

from windrow.functions.json import text_fields
from windrow.functions.text import decode_utf8
from windrow.functions.times import RECORD_WINDOW, format_utc_timestamp
from windrow.jobs import archive, maintenance, publishing
from windrow.jobs import votes as vote_jobs
from windrow.loads import Load
from windrow.operators.joins import lookup_join
from windrow.operators.records import PUBLISH_TIME_FIELD, WINDOW_START_FIELD
from windrow.operators.reuse import materialize, with_column_computed_once
from windrow.operators.sampling import assign_weighted
from windrow.operators.votes import parse_valid_votes
from windrow.reports import votes as vote_reports
from windrow.schemas import TIMESTAMP, INT, LONG, required
from windrow.session import new_work_dir
from windrow.sinks.window_files import extract_shard
from windrow.sources.recorded import read_for_parsing, read_table, table_path
from windrow.streaming.job import StreamJob
from windrow.streaming.options import StreamOptions
from windrow.streaming.replay import replay_by_period, replay_in_parts

GROUP_SUMMARY_SCHEMA = StructType(
    required(window_start=TIMESTAMP, shard=INT, records=LONG)
    + required(first_published=TIMESTAMP, last_published=TIMESTAMP)
)


def votes_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid votes into a typed table with their publish time and window start."""
    job = vote_jobs.votes_to_table(
        spark, _topic(data_dir), new_work_dir(spark, "votes")
    )
    return job.catch_up().output.read()


def vote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined vote messages with their rejection reason."""
    job = vote_jobs.votes_to_table(
        spark, _topic(data_dir), new_work_dir(spark, "votes")
    )
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return (
        job.catch_up()
        .quarantine.read()
        .select("message_id", "delivered_at", payload_bytes, "reason")
    )


def vote_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote table after reprocessing messages rejected only for using Python literals."""
    job = vote_jobs.votes_to_table(
        spark, _topic(data_dir), new_work_dir(spark, "votes")
    ).catch_up()
    return maintenance.repair_votes(
        spark, job.quarantine.address, job.output.address
    ).read()


def votes_to_window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all JSON records, writing one file per 30-second window."""
    archive_path = new_work_dir(spark, "archive")
    archive.records_to_files(spark, _topic(data_dir), archive_path).drain()
    return archive.read_vote_archive(spark, archive_path).drop("file")


def votes_to_sharded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all JSON records, writing up to five shard files per 30-second window."""
    records_df = archive.read_vote_archive(
        spark, _write_sharded_archive(spark, data_dir)
    )
    return records_df.select(
        extract_shard("file").alias("shard"), *records_df.columns[1:]
    )


def vote_archive_to_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all JSON records, writing up to five complete objects per 30-second window."""
    prefix = new_work_dir(spark, "objects")
    checkpoint_path = new_work_dir(spark, "progress")
    options = StreamOptions(checkpoint=checkpoint_path)
    archive.records_to_objects(spark, _topic(data_dir), prefix, options=options).drain()
    return archive.read_vote_archive(spark, prefix).withColumnRenamed(
        "file", "object_name"
    )


def vote_archive_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived and late records per window, with two minutes of allowed lateness."""
    return archive.count_late_records_by_window(_run_streaming_archive(spark, data_dir))


def vote_archive_late_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming archive's records after backfilling late records into their windows."""
    job = _run_streaming_archive(spark, data_dir)
    # Run twice, since a scheduled reload also runs when there are no new late records.
    for _ in range(2):
        maintenance.reload_late_records(spark, job.output.address)
    window_start = format_utc_timestamp(RECORD_WINDOW.start("publish_time")).alias(
        WINDOW_START_FIELD
    )
    reloaded_windows_df = (
        job.late.read()
        .select(window_start, lit(True).alias("window_reloaded"))
        .distinct()
    )
    records_df = archive.read_vote_archive(spark, job.output.address).drop("file")
    flagged_df = lookup_join(
        records_df, materialize(reloaded_windows_df), WINDOW_START_FIELD, "left"
    )
    return flagged_df.select(*records_df.columns, "window_reloaded").fillna(False)


def vote_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the sharded archive and summarize each hourly partition."""
    compacted_path = new_work_dir(spark, "compacted")
    maintenance.compact_archive(
        spark, _write_sharded_archive(spark, data_dir), compacted_path
    )
    return maintenance.summarize_hourly_partitions(
        maintenance.read_compacted(spark, compacted_path)
    )


def vote_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each finalized (window, shard) group with a user-defined writer."""
    job = archive.records_to_writer(
        spark,
        _topic(data_dir),
        new_work_dir(spark, "group_summaries"),
        summarize_groups,
        GROUP_SUMMARY_SCHEMA,
        key=pmod("message_id", 5),
    )
    return job.drain().output.read()


def votes_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid votes in the producers' message format."""
    votes_df = parse_valid_votes(
        _read_messages_for_parsing(spark, data_dir)
    ).withColumnRenamed("publish_time", PUBLISH_TIME_FIELD)
    topic = publishing.publish_votes(
        votes_df, new_work_dir(spark, "vote_topic"), Load("replay")
    )
    return topic.read().select(
        "publish_time", decode_utf8(col("payload")).alias("message")
    )


def votes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest vote for each producer run and `Number` across multiple job runs."""
    replay = replay_in_parts(
        _read_messages_for_parsing(spark, data_dir), "delivered_at"
    )
    job = vote_jobs.upsert_votes(
        spark, replay.address, new_work_dir(spark, "current_votes")
    )
    for _ in replay:
        job.catch_up()
    return job.output.read().drop("delivered_at")


def vote_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid vote messages, even when redeliveries arrive in different job runs."""
    replay = replay_in_parts(
        _read_messages_for_parsing(spark, data_dir), "delivered_at"
    )
    job = vote_jobs.unique_votes_to_table(
        spark, replay.address, new_work_dir(spark, "unique_votes")
    )
    for _ in replay:
        job.catch_up()
    return job.output.read()


def windowed_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote count and share for each name per 30-second window."""
    output_path = new_work_dir(spark, "window_tally")
    job = vote_jobs.windowed_vote_tally(spark, _topic(data_dir), output_path)
    return job.drain().output.read()


def vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final vote count, vote share and configured weight for each name."""
    return vote_reports.tally_votes(
        _read_messages_for_dedup(spark, data_dir), _read_candidates(spark, data_dir)
    )


def vote_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's running total and flag the leaders after each 30-second window."""
    return vote_reports.running_totals(
        _read_messages_for_dedup(spark, data_dir), _read_candidates(spark, data_dir)
    )


def publisher_vote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag publishers whose vote distribution deviates from the configured weights."""
    candidates_df = _read_candidates(spark, data_dir)
    return vote_reports.detect_publisher_anomalies(
        _read_messages_for_dedup(spark, data_dir), candidates_df
    )


def vote_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers in each producer run."""
    return vote_reports.find_sequence_gaps(_read_messages_for_parsing(spark, data_dir))


def producer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time zone offset and clock skew of each producer run."""
    return vote_reports.estimate_clock_offsets(
        _read_messages_for_dedup(spark, data_dir)
    )


def vote_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields that producers send, including when each was first seen."""
    return vote_reports.profile_fields(_read_messages_for_parsing(spark, data_dir))


def candidate_mentions_vs_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's votes with their mentions in the post feed, per window."""
    feed_df = read_table(spark, data_dir, "feed_lines")
    candidates_df = _read_candidates(spark, data_dir)
    return vote_reports.compare_mentions_to_votes(
        _read_messages_for_dedup(spark, data_dir), feed_df, candidates_df
    )


def weighted_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign events to groups of 10, 20, 30 and 40 percent, using a fixed seed."""
    events_df = read_table(spark, data_dir, "events")
    return assign_weighted(events_df, "event_id", weights=[0.1, 0.2, 0.3, 0.4], seed=42)


def summarize_groups(groups: DataFrame) -> DataFrame:
    """Return each group's record count and the earliest and latest publish time in its records."""
    parsed_df = with_column_computed_once(
        groups, "fields", text_fields(col("record"), [PUBLISH_TIME_FIELD])
    )
    publish_time = col("fields")[PUBLISH_TIME_FIELD].cast(TIMESTAMP)
    return parsed_df.groupBy("window_start", col("key").alias("shard")).agg(
        count("*").alias("records"),
        F.min(publish_time).alias("first_published"),
        F.max(publish_time).alias("last_published"),
    )


def _write_sharded_archive(spark: SparkSession, data_dir: str) -> str:
    archive_path = new_work_dir(spark, "archive")
    archive.records_to_sharded_files(spark, _topic(data_dir), archive_path).drain()
    return archive_path


def _run_streaming_archive(spark: SparkSession, data_dir: str) -> StreamJob:
    replay = replay_by_period(_read_messages_for_dedup(spark, data_dir), "delivered_at")
    archive_path = new_work_dir(spark, "archive")
    options = StreamOptions(allowed_lateness=120)
    job = archive.records_to_files(spark, replay.address, archive_path, options=options)
    return job.step_through(replay).drain()


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "vote_messages")


def _read_messages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "vote_messages")


def _read_messages_for_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages for reports whose initial deduplication shuffle already parallelizes parsing."""
    return read_table(spark, data_dir, "vote_messages")


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")
