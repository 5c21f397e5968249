"""Batch jobs that backfill and repair the vote table, reload late records and compact archives."""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    struct,
    substring_index,
    translate,
)
from pyspark.sql.types import StructType

from windrow.functions.json import from_python_constants, text_fields
from windrow.functions.text import decode_utf8, encode_utf8
from windrow.functions.times import (
    HOUR,
    RECORD_WINDOW_MINUTES,
    Tumbling,
    format_timestamp_ntz,
    to_utc_ntz,
)
from windrow.jobs.archive import read_vote_archive
from windrow.jobs.votes import VOTES_SCHEMA
from windrow.loads import LOAD_ID, STAGING_DIR, Load
from windrow.operators.conform import conform_to_schema
from windrow.operators.multisets import except_all
from windrow.operators.records import (
    PUBLISH_TIME_FIELD,
    WINDOW_START_FIELD,
    validate_records,
    enrich_records,
    time_fields,
)
from windrow.operators.reuse import (
    cached,
    add_optimization_barrier,
    value_counts,
    with_column_computed_once,
)
from windrow.operators.votes import VOTE_FIELDS, parse_vote_fields, parse_valid_votes
from windrow.parquet import write_parquet
from windrow.schemas import (
    TIMESTAMP,
    MESSAGE_SCHEMA,
    STRING,
    quarantine_schema,
    required,
)
from windrow.session import scoped_settings
from windrow.sinks.tables import Table, open_table
from windrow.sinks.window_files import (
    WindowArchive,
    WindowFileSink,
    extract_hour_prefix,
    extract_window_start,
)
from windrow.storage import Location, ScratchDirectory
from windrow.streaming.job import get_side_table_address

COMPACTED_SCHEMA = StructType(
    required(
        record=STRING, DataflowTimestamp=TIMESTAMP, WindowStart=TIMESTAMP, hour=STRING
    )
)

# Only the Parquet DataSource V2 reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def backfill_votes(
    spark: SparkSession,
    archive_path: str,
    output_table: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    since: date | None = None,
) -> Load:
    """Append valid archived votes that are missing from the vote table, and return the load.

    The backfill is idempotent: afterwards the table has at least as many copies of each vote as
    the archive. The table's ingestion job must not be running. With `since`, both the archive and
    the table are read only from that UTC date onward.
    """
    table = open_table(spark, output_table, VOTES_SCHEMA)
    existing_df = table.read()
    if since:
        start_time = lit(f"{since} 00:00:00 UTC").cast(TIMESTAMP)
        existing_df = existing_df.filter(col(PUBLISH_TIME_FIELD) >= start_time)
    typed_columns = parse_vote_fields(struct(*VOTE_FIELDS)) | {
        PUBLISH_TIME_FIELD: col(PUBLISH_TIME_FIELD).try_cast(TIMESTAMP)
    }
    archived_df = read_vote_archive(spark, archive_path, since).withColumns(
        typed_columns
    )

    key_columns = [*VOTE_FIELDS, PUBLISH_TIME_FIELD]
    missing_df = except_all(
        add_optimization_barrier(archived_df.select(key_columns)).dropna(),
        existing_df.select(key_columns),
    )
    time_columns = time_fields(Tumbling.of_minutes(window_size), PUBLISH_TIME_FIELD)
    load = Load(f"backfill-{uuid.uuid4().hex}")
    table.append(missing_df.withColumns(time_columns), load)
    return load


def repair_votes(
    spark: SparkSession,
    quarantine_table: str,
    output_table: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    *,
    fix: Callable[[Column], Column] = from_python_constants,
) -> Table:
    """Apply `fix` to quarantined payloads and append the resulting valid votes to the vote table.

    The default fix handles producers that send a Python dict repr. Votes added by an earlier repair
    are skipped, so the job can be rerun with a better fix or after more messages are quarantined.
    """
    quarantined_df = open_table(
        spark, quarantine_table, quarantine_schema(MESSAGE_SCHEMA)
    ).read()
    fixed_df = with_column_computed_once(
        quarantined_df, "payload", encode_utf8(fix(decode_utf8(col("payload"))))
    )
    votes_df = parse_valid_votes(fixed_df).withColumns(
        time_fields(Tumbling.of_minutes(window_size))
    )
    table = open_table(spark, output_table, VOTES_SCHEMA)
    already_repaired_df = (
        table.read_with_loads().filter(col(LOAD_ID).startswith("repair-")).drop(LOAD_ID)
    )
    missing_df = except_all(votes_df.select(VOTES_SCHEMA.names), already_repaired_df)
    table.append(missing_df, Load(f"repair-{uuid.uuid4().hex}"))
    return table


def reload_late_records(
    spark: SparkSession,
    archive_path: str,
    window_size: float = RECORD_WINDOW_MINUTES,
    num_shards: int | None = None,
) -> None:
    """Merge records from an archive job's late table into the corresponding window files.

    `window_size` and `num_shards` must match that job's. Only files with new records are rewritten.
    Each late record is added exactly once, even if the reload is repeated or interrupted.
    """
    window = Tumbling.of_minutes(window_size)
    sink = WindowFileSink(spark, archive_path)
    late_table = open_table(
        spark, get_side_table_address(archive_path, "late"), MESSAGE_SCHEMA.toNullable()
    )
    if pending_load_ids := sorted(
        set(late_table.load_ids()) - sink.finish_additions(window)
    ):
        messages_df = late_table.read_with_loads().filter(
            col(LOAD_ID).isin(pending_load_ids)
        )
        records_df = enrich_records(validate_records(messages_df), window).select(
            "window_start", "record"
        )
        with cached(records_df):
            sink.add(records_df, pending_load_ids, window, num_shards)


def compact_archive(
    spark: SparkSession, archive_path: str, output_path: str, since: date | None = None
) -> None:
    """Compact an archive's small files into large Parquet files partitioned by UTC hour.

    Nothing is published unless every partition's record count matches the archive's line count for
    that hour. Replaced partitions are backed up under `_replaced`. The archive is not modified.
    """
    archive_df = WindowArchive(spark, archive_path).read(since)
    observation = Observation()
    observed_df = archive_df.observe(
        observation, value_counts(extract_hour_prefix("file")).alias("lines")
    )
    parsed_df = with_column_computed_once(
        observed_df,
        "times",
        text_fields(col("record"), [PUBLISH_TIME_FIELD, WINDOW_START_FIELD]),
    )
    hour = _format_hour_partition(col("times")[WINDOW_START_FIELD].try_cast(TIMESTAMP))
    records_df = conform_to_schema(
        parsed_df.select("record", "times.*", hour.alias("hour")), COMPACTED_SCHEMA
    )
    output_dir = Location(spark, output_path).with_atomic_renames()
    with ScratchDirectory(output_dir / STAGING_DIR) as scratch_dir:
        staging_dir = scratch_dir / "hours"
        # Rebalance by hour to write few files per partition while still splitting oversized ones.
        write_parquet(records_df.hint("rebalance", "hour"), str(staging_dir), "hour")
        with scoped_settings(spark, _AGGREGATE_PUSHDOWN_CONF):
            _validate_record_counts(
                archive_df, observation, read_compacted(spark, str(staging_dir))
            )
        for partition_dir in staging_dir.glob("hour=*"):
            target_dir = output_dir / partition_dir.name
            if target_dir.exists():
                target_dir.move_to(
                    (output_dir / "_replaced" / scratch_dir.name).make_folder()
                    / partition_dir.name
                )
            partition_dir.move_to(target_dir)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read compacted records: the JSON string, both timestamp fields and the hour partition."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(path)


def summarize_hourly_partitions(compacted_df: DataFrame) -> DataFrame:
    """Return the record count, window count and publish time range of each hourly partition."""
    return (
        compacted_df.groupBy("hour")
        .agg(
            HOUR.start(F.min(WINDOW_START_FIELD)).alias("hour_start"),
            F.count("*").alias("records"),
            count_distinct(WINDOW_START_FIELD).alias("windows"),
            F.min(PUBLISH_TIME_FIELD).alias("first_published"),
            F.max(PUBLISH_TIME_FIELD).alias("last_published"),
        )
        .drop("hour")
    )


def _format_hour_partition(timestamp: Column) -> Column:
    return translate(
        substring_index(format_timestamp_ntz(to_utc_ntz(timestamp)), ":", 1), " ", "T"
    )


def _validate_record_counts(
    archive_df: DataFrame, observation: Observation, compacted_df: DataFrame
) -> None:
    """Check each hour's record count against the line count observed while reading the archive.

    The observation double-counts retried tasks, so the archive is recounted before failing.
    """
    hourly_counts_df = compacted_df.groupBy("hour").count()
    actual_counts = {
        hour.replace("-", ""): count for hour, count in hourly_counts_df.collect()
    }
    # Spark drops an observation that receives no rows.
    if actual_counts and actual_counts == dict(observation.get["lines"]):
        return
    file_counts_df = archive_df.groupBy("file").count()
    expected_df = file_counts_df.select(
        _format_hour_partition(extract_window_start("file")).alias("hour"), "count"
    )
    negated_actual_df = hourly_counts_df.select("hour", -col("count"))
    diff_df = (
        expected_df.union(negated_actual_df)
        .groupBy("hour")
        .agg(F.sum("count").alias("missing"))
    )
    if mismatch := diff_df.filter(col("missing") != 0).first():
        raise RuntimeError(
            f"Hour {mismatch.hour} differs from the archive by {mismatch.missing} records"
        )
