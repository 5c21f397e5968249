"""Tests for window closing, late and invalid rows, shutdown and recovery in streaming jobs."""

import json
import random
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    timestamp_seconds,
)

from tests.helpers import (
    DAY,
    MIDNIGHT,
    timestamp_at,
    make_df,
    land,
    make_message,
    rows,
    stages_run,
    make_vote_payload,
)
from windrow.functions.times import Tumbling
from windrow.jobs.archive import records_to_files, records_to_sharded_files
from windrow.jobs.votes import publisher_sessions, votes_to_table, windowed_vote_tally
from windrow.jobs.windowed_words import windowed_wordcount_to_table
from windrow.schemas import MESSAGE_SCHEMA
from windrow.session import scoped_settings
from windrow.sinks.tables import Table
from windrow.sources.topics import FolderTopic
from windrow.storage import Location
from windrow.streaming.buffer import WindowBuffer
from windrow.streaming.options import ZERO_LATENESS_OPTIONS, StreamOptions
from windrow.streaming.replay import Replay, replay_by_period, replay_in_parts


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def wordcount(spark, topic, tmp_path):
    """Return a factory that rebuilds the windowed word count job to simulate a restart."""

    def create_job(window=Tumbling(120), input_topic=str(topic), **options):
        stream_options = StreamOptions(**{"allowed_lateness": 0} | options)
        return windowed_wordcount_to_table(
            spark, input_topic, f"{tmp_path}/out", window, stream_options
        )

    return create_job


def counts(job):
    return rows(job.output.read(), "window_start", "word", "count")


def test_windows_close_once_across_restarts_and_late_rows_go_to_late_table(
    topic, wordcount, caplog
):
    first_window = [(timestamp_at(0), "a", 2), (timestamp_at(0), "b", 1)]
    land(
        topic,
        [
            make_message(10, "a b"),
            make_message(119.999999, "a"),
            make_message(120, "a"),
        ],
    )
    assert counts(wordcount().catch_up()) == first_window
    land(topic, [make_message(60, "late"), make_message(150, "b")])
    assert counts(wordcount().catch_up()) == first_window
    assert "1 late rows kept" in caplog.text
    assert rows(wordcount().late.read(), "payload", "publish_time") == [
        (b"late", timestamp_at(60))
    ]
    land(topic, [make_message(130, "a"), make_message(600, "")])
    assert counts(wordcount().catch_up()) == [
        *first_window,
        (timestamp_at(120), "a", 2),
        (timestamp_at(120), "b", 1),
    ]


# Synthetic messages without words: a heartbeat, digits and an invalid UTF-8 byte.
@pytest.mark.parametrize("payload", [None, "123", b"\xff"])
def test_rows_without_words_advance_watermark(topic, wordcount, payload):
    land(topic, [make_message(10, "a"), make_message(120, payload)])
    assert counts(wordcount().catch_up()) == [(timestamp_at(0), "a", 1)]


def test_allowed_lateness_keeps_window_open(topic, wordcount):
    land(topic, [make_message(10, "a"), make_message(179, "b")])
    assert counts(wordcount(allowed_lateness=60).catch_up()) == []
    land(topic, [make_message(20, "a"), make_message(180, "b")])
    assert counts(wordcount(allowed_lateness=60).catch_up()) == [
        (timestamp_at(0), "a", 2)
    ]


def test_unlimited_lateness_counts_out_of_order_batches(topic, wordcount):
    for seconds in (10**9, 500, 0, 1):
        land(topic, [make_message(seconds, "a")])
    job = wordcount(allowed_lateness=None, source_options={"maxFilesPerTrigger": "1"})
    assert counts(job.drain()) == [
        (timestamp_at(0), "a", 2),
        (timestamp_at(480), "a", 1),
        (timestamp_at(10**9 - 40), "a", 1),
    ]


def test_drain_in_small_batches_loses_no_rows_with_default_lateness(
    spark, topic, tmp_path
):
    for seconds in (3 * DAY, 2 * DAY, 0, 1):
        land(topic, [make_message(seconds, '{"a":1}')])
        time.sleep(0.01)
    options = StreamOptions(source_options={"maxFilesPerTrigger": "1"})
    wordcount_job = windowed_wordcount_to_table(
        spark, str(topic), f"{tmp_path}/words", options=options
    )
    archive_job = records_to_files(
        spark, str(topic), f"{tmp_path}/files", options=options
    )
    assert counts(wordcount_job.drain()) == [
        (timestamp_at(0), "a", 2),
        (timestamp_at(2 * DAY), "a", 1),
        (timestamp_at(3 * DAY), "a", 1),
    ]
    assert archive_job.drain().output.read().count() == 4
    assert wordcount_job.late.load_ids() == archive_job.late.load_ids() == []


def test_handles_pre_epoch_timestamps(topic, wordcount):
    pre_epoch_seconds = -2000 * 365 * DAY
    land(
        topic,
        [
            make_message(pre_epoch_seconds, "a"),
            make_message(pre_epoch_seconds + 120, "b"),
        ],
    )
    assert counts(wordcount().catch_up()) == [(timestamp_at(pre_epoch_seconds), "a", 1)]
    land(
        topic,
        [
            make_message(pre_epoch_seconds + 1, "late"),
            make_message(pre_epoch_seconds + 121, "b"),
        ],
    )
    job = wordcount().drain()
    assert counts(job) == [
        (timestamp_at(pre_epoch_seconds), "a", 1),
        (timestamp_at(pre_epoch_seconds + 120), "b", 2),
    ]
    assert rows(job.late.read(), "payload") == [(b"late",)]


@pytest.mark.parametrize(
    "define", [votes_to_table, records_to_files, records_to_sharded_files]
)
def test_job_with_quarantine_reads_each_message_once(
    spark, topic, tmp_path, monkeypatch, define
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_stream(folder_topic, options):
        return original_stream(folder_topic, options).mapInArrow(
            count_rows, MESSAGE_SCHEMA.toNullable()
        )

    rows_read = spark.sparkContext.accumulator(0)
    original_stream = FolderTopic.stream
    monkeypatch.setattr(FolderTopic, "stream", instrumented_stream)
    for batch in (
        [(0, make_vote_payload()), (1, "bad"), (40, make_vote_payload())],
        [(2, make_vote_payload()), (70, make_vote_payload())],
    ):
        land(topic, [make_message(*message_args) for message_args in batch])
        job = define(
            spark, str(topic), f"{tmp_path}/out", options=ZERO_LATENESS_OPTIONS
        ).catch_up()
    valid_count = job.drain().output.read().count() + (
        job.late.read().count() if job.late else 0
    )
    assert (rows_read.value, valid_count, job.quarantine.read().count()) == (5, 4, 1)


@pytest.mark.parametrize(
    ("define", "total"),
    [(windowed_vote_tally, "sum(votes)"), (publisher_sessions, "sum(deliveries)")],
)
def test_every_row_is_counted_or_written_to_late_table(spark, tmp_path, define, total):
    times_by_batch = [[300], [239, 240, 241, 299, 360], [0, 299, 300, 301, 359, 360]]
    deliveries = [
        make_message(
            seconds,
            make_vote_payload(batch_id),
            delivered=900 * batch_id,
            publisher_id=seconds,
        )
        for batch_id, event_times in enumerate(times_by_batch)
        for seconds in event_times
    ]
    replay = replay_by_period(make_df(spark, deliveries), "delivered_at")
    job = define(
        spark, replay.address, f"{tmp_path}/out", options=ZERO_LATENESS_OPTIONS
    )
    [(on_time_count,)] = rows(
        job.step_through(replay).drain().output.read().selectExpr(total)
    )
    assert 0 < job.late.read().count() == len(deliveries) - on_time_count


def test_drained_job_rejects_further_input(topic, wordcount):
    land(topic, [make_message(0, "a")])
    wordcount().drain()
    assert counts(wordcount().drain()) == [(timestamp_at(0), "a", 1)]
    with pytest.raises(RuntimeError, match="drained"):
        wordcount().catch_up()


def test_job_cannot_resume_with_different_window(wordcount):
    wordcount(Tumbling(120)).catch_up()
    with pytest.raises(ValueError, match="belongs to the windows"):
        wordcount(Tumbling(60))


def test_equivalent_input_path_resumes_same_job(topic, wordcount):
    land(topic, [make_message(0, "a"), make_message(120, None)])
    for input_path in (str(topic), f"file:{topic}/../{topic.name}/"):
        assert counts(wordcount(input_topic=input_path).catch_up()) == [
            (timestamp_at(0), "a", 1)
        ]


def test_batch_that_fails_after_write_is_not_duplicated(topic, wordcount, monkeypatch):
    def append_then_fail(table, batch_df, load):
        original_append(table, batch_df, load)
        if table.load_ids():
            raise ConnectionError("interrupted")

    original_append = Table.append
    land(topic, [make_message(0, "a"), make_message(130, "b")])
    monkeypatch.setattr(Table, "append", append_then_fail)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        wordcount().catch_up()
    monkeypatch.undo()
    land(topic, [make_message(140, "b")])
    assert counts(wordcount().drain()) == [
        (timestamp_at(0), "a", 1),
        (timestamp_at(120), "b", 2),
    ]


def test_invalid_payloads_are_quarantined_intact(topic, wordcount):
    land(
        topic,
        [make_message(0, "a"), make_message(1, b"b \xff", 9), make_message(2, None)],
    )
    job = wordcount().drain()
    assert counts(job) == [(timestamp_at(0), "a", 1)]
    quarantined_rows = rows(job.quarantine.read(), "message_id", "payload", "reason")
    assert quarantined_rows == [(9, b"b \xff", "bad_utf8")]


def test_strict_mode_fails_on_invalid_payload(spark, topic, wordcount):
    land(topic, [make_message(0, "a"), make_message(500, b"\xff")])
    job = wordcount(strict=True)
    with pytest.raises(StreamingQueryException, match="bad_utf8"):
        job.drain()
    assert counts(job) == [] and spark.streams.active == []


def test_job_preserves_session_config(spark, topic, wordcount):
    original_conf = spark.conf.getAll
    land(topic, [make_message(0, "a")])
    wordcount().drain()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("source_options", [{}, {"maxFilesPerTrigger": "1"}])
def test_wall_clock_closes_windows_on_idle_topic(topic, wordcount, source_options):
    for seconds in range(3):
        land(topic, [make_message(seconds, "backlog")])
        time.sleep(0.01)
    future_seconds = (datetime.now(UTC) - MIDNIGHT) // timedelta(seconds=1) + 4
    producer = threading.Timer(1, land, [topic, [make_message(future_seconds, "live")]])
    producer.start()
    job = wordcount(Tumbling(1), source_options=source_options).follow(
        0.2, until=timestamp_at(future_seconds + 1)
    )
    producer.join()
    assert counts(job) == [
        *[(timestamp_at(n), "backlog", 1) for n in range(3)],
        (timestamp_at(future_seconds), "live", 1),
    ]


def test_wall_clock_closes_archive_windows(spark, topic, tmp_path):
    land(topic, [make_message(0, "{}")])
    job = records_to_files(spark, str(topic), str(tmp_path / "out"))
    assert job.follow(0.2, until=timestamp_at(30)).output.read().count() == 1


def test_replay_by_period_emits_one_batch_per_period(spark, wordcount):
    deliveries = [
        make_message(130, "first", delivered=131),
        make_message(10, "kept", delivered=899),
        make_message(20, "late", delivered=900),
        make_message(125, "open", delivered=901),
        make_message(240, None, delivered=902),
        make_message(126, "late", delivered=9000),
    ]
    replay = replay_by_period(make_df(spark, deliveries), "delivered_at")
    job = wordcount(input_topic=replay.address).step_through(replay).drain()
    assert counts(job) == [
        (timestamp_at(0), "kept", 1),
        (timestamp_at(120), "first", 1),
        (timestamp_at(120), "open", 1),
    ]


def test_replay_in_parts_preserves_arrival_order(spark):
    replay = replay_in_parts(
        make_df(spark, [make_message(n, "a", n) for n in range(30)]), "delivered_at"
    )
    snapshots = [rows(spark.read.parquet(replay.address), "message_id") for _ in replay]
    assert snapshots == [[(n,) for n in range(size)] for size in (10, 20, 30)]


def test_buffer_matches_watermark_semantics(spark, tmp_path):
    def create_buffer():
        location = Location(spark, str(tmp_path))
        keep_condition = col("payload").isNotNull()
        return WindowBuffer(
            location,
            Tumbling(30, 7),
            "publish_time",
            keep_condition,
            col("message_id") == 4,
        )

    def collect_ids(df):
        return [] if df is None else [row[0] for row in rows(df, "message_id")]

    def is_window_closed(seconds, max_event_time):
        return (seconds - 7) // 30 * 30 + 37 + 20 <= max_event_time

    rng, buffer = random.Random(11), create_buffer()
    buffered, max_event_time = {}, -1000
    for batch_id in range(8):
        message_ids = [] if batch_id == 3 else range(100 * batch_id, 100 * batch_id + 8)
        event_times = {
            n: 25 * batch_id + rng.randrange(-150, 60) / 2 for n in message_ids
        }
        batch_df = make_df(
            spark,
            [
                make_message(ts, "a" if n % 4 else None, n)
                for n, ts in event_times.items()
            ],
        )
        late_ids = [
            n
            for n, ts in event_times.items()
            if n % 4 and is_window_closed(ts, max_event_time)
        ]
        buffered |= {
            n: ts for n, ts in event_times.items() if n % 4 and n not in late_ids
        }
        max_event_time = max([max_event_time, *event_times.values()])
        closed_ids = sorted(
            n for n, ts in buffered.items() if is_window_closed(ts, max_event_time)
        )
        buffered = {n: ts for n, ts in buffered.items() if n not in closed_ids}

        expected = [closed_ids, late_ids, [] if batch_id else [4]]
        assert [
            collect_ids(df) for df in buffer.release(batch_df, batch_id, 20)
        ] == expected
        buffer.settle(batch_id)
        assert [
            collect_ids(df) for df in create_buffer().release(batch_df, batch_id, 20)
        ] == expected
    assert not (tmp_path / "0").exists()
    assert buffer.unused_paths() == []


def test_buffer_routes_and_counts_edge_case_rows_without_sorting(spark, tmp_path):
    keep_condition = col("payload") != b"skip"
    reject_condition = col("message_id") > 5
    buffer = WindowBuffer(
        Location(spark, str(tmp_path)),
        Tumbling(30),
        "time",
        keep_condition,
        reject_condition,
    )

    def process_batch(batch_id, *messages):
        event_time = nullif("publish_time", lit(timestamp_at(-1)))
        return buffer.release(
            make_df(spark, messages).withColumn("time", event_time), batch_id, 0
        )

    assert process_batch(0, make_message(30, "held", 0)) == (None, None, None)
    duplicates = [make_message(31, "a", 1)] * 2
    null_time_rows = [make_message(-1, "a", 2), make_message(-1, "a", 6)]
    kept_and_rejected = [make_message(32, "a", 7), make_message(0, "a", 8)]
    ignored_rows = [make_message(33, None, 3), make_message(34, "skip", 4)]
    with stages_run(spark) as stages:
        outputs = process_batch(
            1,
            *duplicates,
            *null_time_rows,
            *kept_and_rejected,
            *ignored_rows,
            make_message(60, "a", 5),
        )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    ids = [[message_id for (message_id,) in rows(df, "message_id")] for df in outputs]
    assert ids == [[0, 1, 1, 7], [8], [6, 7, 8]]
    assert (buffer.closed_sizes(1), buffer.late_count(1)) == (
        {timestamp_at(30).timestamp(): 4},
        1,
    )


def test_buffer_resumes_from_batch_staged_in_single_directory(spark, tmp_path):
    start = int(timestamp_at(0).timestamp())
    make_df(spark, [make_message(0, "a", 1), make_message(0, None, 2)]).write.parquet(
        f"{tmp_path}/0/rows"
    )
    spans = {"batch_span": [start, start], "held_spans": {"0": [start, start]}}
    progress = {"open_from": start, "rejected": 1, **spans}
    (tmp_path / "0/progress.json").write_text(json.dumps(progress))
    location = Location(spark, str(tmp_path))
    keep_condition = col("payload").isNotNull()
    buffer = WindowBuffer(
        location, Tumbling(30), "publish_time", keep_condition, ~keep_condition
    )
    batch_df = make_df(spark, [make_message(1, "b", 3), make_message(30, "c", 4)])
    assert rows(buffer.release(batch_df, 0, 0).rejected, "message_id") == [(2,)]
    assert rows(buffer.release(batch_df, 1, 0).closed, "message_id") == [(1,), (3,)]


def test_job_lists_unused_batch_paths_from_earlier_runs(spark, topic, tmp_path):
    for run in range(3):
        land(topic, [make_message(30 * run, "{}")])
        job = records_to_files(
            spark, str(topic), f"{tmp_path}/out", options=ZERO_LATENESS_OPTIONS
        ).catch_up()
    assert job.unused_paths() == [f"{job.checkpoint}/held/0"]


def test_single_partition_batch_is_read_in_parallel_after_replay_or_buffering(
    spark, tmp_path
):
    payload = sha2(col("id").cast("string"), 512).alias("payload")
    batch_df = spark.range(0, 100_000, 1, 1).select(
        payload, timestamp_seconds("id").alias("time")
    )
    replay = Replay(batch_df, lit(0))
    replay.land(0)
    location = Location(spark, str(tmp_path))
    buffer = WindowBuffer(location, Tumbling(1), "time", lit(True), lit(False))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        for stored_df in (
            spark.read.parquet(replay.address),
            buffer.release(batch_df, 0, 0).closed,
        ):
            partition_sizes = rows(
                stored_df.groupBy(spark_partition_id()).count(), "count"
            )
            assert max(partition_sizes) < (50_000,)
