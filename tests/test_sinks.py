"""Test table, keyed table, window file and topic sinks for idempotency and failure recovery."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from tests.helpers import DAY, timestamp_at, fail_at_call, make_df, make_message, rows
from windrow import storage
from windrow.functions.times import Tumbling
from windrow.loads import Load
from windrow.operators.conform import conform_to_schema
from windrow.schemas import TIMESTAMP, LONG, STRING, optional, required
from windrow.session import scoped_settings
from windrow.sinks.keyed import KeyedTable, keep_max_row
from windrow.sinks.seen import SeenMessageStore
from windrow.sinks.tables import open_table
from windrow.sinks.window_files import (
    WindowFileSink,
    WindowObjectSink,
    extract_shard,
    extract_window_start,
)
from windrow.sources.topics import from_kafka_records, open_topic, to_kafka_records
from windrow.storage import Location

COUNTS_SCHEMA = StructType(required(word=STRING, count=LONG))


def counts(spark, **words):
    return spark.createDataFrame(words.items(), "word string, count long")


def test_conform_to_schema_casts_reorders_and_fills_columns(spark):
    input_df = spark.createDataFrame(
        [("7", "a", "extra")], "count string, word string, other string"
    )
    assert rows(
        conform_to_schema(
            input_df, StructType(COUNTS_SCHEMA.fields + optional(note=STRING))
        )
    ) == [("a", 7, None)]
    with pytest.raises(ValueError, match="lack the required"):
        conform_to_schema(input_df.drop("word"), COUNTS_SCHEMA)


@pytest.fixture(params=["folder", "catalog"])
def address(request, tmp_path):
    return (
        str(tmp_path / "table")
        if request.param == "folder"
        else f"default.{tmp_path.name}"
    )


def test_table_append_is_idempotent_per_load(spark, address):
    table = open_table(spark, address, COUNTS_SCHEMA)
    assert rows(table.read()) == []
    table.append(counts(spark, a=1), Load("first"))
    table.append(counts(spark), Load("empty"))
    reopened_table = open_table(spark, address, COUNTS_SCHEMA)
    reopened_table.append(counts(spark, a=1), Load("first"))
    reopened_table.append(counts(spark, a=1, b=2), Load("first", 1))
    assert rows(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert table.load_ids() == [Load("first").id, Load("first", 1).id]
    assert spark.read.parquet(str(table.location)).count() == 3


def test_open_table_rejects_schema_mismatch(spark, address):
    open_table(spark, address, COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="holds struct"):
        open_table(spark, address, StructType(required(word=STRING)))


def test_open_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="no table"):
        open_table(spark, str(tmp_path), COUNTS_SCHEMA)


@pytest.mark.parametrize(
    ("count", "error"), [(None, "count is null"), ("many", "is no bigint")]
)
def test_invalid_row_aborts_entire_load(spark, tmp_path, count, error):
    table = open_table(spark, str(tmp_path), COUNTS_SCHEMA)
    input_df = spark.createDataFrame(
        [("a", "1"), ("b", count)], "word string, count string"
    )
    with pytest.raises(Exception, match=error):
        table.append(input_df, Load("bad"))
    assert rows(table.read()) == []


def totals(spark, folder, **settings):
    def sum_counts(grouped):
        return grouped.agg(F.sum("count").alias("count"))

    return KeyedTable(
        spark, str(folder), COUNTS_SCHEMA, ["word"], sum_counts, **settings
    )


@pytest.mark.parametrize("settings", [{}, {"compaction_ratio": 0}])
def test_keyed_table_upserts_and_skips_replayed_loads(spark, tmp_path, settings):
    table_dir = tmp_path / "with space"
    assert rows(totals(spark, table_dir).read()) == []
    loads = [
        (0, {"a": 1, "b": 1}),
        (1, {"b": 2, "c": 5}),
        (1, {"b": 2}),
        (0, {"a": 1}),
        (2, {}),
    ]
    for sequence, word_counts in loads:
        totals(spark, table_dir, **settings).merge(
            counts(spark, **word_counts), Load("job", sequence)
        )
    totals(spark, table_dir, **settings).merge(counts(spark, a=10), Load("other"))
    assert rows(totals(spark, table_dir).read()) == [("a", 11), ("b", 3), ("c", 5)]


def get_parquet_size(folder):
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_small_merge_does_not_read_or_rewrite_large_table(spark, tmp_path):
    table = totals(spark, tmp_path)
    words_df = spark.range(100_000).selectExpr("md5(string(id)) AS word", "1L AS count")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.merge(words_df, Load("job", 0))
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    # Temporarily corrupt the existing files so the merge fails if it reads them.
    for file, content in original_files.items():
        file.write_bytes(bytes(len(content)))
    size_before = get_parquet_size(tmp_path)
    table.merge(words_df.filter("word LIKE '%00'"), Load("job", 1))
    assert (
        len(original_files) == 8
        and get_parquet_size(tmp_path) - size_before < size_before / 100
    )
    for file, content in original_files.items():
        file.write_bytes(content)
    updated_df = table.read().filter("count = 2")
    assert rows(updated_df, "word") == rows(words_df.filter("word LIKE '%00'"), "word")


def test_compaction_bounds_file_count_and_write_amplification(spark, tmp_path):
    table = totals(spark, tmp_path)
    for sequence in range(20):
        ids_df = spark.range(1000 * sequence, 1000 * sequence + 1000, numPartitions=1)
        table.merge(
            ids_df.selectExpr("md5(string(id)) AS word", "1L AS count"),
            Load("job", sequence),
        )
    active_files = table.read().inputFiles()
    assert table.read().count() == 20_000 and len(active_files) <= 8
    assert get_parquet_size(tmp_path) < 4 * sum(
        Location(spark, file).size() for file in active_files
    )


def test_interrupted_merge_preserves_previous_version(spark, tmp_path, monkeypatch):
    totals(spark, tmp_path).merge(counts(spark, a=1), Load("job", 0))
    fail_at_call(monkeypatch, Location, "write_text", 1)
    with pytest.raises(ConnectionError):
        totals(spark, tmp_path).merge(counts(spark, a=1), Load("job", 1))
    assert rows(totals(spark, tmp_path).read()) == [("a", 1)]
    totals(spark, tmp_path).merge(counts(spark, a=1), Load("job", 1))
    assert rows(totals(spark, tmp_path).read()) == [("a", 2)]


def test_cleanup_removes_only_superseded_files_from_current_run(spark, tmp_path):
    earlier_table = totals(spark, tmp_path)
    earlier_table.merge(counts(spark, a=1), Load("earlier"))
    first_version_df = earlier_table.read()
    table = totals(spark, tmp_path, compaction_ratio=0, retained_versions=1)
    for sequence in range(4):
        previous_version_df = table.read()
        table.merge(counts(spark, a=1), Load("job", sequence))
    assert [
        rows(df) for df in (first_version_df, previous_version_df, earlier_table.read())
    ] == [
        [("a", 1)],
        [("a", 4)],
        [("a", 5)],
    ]
    layers = {f"file:{layer}" for layer in (tmp_path / "_data").iterdir()}
    [first_layer] = {
        layer for layer in layers if layer[5:] in first_version_df.inputFiles()[0]
    }
    # Four layers remain: the two retained versions, the first version and the last merge's delta.
    unused_paths = table.unused_paths()
    assert len(layers) == 4 and len(unused_paths) == 2 and first_layer in unused_paths


def test_keep_max_row_is_independent_of_merge_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["word"], keep_max_row("count")
    )
    table.merge(counts(spark, a=5, b=1), Load("job", 0))
    table.merge(counts(spark, a=3, b=2), Load("job", 1))
    assert rows(table.read()) == [("a", 5), ("b", 2)]


def make_records_df(spark, *pairs):
    input_rows = [
        {"window_start": timestamp_at(start), "record": record}
        for start, record in pairs
    ]
    return make_df(
        spark, input_rows, StructType(required(window_start=TIMESTAMP, record=STRING))
    )


def read_visible_files(folder):
    return {
        str(path.relative_to(folder)): sorted(path.read_text().splitlines())
        for path in folder.glob("[!_]*/[!.]*")
    }


def test_window_files_are_partitioned_by_date(spark, tmp_path):
    records_df = make_records_df(spark, (-30, "1"), (0, "2"), (0, "2"), (DAY, "3"))
    WindowFileSink(spark, str(tmp_path)).write(records_df, Load("job"), Tumbling(30))
    assert read_visible_files(tmp_path) == {
        "2023-12-31/20231231T235930Z-20240101T000000Z.jsonl": ["1"],
        "2024-01-01/20240101T000000Z-20240101T000030Z.jsonl": ["2", "2"],
        "2024-01-02/20240102T000000Z-20240102T000030Z.jsonl": ["3"],
    }
    assert rows(
        WindowFileSink(spark, str(tmp_path)).read(since=timestamp_at(DAY).date()),
        "record",
    ) == [("3",)]


def test_file_names_encode_window_and_shard(spark, tmp_path):
    sink = WindowFileSink(spark, str(tmp_path))
    sink.write(
        make_records_df(spark, *[(30, str(n)) for n in range(100)]),
        Load("job"),
        Tumbling(30),
        3,
    )
    window_shards_df = (
        sink.read()
        .select(extract_window_start("file"), extract_shard("file"))
        .distinct()
    )
    assert rows(window_shards_df) == [
        (timestamp_at(30), 0),
        (timestamp_at(30), 1),
        (timestamp_at(30), 2),
    ]
    assert sum(map(len, read_visible_files(tmp_path).values())) == 100


def test_full_windows_use_separate_tasks_and_concurrent_renames(
    spark, tmp_path, monkeypatch
):
    def move_with_barrier(file, target):
        if target.name.endswith(".jsonl"):
            task_ids.add(file.name.split("-")[1])
            rename_barrier.wait(timeout=30)
        original_move_to(file, target)

    task_ids = set()
    rename_barrier = threading.Barrier(8)
    original_move_to = Location.move_to
    monkeypatch.setattr(Location, "move_to", move_with_barrier)
    records_df = make_records_df(
        spark, *[(30 * 7 ** (n % 8), str(n)) for n in range(800)]
    )
    WindowFileSink(spark, str(tmp_path)).write(records_df, Load("job"), Tumbling(30))
    assert len(task_ids) == 8


@pytest.mark.parametrize(
    "sizes", [None, {}, {int(timestamp_at(0).timestamp()): 70, 0: 5}]
)
def test_missing_or_incorrect_window_sizes_do_not_affect_output(spark, tmp_path, sizes):
    records_df = make_records_df(
        spark, (0, "1"), (0, "1"), (30, "2"), (60, "no window")
    )
    records_df = records_df.withColumn(
        "window_start", nullif("window_start", lit(timestamp_at(60)))
    )
    WindowFileSink(spark, str(tmp_path)).write(
        records_df, Load("job"), Tumbling(30), sizes=sizes
    )
    assert sorted(read_visible_files(tmp_path).values()) == [["1", "1"], ["2"]]


def test_object_sink_writes_to_final_paths_and_retry_completes_partial_write(
    spark, tmp_path
):
    prefix = tmp_path / "with space"
    records_df = make_records_df(spark, *[(DAY * (n % 2), f"é{n}") for n in range(40)])
    sink = WindowObjectSink(spark, str(prefix))
    sink.write(records_df.filter("record = 'é0'"), Load("job"), Tumbling(30), 2)
    for _ in range(2):
        sink.write(records_df, Load("job"), Tumbling(30), 2)
    assert rows(sink.read(), extract_window_start("file"), "record") == rows(records_df)
    assert [file.suffix for file in prefix.rglob("*") if file.is_file()] == [
        ".jsonl"
    ] * 4


def test_sinks_requiring_atomic_renames_reject_object_stores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "OBJECT_STORES", ("file",))
    for open_sink in (
        WindowFileSink,
        totals,
        lambda *args: open_table(*args, COUNTS_SCHEMA),
    ):
        with pytest.raises(ValueError, match="need atomic renames"):
            open_sink(spark, str(tmp_path))
    WindowObjectSink(spark, str(tmp_path)).write(
        make_records_df(spark, (0, "1")), Load("job"), Tumbling(30)
    )
    assert list(read_visible_files(tmp_path).values()) == [["1"]]


def test_deduplication_reads_only_hour_partitions_in_batch(spark, tmp_path):
    def make_fingerprints_df(*pairs):
        messages = [
            make_message(3600 * hour, fingerprint) for hour, fingerprint in pairs
        ]
        return make_df(spark, messages).select(
            "publish_time", col("payload").alias("fingerprint")
        )

    store = SeenMessageStore(Location(spark, str(tmp_path)))
    store.remember(
        make_fingerprints_df(*((hour, f"m{hour}") for hour in range(50))),
        Load("job", 0),
    )
    batch_df = make_fingerprints_df((0, "m0"), (49, "m49"), (49, "new"), (49, "new"))
    for _ in range(2):
        unseen_df = store.unseen(batch_df, Load("job", 1))
        assert (
            rows(unseen_df, "fingerprint") == [(b"new",)]
            and len(unseen_df.inputFiles()) == 2
        )
        store.remember(unseen_df, Load("job", 1))


@pytest.fixture
def concatenating_file_system(spark):
    """Use Hadoop's RawLocalFileSystem, which skips checksums and supports concat like HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    yield
    for key in settings:
        hadoop_conf.unset(key)


@pytest.mark.usefixtures("concatenating_file_system")
def test_skewed_window_is_written_in_parallel_and_concatenated(
    spark, tmp_path, monkeypatch
):
    def spy_concatenate(file, parts):
        part_counts.append(len(parts))
        original_concatenate(file, parts)

    part_counts = []
    original_concatenate = Location.concatenate
    monkeypatch.setattr(Location, "concatenate", spy_concatenate)
    window_start = (
        when(col("id") == 0, timestamp_at(0))
        .otherwise(timestamp_at(30))
        .alias("window_start")
    )
    records_df = spark.range(0, 20_000, 1, 8).select(
        window_start, col("id").cast("string").alias("record")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    ):
        WindowFileSink(spark, str(tmp_path)).write(
            records_df, Load("job"), Tumbling(30)
        )
    assert part_counts == [8]
    assert sorted(read_visible_files(tmp_path).values()) == [
        ["0"],
        sorted(map(str, range(1, 20_000))),
    ]
    assert len(list(tmp_path.rglob("part-*"))) == 0


@pytest.mark.parametrize("failing_move", [1, 2, 3])
def test_retry_completes_interrupted_archive_write(
    spark, tmp_path, monkeypatch, failing_move
):
    sink = WindowFileSink(spark, str(tmp_path))
    records_df = make_records_df(spark, (0, "1"), (30, "2"))
    fail_at_call(monkeypatch, Location, "move_to", failing_move)
    with pytest.raises(ConnectionError):
        sink.write(records_df, Load("job"), Tumbling(30))
    for _ in range(2):
        sink.write(records_df, Load("job"), Tumbling(30))
    assert sorted(read_visible_files(tmp_path).values()) == [["1"], ["2"]]


def test_another_job_cannot_overwrite_window_file(spark, tmp_path):
    sink = WindowFileSink(spark, str(tmp_path))
    sink.write(make_records_df(spark, (0, "mine")), Load("job"), Tumbling(30))
    with pytest.raises(FileExistsError):
        sink.write(make_records_df(spark, (0, "theirs")), Load("other"), Tumbling(30))
    assert rows(sink.read(), "record") == [("mine",)]


def test_folder_topic_publish_is_idempotent_per_producer(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    for producer in ("a", "b", "a"):
        messages_df = make_df(spark, [make_message(1, producer)]).select(
            "payload", "publish_time"
        )
        topic.publish(messages_df, Load(producer))
    assert rows(topic.read(), "payload", "publish_time") == [
        (b"a", timestamp_at(1)),
        (b"b", timestamp_at(1)),
    ]


def test_kafka_round_trip_preserves_message_columns(spark):
    messages_df = make_df(
        spark,
        [make_message(0.000001, b"\xff", 7, run_id=3), make_message(5, None, None)],
    )
    broker_columns = {
        "partition": lit(1),
        "offset": lit(2),
        "timestamp": lit(timestamp_at(99)),
    }
    kafka_df = to_kafka_records(messages_df).withColumns(broker_columns)
    assert rows(from_kafka_records(kafka_df).drop("delivered_at")) == [
        (7, b"\xff", timestamp_at(0.000001), None, 3),
        (2**48 + 2, None, timestamp_at(5), None, None),
    ]
    headerless_df = kafka_df.withColumn("headers", when(lit(False), col("headers")))
    assert rows(from_kafka_records(headerless_df), "publish_time") == [
        (timestamp_at(99),),
        (timestamp_at(99),),
    ]


def test_kafka_address_requires_servers_and_topic(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/votes").name == "votes"
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")
