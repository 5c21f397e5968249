"""Streaming word count jobs over a message topic, using publish time as event time.

Redelivered messages are not deduplicated. Payloads that are not valid UTF-8 are quarantined.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    from_json,
    inline,
    lit,
    lower,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from windrow.functions.text import ASCII_WORD_PATTERN, decode_utf8
from windrow.functions.times import (
    UTC_DAY,
    WORD_WINDOW,
    Tumbling,
    format_utc_timestamp,
    to_utc_date,
)
from windrow.loads import Load
from windrow.operators.joins import anti_join
from windrow.operators.ordered import top_n_per_group
from windrow.operators.posts import post_lines
from windrow.operators.records import payload_encoding_error
from windrow.operators.reuse import cached, materialize
from windrow.operators.sketches import FrequentWordsSketch
from windrow.operators.user_code import Record, flat_map
from windrow.operators.windows import (
    aggregate_by_window,
    count_by_sliding_window,
    count_by_window,
    with_window_end,
)
from windrow.operators.words import (
    count_message_words,
    explode_words,
    explode_message_words,
)
from windrow.schemas import (
    DATE,
    FEED_LINE_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    optional,
    required,
)
from windrow.sinks.keyed import KeyedTable
from windrow.sinks.tables import open_table
from windrow.sinks.window_files import WindowFileSink
from windrow.streaming.clock import Watermark
from windrow.streaming.job import BatchWriter, StreamJob
from windrow.streaming.options import DEFAULT_OPTIONS, StreamOptions

_TEXT_COLUMNS = ("payload", "publish_time")
_COUNT_FIELDS = required(word=STRING, count=LONG)
_WINDOW_FIELDS = required(window_start=TIMESTAMP, window_end=TIMESTAMP)

WINDOW_COUNTS_SCHEMA = StructType(_COUNT_FIELDS + _WINDOW_FIELDS)
COUNT_RECORD_SCHEMA = StructType(
    _COUNT_FIELDS + required(window_start=STRING, window_end=STRING)
)
SLIDING_COUNTS_SCHEMA = StructType(_WINDOW_FIELDS + _COUNT_FIELDS)
CORRECTED_COUNTS_SCHEMA = StructType(
    required(window_start=TIMESTAMP, word=STRING, count=LONG, versions=LONG)
)
TOP_WORDS_SCHEMA = StructType(
    required(window_start=TIMESTAMP, position=INT, word=STRING, count=LONG)
)
HEAVY_HITTERS_SCHEMA = StructType(
    required(day=DATE, word=STRING, total=LONG, estimate=LONG)
)
NEW_WORDS_SCHEMA = StructType(required(word=STRING, first_seen=TIMESTAMP, count=LONG))
SHARED_WORDS_SCHEMA = StructType(
    required(window_start=TIMESTAMP, word=STRING, title_count=LONG, feed_count=LONG)
)

# Maps a message's text, publish time and (window start, window end) to output records.
MessageFunction = Callable[
    [str, datetime, tuple[datetime, datetime]], Iterable[Mapping]
]


def windowed_wordcount_to_table(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    window: Tumbling = WORD_WINDOW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Count words per window and append each window to a table when it closes."""

    def append_batch(counts: DataFrame, load: Load) -> None:
        table.append(with_window_end(counts, window), load)

    table = open_table(spark, output_table, WINDOW_COUNTS_SCHEMA)
    job = StreamJob(spark, "windowed_wordcount", [input_topic], table, options)
    return _write_counts(job, input_topic, window, append_batch)


def windowed_wordcount_to_files(
    spark: SparkSession,
    input_topic: str,
    output_path: str,
    window: Tumbling = WORD_WINDOW,
    num_shards: int | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Count words per window and write each window as one JSON Lines file when it closes."""

    def write_batch(counts: DataFrame, load: Load) -> None:
        record = struct(
            "word",
            "count",
            format_utc_timestamp("window_start").alias("window_start"),
            format_utc_timestamp(window.end("window_start")).alias("window_end"),
        )
        sink.write(
            counts.withColumn("record", to_json(record)), load, window, num_shards
        )

    sink = WindowFileSink(spark, output_path)
    job = StreamJob(spark, "windowed_wordcount", [input_topic], sink, options)
    return _write_counts(job, input_topic, window, write_batch)


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `windowed_wordcount_to_files`, with window bounds as strings."""
    record = from_json("record", COUNT_RECORD_SCHEMA)
    return WindowFileSink(spark, path).read().select(inline(array(record)))


def corrected_wordcount(
    spark: SparkSession,
    input_topic: str,
    output_path: str,
    window: Tumbling = WORD_WINDOW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Upsert per-window word counts into a table, accepting arbitrarily late messages.

    `versions` is the number of micro-batches that have contributed to a count.
    """

    def merge_counts(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("count").alias("count"), F.sum("versions").alias("versions")
        )

    def upsert_batch(messages: DataFrame, load: Load) -> None:
        table.merge(
            count_message_words(messages, window).withColumn("versions", lit(1)), load
        )

    table = KeyedTable(
        spark,
        output_path,
        CORRECTED_COUNTS_SCHEMA,
        ["window_start", "word"],
        merge_counts,
    )
    job = StreamJob(spark, "corrected_wordcount", [input_topic], table, options)
    return job.write(
        _read_valid_text_messages(job, input_topic), upsert_batch, _TEXT_COLUMNS
    )


def sliding_wordcount(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    step: Tumbling = WORD_WINDOW,
    steps: int = 5,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Count words over a sliding window of `steps` steps and append the counts after each step."""

    def compute_counts(watermark: Watermark) -> DataFrame:
        counts = count_by_sliding_window(
            _words(messages, watermark), step, steps, "word"
        )
        return watermark.restore(counts, "window_start", "window_end")

    table = open_table(spark, output_table, SLIDING_COUNTS_SCHEMA)
    job = StreamJob(spark, "sliding_wordcount", [input_topic], table, options)
    messages = _read_valid_text_messages(job, input_topic)
    return job.write_aggregates(
        messages, step, compute_counts, table.append, chained_state=f"{steps} steps"
    )


def window_top_words(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    window: Tumbling = WORD_WINDOW,
    limit: int = 10,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append each window's most frequent words when it closes, breaking ties by code point."""

    def append_top_words(counts: DataFrame, load: Load) -> None:
        table.append(
            top_n_per_group(counts, "window_start", limit, desc("count"), "word"), load
        )

    table = open_table(spark, output_table, TOP_WORDS_SCHEMA)
    job = StreamJob(spark, "window_top_words", [input_topic], table, options)
    return _write_counts(job, input_topic, window, append_top_words)


def heavy_words(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    share: float = 0.005,
    error: float = 0.001,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append the heavy hitters at threshold `share`, using a fixed-size sketch per UTC day."""

    def build_sketches(watermark: Watermark) -> DataFrame:
        summaries = sketch.summarize(_words(messages, watermark), UTC_DAY)
        return watermark.restore(summaries, "window_start")

    def append_heavy_hitters(summaries: DataFrame, load: Load) -> None:
        table.append(
            sketch.report(summaries).withColumn("day", to_utc_date("window_start")),
            load,
        )

    sketch = FrequentWordsSketch(share, error)
    table = open_table(spark, output_table, HEAVY_HITTERS_SCHEMA)
    job = StreamJob(spark, "heavy_words", [input_topic], table, options)
    messages = _read_valid_text_messages(job, input_topic)
    return job.write_aggregates(messages, UTC_DAY, build_sketches, append_heavy_hitters)


def new_words(
    spark: SparkSession,
    input_topic: str,
    known_lines: DataFrame,
    output_path: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Maintain a table of lowercased words that appear in messages but not in `known_lines`.

    The table holds each word's earliest publish time and count. `known_lines` is read at startup.
    """

    def merge_word_stats(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.min("first_seen").alias("first_seen"), F.sum("count").alias("count")
        )

    def upsert_batch(messages: DataFrame, load: Load) -> None:
        word_stats = (
            explode_message_words(messages)
            .groupBy(lower("word").alias("word"))
            .agg(F.min("publish_time").alias("first_seen"), count("*").alias("count"))
        )
        with cached(word_stats, measure=True):
            table.merge(anti_join(word_stats, vocabulary, "word"), load)

    known_words = explode_words(known_lines, word=ASCII_WORD_PATTERN)
    vocabulary = materialize(known_words.select(lower("word").alias("word")).distinct())
    table = KeyedTable(spark, output_path, NEW_WORDS_SCHEMA, ["word"], merge_word_stats)
    job = StreamJob(spark, "new_words", [input_topic], table, options)
    return job.write(
        _read_valid_text_messages(job, input_topic), upsert_batch, _TEXT_COLUMNS
    )


def shared_words(
    spark: SparkSession,
    input_topic: str,
    input_feed: str,
    output_table: str,
    window: Tumbling = WORD_WINDOW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append the words found in both titles and feed posts in a window, with a count per source.

    The streams are unioned and aggregated rather than joined, so state is two counts per word and
    window, and frequent words cause no join fan-out. A window closes once both streams have passed
    it within a single run: Spark does not persist per-stream watermarks across restarts.
    """

    def count_shared_words(watermark: Watermark) -> DataFrame:
        title_words = _words(titles, watermark).withColumn("in_title", lit(True))
        posts = post_lines(watermark.apply(feed_lines.select("publish_time", "value")))
        post_words = explode_words(
            posts, "publish_time", text="text", word=ASCII_WORD_PATTERN
        )
        counts = aggregate_by_window(
            title_words.unionByName(post_words.withColumn("in_title", lit(False))),
            window,
            ["word"],
            count_if("in_title").alias("title_count"),
            count_if(~col("in_title")).alias("feed_count"),
        )
        return watermark.restore(
            counts.filter("title_count > 0 AND feed_count > 0"), "window_start"
        )

    table = open_table(spark, output_table, SHARED_WORDS_SCHEMA)
    job = StreamJob(spark, "shared_words", [input_topic, input_feed], table, options)
    titles = _read_valid_text_messages(job, input_topic)
    feed_lines = job.rows(input_feed, FEED_LINE_SCHEMA).withColumnRenamed(
        "received_at", "publish_time"
    )
    combined = titles.unionByName(feed_lines, allowMissingColumns=True)
    return job.write_aggregates(combined, window, count_shared_words, table.append)


def aggregate_user_rows(
    spark: SparkSession,
    input_topic: str,
    output_table: str,
    func: MessageFunction,
    row_schema: StructType,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window: Tumbling = WORD_WINDOW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Flat-map messages to rows with a user-defined function and append per-window aggregates.

    `func` is called for every message with non-null text and returns records matching `row_schema`.
    """

    def apply_func(message: Record) -> list[Record]:
        text, publish_time, start, end = message.values()
        rows = [] if text is None else list(func(text, publish_time, (start, end)))
        return [{"publish_time": publish_time, "rows": rows}]

    def aggregate(
        mapped: DataFrame, apply_watermark: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        # The watermark shifts the event-time column, but user aggregates need the original time.
        watermarked = apply_watermark(
            mapped.withColumn("published", col("publish_time"))
        )
        time_columns = col("publish_time").alias("_time"), col("published").alias(
            "publish_time"
        )
        rows = watermarked.select(*time_columns, inline("rows"))
        return aggregate_by_window(rows, window, keys, *aggregates, time="_time")

    def aggregate_stream(watermark: Watermark) -> DataFrame:
        mapped = flat_map(func_inputs, apply_func, mapped_schema)
        return watermark.restore(aggregate(mapped, watermark.apply), "window_start")

    mapped_schema = StructType(
        optional(publish_time=TIMESTAMP, rows=ArrayType(row_schema))
    )
    result_schema = aggregate(
        spark.createDataFrame([], mapped_schema), lambda df: df
    ).schema
    table = open_table(spark, output_table, result_schema)
    job = StreamJob(spark, "aggregate_user_rows", [input_topic], table, options)
    messages = _read_valid_text_messages(job, input_topic)
    func_inputs = messages.select(
        decode_utf8(col("payload")).alias("text"),
        "publish_time",
        window.start("publish_time").alias("start"),
        window.end("publish_time").alias("end"),
    )
    return job.write_aggregates(messages, window, aggregate_stream, table.append)


def _write_counts(
    job: StreamJob, topic: str, window: Tumbling, writer: BatchWriter
) -> StreamJob:
    """Pass each window's word counts to `writer` when the window closes."""

    def compute_counts(watermark: Watermark) -> DataFrame:
        counts = count_by_window(_words(messages, watermark), window, "word")
        return watermark.restore(counts, "window_start")

    messages = _read_valid_text_messages(job, topic)
    return job.write_aggregates(messages, window, compute_counts, writer)


def _words(messages: DataFrame, watermark: Watermark) -> DataFrame:
    return explode_message_words(watermark.apply(messages.select(*_TEXT_COLUMNS)))


def _read_valid_text_messages(job: StreamJob, topic: str) -> DataFrame:
    return job.screen(
        job.messages(topic).withColumn("reason", payload_encoding_error())
    )
