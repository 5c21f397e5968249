"""Queries on the recorded title topic and its upstream service responses."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, octet_length
from pyspark.sql.types import StructType

from windrow.functions.text import ASCII_WORD_PATTERN, decode_utf8
from windrow.jobs import publishing, windowed_words
from windrow.jobs.summaries import estimate_vocabulary, summarize_vocabulary
from windrow.loads import Load
from windrow.operators.user_code import Record, Summary
from windrow.operators.words import count_message_words
from windrow.reports import titles
from windrow.schemas import INT, STRING, required
from windrow.session import new_work_dir
from windrow.sources.recorded import read_for_parsing, read_table, table_path
from windrow.sources.topics import Topic
from windrow.streaming.job import StreamJob
from windrow.streaming.options import (
    DEFAULT_OPTIONS,
    ZERO_LATENESS_OPTIONS,
    StreamOptions,
)
from windrow.streaming.replay import replay_by_period

WORD_PAIR_SCHEMA = StructType(
    required(first_word=STRING, second_word=STRING, second=INT)
)


def windowed_wordcount_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per two-minute window, appending to a table as each window closes."""
    return _create_wordcount_job(spark, _topic(data_dir)).drain().output.read()


def windowed_wordcount_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per two-minute window, writing one file per window."""
    topic = _topic(data_dir)
    output_path = new_work_dir(spark, "window_count_files")
    windowed_words.windowed_wordcount_to_files(spark, topic, output_path).drain()
    return windowed_words.read_count_files(spark, output_path)


def windowed_wordcount_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed word count in 15-minute micro-batches with zero allowed lateness."""
    replay = replay_by_period(
        read_table(spark, data_dir, "title_messages"), "delivered_at"
    )
    job = (
        _create_wordcount_job(spark, replay.address, ZERO_LATENESS_OPTIONS)
        .step_through(replay)
        .drain()
    )
    return job.output.read().select("window_start", "word", "count")


def window_counts_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert windowed word counts from each 15-minute micro-batch, including late data."""
    replay = replay_by_period(
        read_table(spark, data_dir, "title_messages"), "delivered_at"
    )
    job = windowed_words.corrected_wordcount(
        spark, replay.address, new_work_dir(spark, "corrected")
    )
    return job.step_through(replay).output.read()


def idle_topic_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed word counts that the streaming job has emitted for an idle topic.

    The job is never drained: the final windows close based on processing time. It is stopped once
    it has written all windows that ended before it was started.
    """
    job = _create_wordcount_job(spark, _topic(data_dir), ZERO_LATENESS_OPTIONS)
    return job.follow(
        interval=0.1, until=datetime.now(UTC).replace(microsecond=0)
    ).output.read()


def sliding_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a ten-minute window that slides every two minutes."""
    output_path = new_work_dir(spark, "sliding_counts")
    job = windowed_words.sliding_wordcount(spark, _topic(data_dir), output_path)
    return job.drain().output.read()


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each two-minute window."""
    output_path = new_work_dir(spark, "top_words")
    job = windowed_words.window_top_words(spark, _topic(data_dir), output_path)
    return job.drain().output.read()


def heavy_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter words (0.5% frequency threshold) using bounded memory."""
    output_path = new_work_dir(spark, "heavy_words")
    job = windowed_words.heavy_words(spark, _topic(data_dir), output_path)
    return job.drain().output.read()


def new_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title words absent from the text files, with the time each was first seen."""
    corpus_df = read_for_parsing(spark, data_dir, "text_lines")
    output_path = new_work_dir(spark, "new_words")
    return (
        windowed_words.new_words(spark, _topic(data_dir), corpus_df, output_path)
        .catch_up()
        .output.read()
    )


def title_feed_word_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that appear in both titles and posts within the same two-minute window."""
    feed_path = table_path(data_dir, "feed_lines")
    output_path = new_work_dir(spark, "shared_words")
    job = windowed_words.shared_words(spark, _topic(data_dir), feed_path, output_path)
    return job.drain().output.read()


def window_pairs_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams with a user-defined Python function and count them per window."""
    job = windowed_words.aggregate_user_rows(
        spark,
        _topic(data_dir),
        new_work_dir(spark, "word_pairs"),
        word_pairs,
        WORD_PAIR_SCHEMA,
        keys=["first_word", "second_word"],
        aggregates=[
            count("*").alias("count"),
            F.min("second").alias("earliest_second"),
        ],
    )
    return job.drain().output.read()


def window_user_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word count, character count and longest word per window with a Python combiner."""
    summary_columns = [
        col("count").alias("words"),
        (col("count") * length("word")).alias("characters"),
        col("word").alias("longest_word"),
    ]
    return titles.combine_window_words(
        _read_title_messages(spark, data_dir), summary_columns, merge_word_summaries
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-minute window's top ten words by count increase over the previous window."""
    return titles.trending_words(_read_title_messages(spark, data_dir))


def word_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up two-minute word counts to hourly, daily and all-time totals."""
    return titles.roll_up_word_counts(
        count_message_words(_read_title_messages(spark, data_dir))
    )


def vocabulary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per window, per day and overall from stored sketches."""
    sketches_path = new_work_dir(spark, "vocabulary_sketches")
    summarize_vocabulary(
        _read_title_messages(spark, data_dir), sketches_path, Load("recorded")
    )
    return estimate_vocabulary(spark, sketches_path)


def title_window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery metrics for each window and the number of empty windows preceding it."""
    return titles.window_health(_read_title_messages(spark, data_dir))


def title_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service responses that contain a title, and the rest by failure reason."""
    return titles.audit_responses(read_for_parsing(spark, data_dir, "title_responses"))


def titles_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish titles from the service responses and return the published messages."""
    messages_df = _publish_titles(spark, data_dir).read()
    return messages_df.select(
        "publish_time",
        decode_utf8(col("payload")).alias("title"),
        octet_length("payload").cast("long").alias("payload_bytes"),
    )


def responses_to_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish titles from responses, then count words per window."""
    topic = _publish_titles(spark, data_dir)
    return _create_wordcount_job(spark, topic.address).drain().output.read()


def word_pairs(
    text: str, time: datetime, window: tuple[datetime, datetime]
) -> Iterator[Record]:
    """Yield each bigram in a message, with the whole seconds elapsed since the window start."""
    offset_seconds = (time - window[0]) // timedelta(seconds=1)
    for first_word, second_word in pairwise(re.findall(ASCII_WORD_PATTERN, text)):
        yield {
            "first_word": first_word,
            "second_word": second_word,
            "second": offset_seconds,
        }


def merge_word_summaries(left: Summary, right: Summary) -> Summary:
    """Sum word and character counts and keep the longer word, breaking ties lexicographically."""
    longest_word = min(left[2], right[2], key=lambda word: (-len(word), word))
    return left[0] + right[0], left[1] + right[1], longest_word


def _create_wordcount_job(
    spark: SparkSession, topic: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamJob:
    output_path = new_work_dir(spark, "window_counts")
    return windowed_words.windowed_wordcount_to_table(
        spark, topic, output_path, options=options
    )


def _publish_titles(spark: SparkSession, data_dir: str) -> Topic:
    responses_path = table_path(data_dir, "title_responses")
    topic = new_work_dir(spark, "title_topic")
    return publishing.titles_to_topic(spark, responses_path, topic).catch_up().output


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "title_messages")


def _read_title_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "title_messages")
