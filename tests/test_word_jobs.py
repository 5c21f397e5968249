"""End-to-end tests for the batch and streaming word jobs. All input text is synthetic."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    DAY,
    timestamp_at,
    make_feed_log_row,
    get_executed_plan,
    make_df,
    land,
    make_message,
    make_post_line,
    rows,
    text_lines,
)
from windrow.functions.times import Tumbling
from windrow.jobs import summaries, windowed_words, wordcount
from windrow.loads import Load
from windrow.schemas import FEED_LINE_SCHEMA, LONG, STRING, required
from windrow.streaming.options import ZERO_LATENESS_OPTIONS


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "deeper").mkdir(parents=True)
    (input_dir / "a.txt").write_bytes("\ufeffto be\r\n\n  to be\n".encode())
    (input_dir / "deeper" / "é.txt").write_bytes("To café-2".encode())
    return input_dir


def generate_long_tail_lines(num_lines, seed):
    """Generate lines of 20 words with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        " ".join(
            str(int(10 ** rng.uniform(0, 7))).translate(digits_to_letters)
            for _ in range(20)
        )
        for _ in range(num_lines)
    ]


def test_new_run_appends_and_retry_is_idempotent(spark, inbox, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30)
    for run_timestamp in (timestamp, timestamp.replace(microsecond=5), None):
        table = wordcount.wordcount_to_table(
            spark, f"{inbox}/*.txt", str(tmp_path / "out"), run_timestamp
        )
    actual = rows(table.read())
    default_timestamp = actual[-1][0]
    assert actual == [
        (ts, word, 2) for ts in (timestamp, default_timestamp) for word in ("be", "to")
    ]
    assert (
        timedelta(0)
        <= datetime.now(UTC) - default_timestamp.replace(tzinfo=UTC)
        < timedelta(minutes=5)
    )


def test_totals_count_each_day_once_in_any_order(spark, tmp_path):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    files_by_day = {monday: {1: ["a a", "a b"], 2: ["a"]}, tuesday: {3: ["b c"]}}
    for day in (tuesday, monday, tuesday):
        wordcount.add_day_to_totals(
            text_lines(spark, files_by_day[day]), str(tmp_path), day
        )
    assert rows(wordcount.open_word_totals(spark, str(tmp_path)).read()) == [
        ("a", 4, 2, monday, monday),
        ("b", 2, 2, monday, tuesday),
        ("c", 1, 1, tuesday, tuesday),
    ]


def test_index_lookup_uses_predicate_pushdown(spark, tmp_path):
    index_path = str(tmp_path / "index")
    wordcount.build_word_index(
        text_lines(spark, {1: ["a a", "", "b a"], 2: ["c", "a"]}), index_path
    )
    result_df = wordcount.look_up_words(spark, index_path, ["a", "absent"])
    assert rows(result_df) == [("a", 1, 3, 2, 1, 3), ("a", 2, 1, 1, 2, 2)]
    assert "PushedFilters: [In(word" in get_executed_plan(result_df)


def test_merged_summaries_estimate_word_counts(spark, tmp_path):
    exact_counts = Counter()
    for seed in (1, 2):
        lines = generate_long_tail_lines(3000, seed)
        exact_counts.update(" ".join(lines).split())
        lines_df = text_lines(spark, {1: lines})
        summaries.summarize_word_counts(lines_df, str(tmp_path), Load("part", seed))
    terms = [*list(exact_counts)[:500], "not a word", ""]
    terms_df = spark.createDataFrame(zip([*terms, terms[0], None]), "term string")
    estimates = rows(summaries.estimate_word_counts(terms_df, str(tmp_path)))
    assert [term for term, *_ in estimates] == sorted(terms)
    for term, total, estimate in estimates:
        assert (
            total == exact_counts.total()
            and 0 <= estimate - exact_counts[term] <= total * 0.00005
        )


def test_merged_sketches_estimate_vocabulary_sizes(spark, tmp_path):
    line_counts = {0: 1500, 5: 900, DAY: 1}
    lines_by_start = {
        start: generate_long_tail_lines(num_lines, start)
        for start, num_lines in line_counts.items()
    }
    for start, lines in lines_by_start.items():
        messages_df = make_df(spark, [make_message(start, line) for line in lines])
        summaries.summarize_vocabulary(messages_df, str(tmp_path), Load("part", start))
    periods = {
        ("all", "all"): [0, 5, DAY],
        ("day", "2024-01-01"): [0, 5],
        ("day", "2024-01-02"): [DAY],
        ("window", "2024-01-01 00:00:00"): [0, 5],
        ("window", "2024-01-02 00:00:00"): [DAY],
    }
    words_by_period = {
        period: [
            word
            for start in starts
            for line in lines_by_start[start]
            for word in line.split()
        ]
        for period, starts in periods.items()
    }
    assert rows(summaries.estimate_vocabulary(spark, str(tmp_path))) == [
        (*period, len(words), pytest.approx(len(set(words)), rel=0.03))
        for period, words in words_by_period.items()
    ]


def test_finds_heavy_hitters_when_vocabulary_exceeds_counter_capacity(spark, tmp_path):
    exact_counts = Counter()
    for seed in (1, 2):
        lines = generate_long_tail_lines(3000, seed)
        exact_counts.update(" ".join(lines).split())
        topic = land(tmp_path / "topic", [make_message(seed, line) for line in lines])
        job = windowed_words.heavy_words(spark, topic, str(tmp_path / "out")).catch_up()
    actual = rows(job.drain().output.read())
    total = exact_counts.total()
    assert len(exact_counts) > 40_000
    heavy_hitters = {
        word for word, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {word for _, word, *_ in actual}
    for day, word, day_total, estimate in actual:
        assert (day, day_total) == (date(2024, 1, 1), total)
        assert (
            exact_counts[word] >= 0.004 * total
            and abs(estimate - exact_counts[word]) <= 0.001 * total
        )


def test_window_file_includes_words_from_before_and_after_restart(spark, tmp_path):
    output_path = tmp_path / "out"
    for text in ("a b", "a"):
        topic = land(
            tmp_path / "topic", [make_message(121, text), make_message(1, "123")]
        )
        job = windowed_words.windowed_wordcount_to_files(
            spark, topic, str(output_path)
        ).catch_up()
    job.drain()
    [output_file] = output_path.glob("*/*.jsonl")
    bounds = {
        "window_start": "2024-01-01 00:02:00.000000 UTC",
        "window_end": "2024-01-01 00:04:00.000000 UTC",
    }
    assert [
        json.loads(line) for line in sorted(output_file.read_text().splitlines())
    ] == [
        {"word": "a", "count": 2} | bounds,
        {"word": "b", "count": 1} | bounds,
    ]


def test_late_messages_correct_stored_counts(spark, tmp_path):
    for batch in (
        [make_message(0, "a a"), make_message(DAY, "b")],
        [make_message(1, "a c")],
        [],
    ):
        topic = land(tmp_path / "topic", batch)
        job = windowed_words.corrected_wordcount(
            spark, topic, str(tmp_path / "out")
        ).catch_up()
    assert rows(job.output.read()) == [
        (timestamp_at(0), "a", 3, 2),
        (timestamp_at(0), "c", 1, 1),
        (timestamp_at(DAY), "b", 1, 1),
    ]


def test_sliding_windows_close_one_step_at_a_time(spark, tmp_path):
    def create_job():
        return windowed_words.sliding_wordcount(
            spark,
            topic,
            str(tmp_path / "out"),
            Tumbling(10, 5),
            steps=2,
            options=ZERO_LATENESS_OPTIONS,
        )

    topic = land(tmp_path / "topic", [make_message(5, "a"), make_message(15, "a a")])
    assert rows(create_job().catch_up().output.read()) == [
        (timestamp_at(-5), timestamp_at(15), "a", 1)
    ]
    assert rows(create_job().drain().output.read(), "window_start", "count") == [
        (timestamp_at(-5), 1),
        (timestamp_at(5), 3),
        (timestamp_at(15), 2),
    ]


def test_new_word_keeps_earliest_timestamp(spark, tmp_path):
    known_lines_df = text_lines(spark, {1: ["Known café"]})
    for batch in (
        [make_message(50, "KNOWN caf Fresh")],
        [make_message(7, "FRESH fresh")],
    ):
        topic = land(tmp_path / "topic", batch)
        job = windowed_words.new_words(
            spark, topic, known_lines_df, str(tmp_path / "out")
        ).catch_up()
    assert rows(job.output.read()) == [("fresh", timestamp_at(7), 3)]


def test_shared_words_emits_only_after_both_streams_pass_window_end_in_same_run(
    spark, tmp_path
):
    def run_job(titles, lines):
        topic = land(tmp_path / "topic", titles)
        feed = land(tmp_path / "feed", lines, FEED_LINE_SCHEMA)
        output_path = str(tmp_path / "out")
        job = windowed_words.shared_words(
            spark, topic, feed, output_path, options=ZERO_LATENESS_OPTIONS
        )
        return rows(job.catch_up().output.read())

    titles = [make_message(0, "both both titles"), make_message(DAY, "ahead")]
    assert run_job(titles, [make_feed_log_row(1, 1, make_post_line(1, "both"))]) == []
    assert (
        run_job(
            [make_message(DAY, None)],
            [make_feed_log_row(2, 2, make_post_line(2, "both feed"))],
        )
        == []
    )
    assert run_job([], [make_feed_log_row(3, 120, "")]) == []
    assert run_job([make_message(DAY, None)], [make_feed_log_row(4, 120, "")]) == [
        (timestamp_at(0), "both", 2, 2)
    ]


def test_user_function_receives_text_timestamp_and_window(spark, tmp_path):
    def explode_letters(text, timestamp, window):
        return [
            {"letter": letter, "left": (window[1] - timestamp).seconds}
            for letter in text
        ]

    topic = land(
        tmp_path / "topic",
        [make_message(100, "aé"), make_message(115, "a"), make_message(0, None)],
    )
    schema = StructType(required(letter=STRING, left=LONG))
    output_path = str(tmp_path / "out")
    job = windowed_words.aggregate_user_rows(
        spark,
        topic,
        output_path,
        explode_letters,
        schema,
        ["letter"],
        [F.sum("left").alias("left")],
    )
    assert rows(job.drain().output.read()) == [
        (timestamp_at(0), "a", 25),
        (timestamp_at(0), "é", 20),
    ]
