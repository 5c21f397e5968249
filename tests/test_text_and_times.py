"""Tests for tokenization, payload encoding, windowing and timestamp formatting."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.helpers import DAY, timestamp_at, evaluate_expression
from windrow.functions import times
from windrow.functions.text import (
    ASCII_WORD_PATTERN,
    UNICODE_WORD_PATTERN,
    decode_utf8,
    encode_utf8,
    format_count,
    extract_words,
)
from windrow.functions.times import Tumbling

# Each case is (input text, expected Unicode tokens, expected ASCII tokens).
TOKENIZATION_CASES = [
    ("Don't, don't STOP", ["Don't", "don't", "STOP"], ["Don't", "don't", "STOP"]),
    ("café 2024 a_b", ["café", "2024", "a_b"], ["caf", "a", "b"]),
    (
        "rock’n’roll x-ray",
        ["rock", "n", "roll", "x", "ray"],
        ["rock", "n", "roll", "x", "ray"],
    ),
    ("'tis ''", ["'tis", "''"], ["'tis", "''"]),
    ("東京タワー あ 𐐀𐐁", ["東京タワー", "あ", "𐐀𐐁"], []),
    ("e\u0301a x² ½", ["e", "a", "x²", "½"], ["e", "a", "x"]),
    ("\ufeffa\r\nb", ["a", "b"], ["a", "b"]),
    ("", [], []),
    (None, None, None),
]


@pytest.mark.parametrize(
    ("word", "place"), [(UNICODE_WORD_PATTERN, 1), (ASCII_WORD_PATTERN, 2)]
)
def test_extract_words_tokenizes_by_pattern(spark, word, place):
    actual = evaluate_expression(
        spark,
        [case[0] for case in TOKENIZATION_CASES],
        "string",
        extract_words("x", word),
    )
    assert actual == [case[place] for case in TOKENIZATION_CASES]


def test_decode_utf8_returns_null_for_invalid_payloads(spark):
    # Synthetic invalid UTF-8: a bad byte, a truncated sequence, a surrogate and an overlong slash.
    payloads = [
        "é".encode(),
        b"",
        b"a\xffb",
        b"\xe3\x81",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        None,
    ]
    decoded = evaluate_expression(spark, payloads, "binary", decode_utf8(col("x")))
    assert decoded == ["é", ""] + [None] * 5


def test_formats_and_encodes_count_line(spark):
    line = encode_utf8(format_count("x", lit(12)))
    assert evaluate_expression(spark, ["あ"], "string", line) == ["あ: 12".encode()]


@pytest.mark.parametrize(
    ("minutes", "seconds"), [(0.5, 30), (2.05, 122), (7, 420), (0.017, 1)]
)
def test_minutes_are_truncated_to_whole_seconds(minutes, seconds):
    assert Tumbling.of_minutes(minutes).seconds == seconds


@pytest.mark.parametrize("minutes", [0.016, 0, -1])
def test_rejects_window_under_one_second(minutes):
    with pytest.raises(ValueError, match="at least one second"):
        Tumbling.of_minutes(minutes)


def test_window_includes_start_and_excludes_end(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(29.999999),
        timestamp_at(30),
        timestamp_at(-0.000001),
    ]
    starts = evaluate_expression(
        spark, timestamps, "timestamp", Tumbling(30).start("x")
    )
    assert starts == [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(30),
        timestamp_at(-30),
    ]


@pytest.mark.parametrize("window", [Tumbling(122), Tumbling(420, 45), Tumbling(7, -30)])
def test_streaming_and_batch_window_bounds_match(spark, window):
    timestamps = [timestamp_at(step * 13.7) for step in range(60)] + [
        datetime(1969, 7, 20, 20, 17, tzinfo=UTC)
    ]
    computed_bounds = struct(
        window.start("x").alias("start"), window.end("x").alias("end")
    )
    spark_bounds = evaluate_expression(
        spark, timestamps, "timestamp", window.bounds("x")
    )
    assert (
        evaluate_expression(spark, timestamps, "timestamp", computed_bounds)
        == spark_bounds
    )


def test_utc_timestamp_format_round_trips(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1200, UTC)
    timestamps = [
        timestamp_at(120),
        dst_gap_timestamp,
        datetime(1969, 1, 1, 0, 0, 0, 5, UTC),
    ]
    formatted = times.format_utc_timestamp("x")
    assert evaluate_expression(spark, timestamps, "timestamp", formatted) == [
        "2024-01-01 00:02:00.000000 UTC",
        "2024-03-10 02:30:00.001200 UTC",
        "1969-01-01 00:00:00.000005 UTC",
    ]
    assert (
        evaluate_expression(spark, timestamps, "timestamp", formatted.cast("timestamp"))
        == timestamps
    )


def test_fractional_seconds_are_truncated_and_padded(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, micros) for micros in (999_999, 120_000, 0)
    ]
    formatted = evaluate_expression(
        spark, timestamps, "timestamp_ntz", times.format_timestamp_ntz(col("x"), 3)
    )
    assert formatted == [
        f"2024-01-31 23:59:59.{millis}" for millis in ("999", "120", "000")
    ]


def test_date_changes_at_utc_midnight(spark):
    dates = evaluate_expression(
        spark, [timestamp_at(-1), timestamp_at(0)], "timestamp", times.to_utc_date("x")
    )
    assert dates == [date(2023, 12, 31), date(2024, 1, 1)]


def test_window_labels_use_only_time_of_day(spark):
    starts = [timestamp_at(-30), timestamp_at(0), timestamp_at(DAY)]
    end = Tumbling(30).end("x")
    labels = evaluate_expression(
        spark, starts, "timestamp", times.window_label("output", "x", end)
    )
    assert labels == ["output-23:59-00:00", "output-00:00-00:00", "output-00:00-00:00"]
    sharded_label = times.window_label("output", "x", end, shard=lit(3))
    assert evaluate_expression(
        spark, [timestamp_at(30)], "timestamp", sharded_label
    ) == ["output-00:00-00:01-3"]


def test_epoch_seconds_round_to_nearest_microsecond(spark):
    seconds = [
        "1704067200.902",
        "1704067200.0000004",
        "1704067200.0000006",
        "1e30",
        None,
    ]
    timestamps = evaluate_expression(
        spark, seconds, "string", times.from_epoch_seconds(col("x"))
    )
    assert timestamps == [
        timestamp_at(0.902),
        timestamp_at(0),
        timestamp_at(0.000001),
        None,
        None,
    ]
