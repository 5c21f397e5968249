"""Test reports on inputs small enough to verify by hand. All votes and posts are synthetic."""

import pytest

from tests.helpers import (
    assert_close,
    timestamp_at,
    make_feed_log_row,
    make_df,
    make_message,
    make_post_line,
    rows,
    make_vote_payload,
)
from windrow.functions.times import Tumbling
from windrow.reports import delivery, feed, titles, votes
from windrow.schemas import CANDIDATE_SCHEMA, FEED_LINE_SCHEMA


def make_candidates_df(spark, **weights):
    candidates = [
        {"candidate": name, "weight": weight} for name, weight in weights.items()
    ]
    return make_df(spark, candidates, CANDIDATE_SCHEMA)


@pytest.mark.parametrize("names_per_page", [1000, 1])
def test_running_totals_include_all_candidates_and_flag_tied_leaders(
    spark, monkeypatch, names_per_page
):
    monkeypatch.setattr(votes, "NAMES_PER_PAGE", names_per_page)
    votes_by_time = {-1: "Ana", 10: "write-in", 60: "Bo"}
    messages_df = make_df(
        spark,
        [
            make_message(seconds, make_vote_payload(name=name))
            for seconds, name in votes_by_time.items()
        ],
    )
    assert rows(
        votes.running_totals(messages_df, make_candidates_df(spark, Ana=1, Bo=1, Cy=0))
    ) == [
        (timestamp_at(-30), "Ana", 1, 1, True),
        (timestamp_at(-30), "Bo", 0, 0, False),
        (timestamp_at(-30), "Cy", 0, 0, False),
        (timestamp_at(60), "Ana", 0, 1, True),
        (timestamp_at(60), "Bo", 1, 1, True),
        (timestamp_at(60), "Cy", 0, 0, False),
    ]


def test_vote_share_is_null_without_votes(spark):
    assert rows(
        votes.tally_votes(make_df(spark, []), make_candidates_df(spark, Ana=0.5))
    ) == [("Ana", 0, None, 0.5)]


def test_chi_square_includes_candidates_with_zero_votes(spark):
    publisher_votes = [(1, "Ana"), *[(1, "Bo")] * 3, (1, "Cy"), *[(2, "Ana")] * 8]
    messages = [
        make_message(n, make_vote_payload(n, name), publisher_id=publisher_id)
        for n, (publisher_id, name) in enumerate(publisher_votes)
    ]
    result = votes.detect_publisher_anomalies(
        make_df(spark, messages), make_candidates_df(spark, Ana=0.1, Bo=0.3, Cy=0)
    )
    assert_close(rows(result), [(1, 4, 0.0, False), (2, 8, 6**2 / 2 + 6, True)])


def test_clock_offset_rounds_up_when_halfway_between_time_zones(spark):
    local_times = ["2024-01-01 00:07:30", "2023-12-31 23:52:30", "2024-01-01 08:59:59"]
    messages = [
        make_message(0, make_vote_payload(date=local_time), run_id=run_id)
        for run_id, local_time in enumerate(local_times)
    ]
    assert rows(
        votes.estimate_clock_offsets(make_df(spark, messages)),
        "run_id",
        "zone_minutes",
        "error_us",
    ) == [
        (0, 15, -450_000_000),
        (1, 0, -450_000_000),
        (2, 540, -1_000_000),
    ]


def test_sequence_gaps_start_at_one_and_include_invalid_votes(spark):
    payloads = [
        make_vote_payload(-1),
        make_vote_payload(3),
        make_vote_payload(3),
        make_vote_payload(4, date="never"),
        make_vote_payload(5),
        make_vote_payload(10_000),
    ]
    messages_df = make_df(
        spark, [make_message(0, payload, run_id=1) for payload in payloads]
    )
    assert rows(votes.find_sequence_gaps(messages_df)) == [
        (1, 1, 2, 2),
        (1, 4, 4, 1),
        (1, 6, 9999, 9994),
    ]


def test_watermark_uses_only_strictly_earlier_deliveries(spark):
    publish_and_delivery_times = [(52, 100), (5, 100), (6, 101), (34, 102), (35, 103)]
    messages = [
        make_message(published, None, delivered=delivered)
        for published, delivered in publish_and_delivery_times
    ]
    late_drops_df = delivery.count_late_drops(
        make_df(spark, messages), [0, 17, 18], Tumbling(30, offset=5)
    )
    assert rows(late_drops_df) == [(0, 2, 0.4, 1), (17, 2, 0.4, 1), (18, 0, 0.0, 0)]


def test_trending_word_previous_count_is_zero_after_empty_window(spark):
    titles_by_time = {0: "a a b", 120: "a b b", 360: "b"}
    messages_df = make_df(
        spark, [make_message(seconds, text) for seconds, text in titles_by_time.items()]
    )
    assert rows(titles.trending_words(messages_df, limit=1)) == [
        (timestamp_at(0), 1, "a", 2, 0),
        (timestamp_at(120), 1, "b", 2, 1),
        (timestamp_at(360), 1, "b", 1, 0),
    ]
    health_df = titles.window_health(messages_df)
    assert rows(health_df, "window_start", "empty_before") == [
        (timestamp_at(0), 0),
        (timestamp_at(120), 0),
        (timestamp_at(360), 1),
    ]


def test_stall_threshold_is_ninety_seconds_and_single_line_has_null_gap(spark):
    times = {1: [0, 90, 179.999999], 2: [5], 3: [5, 5]}
    lines = [
        make_feed_log_row(0, seconds, make_post_line(1), connection_id)
        for connection_id in times
        for seconds in times[connection_id]
    ]
    health_df = feed.connection_health(make_df(spark, lines, FEED_LINE_SCHEMA))
    assert rows(health_df, "connection_id", "stalls", "longest_gap_us") == [
        (1, 1, 90_000_000),
        (2, 0, None),
        (3, 0, 0),
    ]
