"""Synthetic edge-case rows that the query tests append to the recorded tables."""

from tests.helpers import (
    DAY,
    timestamp_at,
    make_feed_log_row,
    make_message,
    make_post_line,
    make_vote_payload,
)

EDGE_CASE_ROWS = {
    "documents": [{"doc_id": -1, "text": None}, {"doc_id": -2, "text": "it's\r\nit’s"}],
    # The earliest landing date, then a gap, then a date whose only file is empty.
    "text_files": [
        {"file_id": -1, "path": "first", "landed_at": timestamp_at(-0.000001)},
        {"file_id": -2, "path": "empty", "landed_at": timestamp_at(9 * DAY)},
    ],
    "text_lines": [
        {
            "file_id": -1,
            "line_no": 1,
            "value": "Straße STRASSE ｓｔｒａｓｓｅ ﬁn 𐐀 bur bur",
        },
        {"file_id": -1, "line_no": 2, "value": "lonely"},
        {
            "file_id": -3,
            "line_no": 1,
            "value": "a line of a file that is in no catalog",
        },
        {"file_id": -4, "line_no": 1, "value": " -- "},
    ],
    "title_responses": [
        {
            "response_id": -1,
            "fetched_at": timestamp_at(0),
            "body": '{"query":{"random":[{"title":"A"}]}} x',
        },
        {
            "response_id": -2,
            "fetched_at": timestamp_at(0),
            "body": '{"query":{"random":[{"title":1984}]}}',
        },
        {"response_id": -3, "fetched_at": timestamp_at(0), "body": '{"query":"none"}'},
    ],
    "title_messages": [
        *[make_message(0, "tie tied", -1)] * 300,
        make_message(120, None, -2),
        make_message(119.999999, "closed by a heartbeat", -3, delivered=900),
        make_message(120, "delivered before it was published", -4, delivered=100),
    ],
    "vote_messages": [
        *[make_message(0, make_vote_payload(3, "Ana"), -1, run_id=-1, publisher_id=-1)]
        * 1000,
        make_message(
            60, make_vote_payload(2**63 - 1, "ANA"), -2, run_id=-1, publisher_id=-1
        ),
        make_message(120.000001, make_vote_payload(-5), -3, run_id=-1, publisher_id=-1),
        make_message(29, make_vote_payload(4097), -4, delivered=900, run_id=-1),
        make_message(
            29, make_vote_payload(4095, Device={"Date": 1}), -5, delivered=60, run_id=-1
        ),
        make_message(89, '{"a.b":1,"":null,"a.b":null}', -6, delivered=900),
        # Clock offsets exactly halfway between two time zone offsets.
        make_message(0, make_vote_payload(date="2024-01-01 00:07:30"), -7, run_id=-2),
        make_message(0, make_vote_payload(date="2023-12-31 23:52:30"), -8, run_id=-3),
        make_message(DAY, None, -9),
    ],
    "candidates": [
        {"candidate": "Ana", "weight": 0.5},
        {"candidate": "ANA", "weight": -1.0},
    ],
    "feed_lines": [
        make_feed_log_row(
            -1, 0, make_post_line(-1, "banana あ", reply_to=-2, created="soon"), -1
        ),
        make_feed_log_row(-2, 90, make_post_line(-2, reply_to=-1), -1),
        make_feed_log_row(-3, 90, make_post_line(-3, reply_to=-1), -1),
        make_feed_log_row(
            -4,
            179.999999,
            make_post_line(-3, "あ", created=-0.5, delete={"id": -2}),
            -1,
        ),
        make_feed_log_row(-5, 0, "\t", -2),
        make_feed_log_row(-6, 7, "", -3),
        make_feed_log_row(-7, 7, "", -3),
    ],
    "track_terms": [{"term_id": -1, "subscriber": "odd", "term": "ANA"}],
    "events": [{"event_id": -1}, {"event_id": -1}],
}
