"""Test parsing of votes, records and responses. All payloads, valid or malformed, are synthetic."""

import json
from datetime import datetime

from pyspark.sql.functions import col

from tests.helpers import timestamp_at, make_df, make_message, rows, make_vote_payload
from windrow.functions.times import Tumbling
from windrow.operators.records import validate_records, enrich_records, payload_route
from windrow.operators.titles import validate_responses, title_messages
from windrow.operators.votes import (
    validate_votes,
    deduplicate_votes,
    to_messages,
    parse_valid_votes,
)
from windrow.schemas import FEED_LINE_SCHEMA, RESPONSE_SCHEMA

REJECTION_CASES = [
    (None, None),
    (make_vote_payload(), None),
    (make_vote_payload() + "\n", None),
    (make_vote_payload().replace('"', "'"), None),
    (make_vote_payload().replace('"1"', "1"), None),
    (make_vote_payload(name=""), None),
    (make_vote_payload(number=-(2**63)), None),
    (make_vote_payload(date="2024-02-29 23:59:59"), None),
    (make_vote_payload(Test=True, Device={"Vote": None}), None),
    (make_vote_payload().encode().replace(b"Ana", b"An\xff"), "bad_utf8"),
    ("", "not_object"),
    (make_vote_payload()[:-1], "not_object"),
    (make_vote_payload() + make_vote_payload(), "not_object"),
    (f"[{make_vote_payload()}]", "not_object"),
    (make_vote_payload(Test=True).replace("true", "True"), "not_object"),
    ("{}", "missing_field"),
    (make_vote_payload().lower(), "missing_field"),
    (make_vote_payload(name=None, date="never"), "missing_field"),
    (make_vote_payload()[:-1] + ',"Vote":null}', "missing_field"),
    (make_vote_payload(date="2023-02-29 00:00:00", number="x"), "bad_date"),
    (make_vote_payload(date="2024-01-01 24:00:00"), "bad_date"),
    (make_vote_payload(date="2024-01-01 23:59:60"), "bad_date"),
    (make_vote_payload(date="2024-01-01T00:00:00"), "bad_date"),
    (make_vote_payload(date="2024-01-01 00:00:00."), "bad_date"),
    (make_vote_payload(date="2024-01-01 00:00:00.1234567"), "bad_date"),
    (make_vote_payload(date="2024-01-01 00:00:00\n"), "bad_date"),
    (make_vote_payload(date="0000-01-01 00:00:00"), "bad_date"),
    (make_vote_payload(number=2**63), "bad_number"),
    (make_vote_payload(number="+1"), "bad_number"),
    (make_vote_payload(number=" 1"), "bad_number"),
    (make_vote_payload(number="１"), "bad_number"),
    (make_vote_payload().replace('"1"', "1.0"), "bad_number"),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(31.5, payload, index) for index, payload in enumerate(payloads)],
    )


def test_validate_votes_reports_first_matching_rejection_reason(spark):
    messages_df = make_messages_df(spark, [payload for payload, _ in REJECTION_CASES])
    reasons = [reason for _, reason in REJECTION_CASES]
    assert rows(validate_votes(messages_df), "message_id", "reason") == list(
        enumerate(reasons)
    )
    assert parse_valid_votes(messages_df).count() == reasons.count(None) - 1


def test_vote_fields_are_cast_but_not_trimmed(spark):
    payload = (
        '{"Vote":"x","Number":"007","Date":"2024-03-10 02:30:00.12","Vote":" Ana "}'
    )
    assert rows(
        parse_valid_votes(make_messages_df(spark, [payload])), "Date", "Number", "Vote"
    ) == [(datetime(2024, 3, 10, 2, 30, 0, 120_000), 7, " Ana ")]


def test_deduplicate_votes_drops_redeliveries_and_keeps_retries(spark):
    deliveries = [
        make_message(0, make_vote_payload(), 1),
        make_message(0, make_vote_payload(), 1, delivered=600),
        make_message(0, make_vote_payload(), 1, run_id=5),
        make_message(0, make_vote_payload(Note="differs"), 1),
        make_message(1, make_vote_payload(), 2),
    ]
    assert deduplicate_votes(make_df(spark, deliveries)).count() == 4


def test_replayed_votes_remain_valid(spark):
    messages_df = make_messages_df(
        spark,
        [
            make_vote_payload(
                "007", 'é"\\\n🎉', "2024-01-31 23:59:59.999999", Note="gone"
            )
        ],
    )
    replayed_df = to_messages(parse_valid_votes(messages_df), time="publish_time")
    expected_json = (
        '{"Date":"2024-01-31 23:59:59.999","Number":"7","Vote":"é\\"\\\\\\n🎉"}'
    )
    assert rows(replayed_df) == [(expected_json.encode(), timestamp_at(31.5))]
    assert rows(parse_valid_votes(replayed_df), "Number", "Vote") == [(7, 'é"\\\n🎉')]


def test_enrich_records_preserves_values_and_adds_time_fields(spark):
    original = {
        "n": 2,
        "big": 10**30,
        "x": 5.0,
        "ok": True,
        "none": None,
        "list": ["a", {"b": 1}],
    }
    payloads = [
        json.dumps(original, indent=1),
        "{'WindowStart':'mine','n':2}",
        "{}",
        "[]",
        None,
    ]
    time_fields = {
        "DataflowTimestamp": "2024-01-01 00:00:31.500000 UTC",
        "WindowStart": "2024-01-01 00:00:30.000000 UTC",
    }
    validated_df = validate_records(make_messages_df(spark, payloads))
    result = rows(enrich_records(validated_df, Tumbling(30)), "message_id", "record")
    assert [json.loads(record) for _, record in result] == [
        original | time_fields,
        {"n": 2} | time_fields,
        time_fields,
    ]
    assert not any("mine" in record for _, record in result)


def test_record_rejection_reasons_and_payload_routing(spark):
    messages_df = make_messages_df(
        spark, [None, "", b"\xff", " {'a':1} ", "{cut", "A Title"]
    )
    assert rows(
        validate_records(messages_df), "message_id", "reason", payload_route()
    ) == [
        (0, None, None),
        (1, "not_object", "dead"),
        (2, "bad_utf8", "dead"),
        (3, None, "votes"),
        (4, "not_object", "titles"),
        (5, "not_object", "titles"),
    ]


def test_title_is_extracted_only_from_first_entry_of_valid_response(spark):
    def make_body(*entries):
        return json.dumps({"warnings": {"title": "no"}, "query": {"random": entries}})

    cases = [
        (make_body({"title": " Café "}, 5), None),
        (make_body({"title": ""}), None),
        (None, "no_body"),
        ("", "no_body"),
        (make_body({"title": "Cut"})[:-1], "not_json"),
        (make_body({"id": 1}, {"title": "Second"}), "no_title"),
        (make_body({"title": None}), "no_title"),
        (make_body(), "no_title"),
    ]
    responses = [
        {"response_id": index, "fetched_at": timestamp_at(index), "body": body}
        for index, (body, _) in enumerate(cases)
    ]
    validated_df = validate_responses(make_df(spark, responses, RESPONSE_SCHEMA))
    assert rows(validated_df, "response_id", "reason") == list(
        enumerate(reason for _, reason in cases)
    )
    published = rows(
        title_messages(validated_df), "publish_time", col("payload").cast("string")
    )
    assert published == [(timestamp_at(0), " Café "), (timestamp_at(1), "")]
