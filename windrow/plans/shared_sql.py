"""Shared SQL expressions and CTEs for the DuckDB queries. Output timestamps are naive UTC."""


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def window_start(timestamp: str, seconds: int | str, offset: int | str = 0) -> str:
    """Build SQL for the start of the tumbling window containing a timestamp."""
    origin = f"TIMESTAMP '1970-01-01' + to_seconds({offset})"
    return f"time_bucket(to_seconds({seconds}), {to_utc(timestamp)}, {origin})"


def format_timestamp(utc_timestamp: str) -> str:
    """Build SQL that renders a naive UTC timestamp in the format used in output files."""
    return f"strftime({utc_timestamp}, '%Y-%m-%d %H:%M:%S.%f UTC')"


def unicode_words(text: str) -> str:
    """Build SQL that tokenizes text with the Unicode word pattern used for files."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}_'']+')"


def ascii_words(text: str) -> str:
    """Build SQL that tokenizes text with the ASCII word pattern used for messages."""
    return f"regexp_extract_all({text}, '[A-Za-z'']+')"


def json_object(text: str) -> str:
    """Build SQL that returns the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def payload_object(payload: str = "payload") -> str:
    """Build SQL that decodes a payload as a JSON object, or returns null if it is not one.

    If parsing fails, it is retried with single quotes replaced by double quotes.
    """
    text = f"try(decode({payload}))"
    return f"""coalesce({json_object(text)}, {json_object(f"replace({text}, '''', chr(34))")})"""


def _last_json_value(key: str) -> str:
    index = f"list_position(list_reverse(json_keys(record)), '{key}')"
    return f"list_reverse(record ->> '$.*')[{index}]"


def _json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(record, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '{path}' AS BIGINT) END"""


TEXT_WORDS_CTE = f"""text_words AS (
    SELECT file_id, line_no, unnest({unicode_words("value")}) AS word FROM text_lines)"""

DAILY_WORDS_CTE = f"""{TEXT_WORDS_CTE},
file_days AS (SELECT file_id, {to_utc("landed_at")}::DATE AS day FROM text_files),
daily_words AS (SELECT * FROM text_words JOIN file_days USING (file_id))"""

TITLE_WORDS_CTE = f"""title_words AS (
    SELECT publish_time, {window_start("publish_time", 120)} AS window_start,
        {window_start("delivered_at", 900)} AS batch,
        unnest({ascii_words("try(decode(payload))")}) AS word
    FROM title_messages)"""

TITLE_COUNTS_CTE = f"""{TITLE_WORDS_CTE},
title_counts AS (SELECT window_start, word, count(*) AS count FROM title_words GROUP BY ALL)"""

VOTES_CTE = rf"""payloads AS (SELECT *, {payload_object()} AS record FROM vote_messages),
fields AS (
    SELECT *, {window_start("publish_time", 30)} AS window_start,
        {_last_json_value("Date")} AS date_text,
        {_last_json_value("Number")} AS number_text,
        {_last_json_value("Vote")} AS Vote
    FROM payloads),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            date_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
            THEN try_cast(date_text AS TIMESTAMP) END AS Date,
        CASE WHEN regexp_full_match(number_text, '-?\d+')
            THEN try_cast(number_text AS BIGINT) END AS Number
    FROM fields),
checked AS (
    SELECT *, Date IS NOT NULL AND Number IS NOT NULL AND Vote IS NOT NULL AS valid FROM typed),
valid_votes AS (SELECT * FROM checked WHERE valid),
distinct_votes AS (SELECT DISTINCT * EXCLUDE (delivered_at) FROM valid_votes)"""

POSTS_CTE = f"""feed_objects AS (SELECT *, {json_object("value")} AS record FROM feed_lines),
feed AS (
    SELECT *, {window_start("received_at", 120)} AS window_start,
        record ->> '$.text' AS text,
        {_json_integer("$.id")} AS post_id,
        {_json_integer("$.user.id")} AS user_id,
        {_json_integer("$.reply_to")} AS reply_to,
        {_json_integer("$.delete.id")} AS deleted_id,
        CASE WHEN json_type(record, '$.created') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN make_timestamp(((record ->> '$.created')::DECIMAL(24, 6) * 1000000)::BIGINT)
            END AS created_at
    FROM feed_objects),
posts AS (SELECT * FROM feed WHERE post_id IS NOT NULL AND text IS NOT NULL)"""
