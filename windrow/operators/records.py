"""Validate, timestamp and route messages that contain schemaless JSON records.

Producers may send single-quoted JSON, so single quotes are accepted in every message payload.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, length, lit, when

from windrow.functions.json import is_object, normalize_object, with_members
from windrow.functions.times import Tumbling, format_utc_timestamp
from windrow.operators.reuse import with_column_computed_once

# Fields added to every record: its publish time and the start of its window.
PUBLISH_TIME_FIELD = "DataflowTimestamp"
WINDOW_START_FIELD = "WindowStart"


def has_payload() -> Column:
    """Return whether a message has a payload. Heartbeats have a null payload."""
    return col("payload").isNotNull()


def payload_encoding_error() -> Column:
    """Return `bad_utf8` if the payload is invalid UTF-8, or null for valid text and heartbeats."""
    return when(~is_valid_utf8(col("payload").cast("string")), "bad_utf8")


def parse_payload(parser: Callable[..., Column], *args: object) -> Column:
    """Apply a JSON function to the payload, returning null if the payload is not valid UTF-8."""
    text = col("payload").cast("string")
    return when(is_valid_utf8(text), parser(text, *args, single_quotes=True))


def validate_records(messages: DataFrame) -> DataFrame:
    """Add `record`, the payload normalized to single-line standard JSON, or a rejection `reason`.

    Both are null for a heartbeat.
    """
    records = with_column_computed_once(
        messages, "record", parse_payload(normalize_object)
    )
    reason = coalesce(payload_encoding_error(), lit("not_object"))
    return records.withColumn(
        "reason", when(has_payload() & col("record").isNull(), reason)
    )


def payload_route() -> Column:
    """Return the route for a shared-topic message: `votes`, `titles`, `dead`, or null if none."""
    return (
        when(payload_encoding_error().isNotNull() | (length("payload") == 0), "dead")
        .when(parse_payload(is_object), "votes")
        .when(has_payload(), "titles")
    )


def time_fields(window: Tumbling, time: str = "publish_time") -> dict[str, Column]:
    """Return the publish time and window start columns, keyed by record field name."""
    return {PUBLISH_TIME_FIELD: col(time), WINDOW_START_FIELD: window.start(time)}


def enrich_records(validated: DataFrame, window: Tumbling) -> DataFrame:
    """Keep validated messages that have a `record`, and add `window_start` and the time fields.

    Each record keeps all its keys and the original formatting of its values. The time fields
    overwrite any producer fields with the same names.
    """
    timestamps = {
        name: format_utc_timestamp(time) for name, time in time_fields(window).items()
    }
    return (
        validated.dropna(subset="record")
        .withColumn("record", with_members(col("record"), timestamps))
        .withColumn("window_start", window.start("publish_time"))
    )
