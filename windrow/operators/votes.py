"""Parse vote messages into typed votes and serialize them back.

A producer sends `{"Date":"2024-02-29 08:48:41.194","Number":"90","Vote":"Name"}`: its local time,
a sequence number that restarts at 1 on each run, and the name voted for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, when

from windrow.functions.json import text_fields
from windrow.functions.text import encode_utf8
from windrow.functions.times import Tumbling, format_timestamp_ntz
from windrow.operators.records import (
    PUBLISH_TIME_FIELD,
    parse_payload,
    payload_encoding_error,
)
from windrow.operators.reuse import with_column_computed_once
from windrow.operators.windows import aggregate_by_window

VOTE_FIELDS = ("Date", "Number", "Vote")

# Required formats for Date and Number. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"\A-?\d+\z"


def parse_vote_fields(fields: Column) -> dict[str, Column]:
    """Parse Date, Number and Vote from a struct of strings. Invalid values become null."""
    date, number = fields["Date"], fields["Number"]
    return {
        "Date": when(date.rlike(_DATE_PATTERN), date.try_cast("timestamp_ntz")),
        "Number": when(number.rlike(_NUMBER_PATTERN), number.try_cast("long")),
        "Vote": fields["Vote"],
    }


def validate_votes(messages: DataFrame) -> DataFrame:
    """Add the typed vote fields and a rejection `reason` for invalid payloads.

    The reason is the first match among `bad_utf8`, `not_object`, `missing_field`, `bad_date` and
    `bad_number`. It is null for valid votes and for heartbeats.
    """
    parsed = with_column_computed_once(
        messages, "fields", parse_payload(text_fields, VOTE_FIELDS)
    )
    fields = col("fields")
    for name, value in parse_vote_fields(fields).items():
        parsed = with_column_computed_once(parsed, name, value)
    any_missing = (
        fields["Date"].isNull() | fields["Number"].isNull() | fields["Vote"].isNull()
    )
    reason = (
        when(col("payload").isNull(), None)
        .when(fields.isNull(), coalesce(payload_encoding_error(), lit("not_object")))
        .when(any_missing, "missing_field")
        .when(col("Date").isNull(), "bad_date")
        .when(col("Number").isNull(), "bad_number")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def filter_valid_votes(validated: DataFrame) -> DataFrame:
    """Keep only the valid votes from the output of `validate_votes`."""
    return validated.dropna(subset=list(VOTE_FIELDS)).drop("reason")


def parse_valid_votes(messages: DataFrame) -> DataFrame:
    """Return the messages that contain a valid vote, with the typed vote fields added."""
    return filter_valid_votes(validate_votes(messages))


def deduplicate_votes(messages: DataFrame) -> DataFrame:
    """Return the valid votes in a batch, dropping duplicates caused by broker redelivery."""
    return parse_valid_votes(messages.drop("delivered_at").distinct())


def count_votes_by_window(
    messages: DataFrame, window: Tumbling, vote_alias: str
) -> DataFrame:
    """Count a batch's deduplicated `votes` by window and Vote, renaming Vote to `vote_alias`."""
    votes = deduplicate_votes(messages).withColumnRenamed("Vote", vote_alias)
    return aggregate_by_window(votes, window, [vote_alias], count("*").alias("votes"))


def to_messages(votes: DataFrame, time: str = PUBLISH_TIME_FIELD) -> DataFrame:
    """Serialize typed votes to the producer message format, using `time` as the publish time."""
    record = struct(
        format_timestamp_ntz(col("Date"), decimals=3).alias("Date"),
        col("Number").cast("string").alias("Number"),
        "Vote",
    )
    return votes.select(
        encode_utf8(to_json(record)).alias("payload"), col(time).alias("publish_time")
    )
