"""Schemas of the tables and topics that the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def required(**columns: DataType) -> list[StructField]:
    """Build non-nullable schema fields."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    """Build nullable schema fields."""
    return [
        StructField(name, data_type, nullable=True)
        for name, data_type in columns.items()
    ]


def quarantine_schema(input_schema: StructType) -> StructType:
    """Build a quarantine table schema: the input fields made nullable, plus a rejection reason."""
    return StructType(input_schema.toNullable().fields + required(reason=STRING))


# One delivery from a topic. A null payload marks a heartbeat, which carries only a timestamp. The
# last two columns are message attributes set by vote producers.
MESSAGE_SCHEMA = StructType(
    optional(message_id=LONG, payload=BINARY)
    + required(publish_time=TIMESTAMP)
    + optional(delivered_at=TIMESTAMP, publisher_id=LONG, run_id=LONG)
)

TEXT_FILE_SCHEMA = StructType(
    required(file_id=LONG, path=STRING)
    + optional(collection=STRING)
    + required(landed_at=TIMESTAMP)
)
TEXT_LINE_SCHEMA = StructType(required(file_id=LONG, line_no=LONG, value=STRING))
DOCUMENT_SCHEMA = StructType(required(doc_id=LONG) + optional(text=STRING))
EVENT_SCHEMA = StructType(required(event_id=LONG))
RESPONSE_SCHEMA = StructType(
    required(response_id=LONG, fetched_at=TIMESTAMP)
    + optional(status_code=INT, body=STRING)
)
CANDIDATE_SCHEMA = StructType(required(candidate=STRING, weight=DOUBLE))
FEED_LINE_SCHEMA = StructType(
    required(line_id=LONG, connection_id=LONG, received_at=TIMESTAMP, value=STRING)
)
TRACK_TERM_SCHEMA = StructType(
    required(term_id=LONG, subscriber=STRING) + optional(term=STRING)
)
