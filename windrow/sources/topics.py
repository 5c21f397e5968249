"""Message topics backed by a Parquet directory or by Kafka.

Both return rows matching `schemas.MESSAGE_SCHEMA`. Publishing requires only `payload` and
`publish_time`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from windrow.loads import Load, commit_load
from windrow.operators.conform import conform_to_schema
from windrow.schemas import MESSAGE_SCHEMA
from windrow.sources.files import repartition_input, stream_files
from windrow.storage import Location

KAFKA_SCHEME = "kafka://"

# Message columns sent as Kafka headers.
_HEADERS = ("message_id", "publisher_id", "run_id")
_OFFSET_BITS = 48


class FolderTopic:
    """A topic backed by a directory of message files. Supports any number of producers."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = address
        self.location = Location(spark, address)

    def create(self) -> None:
        """Create the topic if it is missing, so consumers can start before the first message."""
        self.location.make_folder()

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream messages as they arrive, starting from the earliest."""
        return repartition_input(
            stream_files(self.spark, self.address, MESSAGE_SCHEMA, options=options)
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.address, recursiveFileLookup=True
        )

    def publish(self, messages_df: DataFrame, load: Load) -> None:
        """Publish a batch of messages. Idempotent per load."""
        commit_load(
            conform_to_schema(messages_df, MESSAGE_SCHEMA),
            self.location.with_atomic_renames(),
            load,
        )


class KafkaTopic:
    """`kafka://host:port,host:port/topic`. Needs the spark-sql-kafka package in the session."""

    location = None

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = address
        servers, _, self.name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not self.name:
            raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address}")
        self._servers = {"kafka.bootstrap.servers": servers}
        self._subscription = self._servers | {
            "subscribe": self.name,
            "includeHeaders": "true",
            "startingOffsets": "earliest",
        }

    def create(self) -> None:
        """No-op: Kafka topics are created on the broker."""

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream messages as they are published, starting from the earliest offsets."""
        reader_options = self._subscription | dict(options or {})
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **reader_options)
        )

    def read(self) -> DataFrame:
        """Read all messages currently retained in the topic."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription)
        )

    def publish(self, messages_df: DataFrame, load: Load) -> None:
        """Publish a batch with at-least-once semantics: retrying a load redelivers its messages."""
        to_kafka_records(messages_df).write.save(
            format="kafka", topic=self.name, **self._servers
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at a `kafka://` address or a file system path."""
    return (KafkaTopic if address.startswith(KAFKA_SCHEME) else FolderTopic)(
        spark, address
    )


def normalize_address(spark: SparkSession, address: str) -> str:
    """Normalize a path to its fully qualified URI. Kafka addresses are returned unchanged."""
    return (
        address if address.startswith(KAFKA_SCHEME) else str(Location(spark, address))
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink, which needs a header for publish time."""
    header_values = {name: col(name) for name in _HEADERS}
    header_values["publish_us"] = unix_micros("publish_time")
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return conform_to_schema(messages_df, MESSAGE_SCHEMA).select(
        col("payload").alias("value"),
        F.filter(array(*headers), lambda header: header["value"].isNotNull()).alias(
            "headers"
        ),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Missing ID and time headers use broker metadata."""
    fallback_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records_df.select(
        coalesce(_extract_header("message_id"), fallback_id).alias("message_id"),
        col("value").alias("payload"),
        coalesce(timestamp_micros(_extract_header("publish_us")), "timestamp").alias(
            "publish_time"
        ),
        current_timestamp().alias("delivered_at"),
        _extract_header("publisher_id").alias("publisher_id"),
        _extract_header("run_id").alias("run_id"),
    )


def _extract_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return (
        try_element_at(matching_headers, lit(-1))["value"]
        .cast("string")
        .try_cast("long")
    )
