"""Tokenize text and message payloads, and compute word counts."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from windrow.functions.text import (
    ASCII_WORD_PATTERN,
    UNICODE_WORD_PATTERN,
    decode_utf8,
    extract_words,
)
from windrow.functions.times import WORD_WINDOW, Tumbling, to_utc_date
from windrow.operators.joins import lookup_join
from windrow.operators.windows import count_by_window


def explode_words(
    df: DataFrame,
    *columns: Column | str,
    text: Column | str = "value",
    word: str = UNICODE_WORD_PATTERN
) -> DataFrame:
    """Explode the text into one row per `word` occurrence, keeping the given `columns`."""
    return df.select(*columns, explode(extract_words(text, word)).alias("word"))


def count_words(df: DataFrame, *keys: str, text: Column | str = "value") -> DataFrame:
    """Return the `count` of each `word`, grouped by `keys`."""
    return explode_words(df, *keys, text=text).groupBy(*keys, "word").count()


def explode_message_words(messages: DataFrame) -> DataFrame:
    """Explode payloads into one row per ASCII `word` with `publish_time`. Skip invalid UTF-8."""
    text = decode_utf8(col("payload"))
    return explode_words(messages, "publish_time", text=text, word=ASCII_WORD_PATTERN)


def count_message_words(
    messages: DataFrame, window: Tumbling = WORD_WINDOW
) -> DataFrame:
    """Return the `count` of each payload `word` per publish-time window."""
    return count_by_window(explode_message_words(messages), window, "word")


def list_landing_days(files: DataFrame) -> list[date]:
    """Return the distinct UTC dates on which files landed, in ascending order."""
    return sorted(
        row[0] for row in files.select(to_utc_date("landed_at")).distinct().collect()
    )


def with_landing_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add the UTC `day` on which each line's file landed, dropping lines with no matching file."""
    return lookup_join(
        lines, files.select("file_id", to_utc_date("landed_at").alias("day")), "file_id"
    )


def get_run_timestamp(override: datetime | None = None) -> datetime:
    """Return the timestamp for all rows of a run: `override` or UTC now, truncated to seconds."""
    timestamp = override or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC)
    return timestamp.replace(microsecond=0, tzinfo=None)
