"""Tumbling and session windows, and conversions between timestamps, UTC times and strings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    pmod,
    rpad,
    session_window,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Tumbling:
    """Contiguous, non-overlapping windows of `seconds`, aligned to the epoch plus `offset` seconds.

    The start is inclusive and the end is exclusive.
    """

    seconds: int
    offset: int = 0

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError("A window must last at least one second")

    @classmethod
    def of_minutes(cls, minutes: float, offset: int = 0) -> Tumbling:
        """Create windows of `minutes`, truncated (not rounded) to whole seconds: 2.05 gives 122."""
        return cls(int(minutes * 60), offset)

    def start(self, timestamp: Column | str) -> Column:
        """Return the start of the window containing `timestamp`."""
        micros = unix_micros(timestamp)
        micros_since_origin = micros - self.offset * MICROS_PER_SECOND
        return timestamp_micros(
            micros - pmod(micros_since_origin, self.seconds * MICROS_PER_SECOND)
        )

    def end(self, timestamp: Column | str) -> Column:
        """Return the end of the window containing `timestamp`."""
        return add_seconds(self.start(timestamp), self.seconds)

    def bounds(self, timestamp: Column | str) -> Column:
        """Return Spark's window struct, which a stream must group by for windows to close."""
        duration = f"{self.seconds} seconds"
        offset = f"{self.offset % self.seconds} seconds"
        return window(timestamp, duration, startTime=offset)


@dataclass(frozen=True)
class SessionWindow:
    """Session windows with an inactivity gap of `seconds`."""

    seconds: int

    def end(self, timestamp: Column | str) -> Column:
        """Return the end of the session, assuming no row follows `timestamp`."""
        return add_seconds(timestamp, self.seconds)

    def bounds(self, timestamp: Column | str) -> Column:
        """Return Spark's session window struct for `timestamp`."""
        return session_window(timestamp, f"{self.seconds} seconds")


# The default windows for counting words and for grouping records.
WORD_WINDOW = Tumbling(120)
RECORD_WINDOW_MINUTES = 0.5
RECORD_WINDOW = Tumbling.of_minutes(RECORD_WINDOW_MINUTES)

QUARTER_HOUR = Tumbling(900)
HOUR = Tumbling(3600)
UTC_DAY = Tumbling(SECONDS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of `seconds` to `timestamp`."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to microseconds; null if out of range."""
    micros = seconds.try_cast("decimal(19, 6)") * MICROS_PER_SECOND
    return timestamp_micros(micros.try_cast("long"))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a datetime, dropping any time zone."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as `timestamp_ntz`."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def format_timestamp_ntz(timestamp_ntz: Column, decimals: int = 0) -> Column:
    """A clock reading like `2024-01-31 23:59:59.120`, its decimals cut and not rounded."""
    # date_format would convert through the session time zone, where this local time may not exist.
    text = timestamp_ntz.cast("string")
    whole_seconds = substring_index(text, ".", 1)
    if decimals == 0:
        return whole_seconds
    fraction = when(text.contains("."), substring_index(text, ".", -1)).otherwise("")
    return concat(whole_seconds, lit("."), rpad(fraction, decimals, "0"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant like `2024-01-01 00:02:00.000000 UTC`. A cast to timestamp reads it back."""
    micros = lpad(
        pmod(unix_micros(timestamp), MICROS_PER_SECOND).cast("string"), 6, "0"
    )
    return concat(
        format_timestamp_ntz(to_utc_ntz(timestamp)), lit("."), micros, lit(" UTC")
    )


def window_label(
    prefix: str, start: Column | str, end: Column | str, shard: Column | None = None
) -> Column:
    """A short label like `output-23:59-00:00`. It repeats every day, so it is no safe file name."""
    formatted_times = [
        substring(format_timestamp_ntz(to_utc_ntz(ts)), -8, 5) for ts in (start, end)
    ]
    return concat_ws("-", lit(prefix), *formatted_times, lit(shard))
