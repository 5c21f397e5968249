"""Aggregate rows by time window. In streaming, each window is emitted once, when it closes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from windrow.functions.hashing import hash_bucket
from windrow.functions.times import Tumbling


def aggregate_by_window(
    df: DataFrame,
    window: Tumbling,
    keys: Sequence[str],
    *aggregates: Column,
    time: str = "publish_time",
) -> DataFrame:
    """Return `window_start`, the keys and the aggregates for each window and key that has rows."""
    if not df.isStreaming:
        return df.groupBy(window.start(time).alias("window_start"), *keys).agg(
            *aggregates
        )
    grouped = df.groupBy(window.bounds(time), *keys).agg(*aggregates)
    return grouped.select(
        col("window.start").alias("window_start"), *grouped.columns[1:]
    )


def count_by_window(
    df: DataFrame, window: Tumbling, *keys: str, time: str = "publish_time"
) -> DataFrame:
    """Return the row `count` for each window and key."""
    return aggregate_by_window(df, window, keys, count("*").alias("count"), time=time)


def count_by_sliding_window(
    df: DataFrame,
    step: Tumbling,
    num_steps: int,
    *keys: str,
    time: str = "publish_time",
) -> DataFrame:
    """Return the row `count` per key in windows that span `num_steps` steps and slide by `step`.

    Rows are pre-aggregated per step, so only the counts are replicated across overlapping windows.
    """
    step_counts = df.groupBy(step.bounds(time), *keys).count()
    length = step.seconds * num_steps
    slide = step.seconds
    offset = step.offset % step.seconds
    sliding = F.window(
        "window", f"{length} seconds", f"{slide} seconds", f"{offset} seconds"
    )
    return (
        step_counts.groupBy(sliding, *keys)
        .agg(F.sum("count").alias("count"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *keys,
            "count",
        )
    )


def with_window_end(df: DataFrame, window: Tumbling) -> DataFrame:
    """Add `window_end` to rows that have a `window_start`."""
    return df.withColumn("window_end", window.end("window_start"))


def with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign rows evenly to a `shard` from 0 to `num_shards - 1` by hashing all columns."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    return df.withColumn("shard", hash_bucket(num_shards, *df.columns))
