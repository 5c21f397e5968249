"""Reports on message publish and delivery times, for tuning window sizes and allowed lateness.

These reports count every delivery, including redeliveries.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from windrow.functions.times import (
    QUARTER_HOUR,
    RECORD_WINDOW,
    WORD_WINDOW,
    Tumbling,
    format_utc_timestamp,
    window_label,
)
from windrow.operators.joins import lookup_join
from windrow.operators.ordered import DAY_BLOCK_SIZES, with_running_aggregates
from windrow.operators.records import has_payload
from windrow.operators.reuse import materialize
from windrow.operators.sampling import sample_per_group
from windrow.operators.votes import validate_votes
from windrow.operators.windows import aggregate_by_window

_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def topic_volume(
    topics: Mapping[str, DataFrame], window: Tumbling = WORD_WINDOW
) -> DataFrame:
    """Count `messages` with a payload and sum their `payload_bytes` per topic and window."""
    return _aggregate_volume(_union_topics(topics), window, ["topic"])


def window_sizes(messages: DataFrame, windows: Sequence[Tumbling]) -> DataFrame:
    """Compute message counts and payload bytes per window for several window configurations.

    Messages are scanned once and pre-aggregated into the largest slices that align with every
    window boundary.
    """
    slice_window = Tumbling(
        math.gcd(*(seconds for w in windows for seconds in (w.seconds, w.offset)))
    )
    window_structs = [
        struct(
            lit(window.seconds).alias("window_seconds"),
            window.start("window_start").alias("window_start"),
            window.end("window_start").alias("window_end"),
        )
        for window in dict.fromkeys(windows)
    ]
    return (
        _aggregate_volume(messages, slice_window, [])
        .select(inline(array(*window_structs)), "messages", "payload_bytes")
        .groupBy("window_seconds", "window_start", "window_end")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def find_label_collisions(
    messages: DataFrame, prefix: str = "output", window: Tumbling = RECORD_WINDOW
) -> DataFrame:
    """Return each window's time-of-day label and flag whether a later window reuses it."""
    windows = _aggregate_volume(messages, window, []).select(
        "window_start",
        window_label(prefix, "window_start", window.end("window_start")).alias("label"),
        format_utc_timestamp("window_start").alias("start_text"),
        "messages",
    )
    latest_start = F.max("window_start").over(Window.partitionBy("label"))
    return windows.withColumn("overwritten", col("window_start") < latest_start)


def lag_quantiles(
    topics: Mapping[str, DataFrame], window: Tumbling = WORD_WINDOW
) -> DataFrame:
    """Compute approximate quantiles and the maximum of publish-to-delivery lag, in microseconds."""
    lag = unix_micros("delivered_at") - unix_micros("publish_time")
    quantiles = percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return aggregate_by_window(
        _union_topics(topics),
        window,
        ["topic"],
        count("*").alias("deliveries"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        F.max(lag).alias("max_us"),
    ).select("topic", "window_start", "deliveries", *_QUANTILES, "max_us")


def sample_for_audit(
    messages: DataFrame, size: int, seed: int, window: Tumbling = RECORD_WINDOW
) -> DataFrame:
    """Sample message IDs deterministically per window; redeliveries do not bias the sample."""
    windowed_messages = messages.filter(has_payload()).withColumn(
        "window_start", window.start("publish_time")
    )
    return sample_per_group(windowed_messages, "window_start", "message_id", size, seed)


def reconcile_archive(
    messages: DataFrame,
    window: Tumbling = RECORD_WINDOW,
    batch_window: Tumbling = QUARTER_HOUR,
) -> DataFrame:
    """Reconcile per-window row counts of the vote table and an archive with no allowed lateness.

    Only the table keeps late votes (`only_table`), and only the archive keeps records that are not
    valid votes (`only_archive`). The archive job gets one batch per `batch_window` of delivery time.
    """
    is_vote = has_payload() & col("reason").isNull()
    is_invalid_record = ~col("reason").isin("bad_utf8", "not_object")
    window_batch_stats = materialize(
        aggregate_by_window(
            validate_votes(messages).withColumn(
                "batch", unix_seconds(batch_window.start("delivered_at"))
            ),
            window,
            ["batch"],
            count_if(is_vote).alias("votes"),
            count_if(is_invalid_record).alias("invalid"),
            F.max("publish_time").alias("newest"),
        )
    )
    batches = window_batch_stats.groupBy("batch").agg(F.max("newest").alias("newest"))
    watermarks = with_running_aggregates(
        batches, F.max, ["newest"], position=col("batch"), blocks=DAY_BLOCK_SIZES
    )
    on_time = when(window.end("window_start") <= col("newest_before"), 0).otherwise(1)
    return (
        lookup_join(
            window_batch_stats, watermarks.select("batch", "newest_before"), "batch"
        )
        .groupBy("window_start")
        .agg(
            F.sum("votes").alias("table_rows"),
            F.sum(on_time * (col("votes") + col("invalid"))).alias("archive_rows"),
            F.sum((1 - on_time) * col("votes")).alias("only_table"),
            F.sum(on_time * col("invalid")).alias("only_archive"),
        )
        .filter(col("table_rows") + col("archive_rows") > 0)
    )


def count_late_drops(
    messages: DataFrame,
    lateness_values: Sequence[int],
    window: Tumbling = RECORD_WINDOW,
) -> DataFrame:
    """Count dropped deliveries and affected windows for each allowed lateness, given in seconds.

    A delivery is dropped if a strictly earlier delivery has a publish time at or after the window
    end plus the allowed lateness. This gives one close time per window and avoids sorting deliveries.
    """
    close_times = materialize(_window_close_times(messages, lateness_values, window))
    lateness_cols = close_times.drop("window_start").columns
    deliveries = messages.select(
        window.start("publish_time").alias("window_start"), "delivered_at"
    )
    drop_counts = [
        count_if(col("delivered_at") > col(name)).alias(name) for name in lateness_cols
    ]
    window_stats = (
        lookup_join(deliveries, close_times, "window_start")
        .groupBy("window_start")
        .agg(count("*").alias("deliveries"), *drop_counts)
    )
    metric_structs = [
        struct(
            lit(lateness).alias("lateness_seconds"),
            coalesce(F.sum(dropped_col), lit(0)).alias("dropped"),
            try_divide(F.sum(dropped_col), F.sum("deliveries")).alias("dropped_share"),
            count_if(col(dropped_col) > 0).alias("windows_hit"),
        )
        for lateness, dropped_col in zip(lateness_values, lateness_cols)
    ]
    return window_stats.agg(array(*metric_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def _window_close_times(
    messages: DataFrame, lateness_values: Sequence[int], window: Tumbling
) -> DataFrame:
    """Return the delivery time at which each window closes, with one column per allowed lateness."""
    slice_window = Tumbling(math.gcd(window.seconds, window.offset, *lateness_values))
    slices = aggregate_by_window(
        messages, slice_window, [], F.min("delivered_at").alias("came")
    )

    # Build a publish-time timeline of slices (with their first delivery) and window deadlines.
    window_end = unix_seconds(window.end("window_start"))
    time_points = array(
        unix_seconds("window_start"),
        *[window_end + lateness for lateness in lateness_values],
    )
    timeline = (
        slices.select("came", posexplode(time_points).alias("point", "second"))
        .groupBy("second")
        .agg(F.min(when(col("point") == 0, col("came"))).alias("came"))
    )

    # A window closes on the first delivery whose publish time is at or after its deadline.
    suffix_min = with_running_aggregates(
        timeline, F.min, ["came"], position=-col("second"), blocks=DAY_BLOCK_SIZES
    )
    close_time = least("came", "came_before").alias("passed")
    window_starts = array(
        *[col("second") - lateness - window.seconds for lateness in lateness_values]
    )
    return (
        suffix_min.select(
            close_time, posexplode(window_starts).alias("choice", "start")
        )
        .groupBy(timestamp_seconds("start").alias("window_start"))
        .pivot("choice", list(range(len(lateness_values))))
        .agg(F.min("passed"))
    )


def _union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    topic_dfs = [
        messages.withColumn("topic", lit(name)) for name, messages in topics.items()
    ]
    return reduce(DataFrame.unionByName, topic_dfs)


def _aggregate_volume(
    messages: DataFrame, window: Tumbling, keys: Sequence[str]
) -> DataFrame:
    return aggregate_by_window(
        messages.filter(has_payload()),
        window,
        keys,
        count("*").alias("messages"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
