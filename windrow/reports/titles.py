"""Reports on the title topic and its upstream service."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    substring_index,
    unix_seconds,
)

from windrow.functions.text import ASCII_WORD_PATTERN, decode_utf8
from windrow.functions.times import (
    WORD_WINDOW,
    Tumbling,
    add_seconds,
    format_timestamp_ntz,
    to_utc_ntz,
)
from windrow.operators.ordered import (
    DAY_BLOCK_SIZES,
    with_running_aggregates,
    top_n_per_group,
)
from windrow.operators.records import payload_encoding_error
from windrow.operators.titles import validate_responses
from windrow.operators.user_code import Summary, combine_per_key
from windrow.operators.windows import aggregate_by_window
from windrow.operators.words import count_message_words


def audit_responses(responses: DataFrame) -> DataFrame:
    """Count responses by HTTP status and outcome (a valid title or the rejection reason).

    Timed-out requests are reported with status 0.
    """
    status = coalesce("status_code", lit(0)).alias("status")
    outcome = coalesce("reason", lit("title")).alias("outcome")
    return (
        validate_responses(responses)
        .groupBy(status, outcome)
        .agg(
            count("*").alias("responses"),
            count_distinct("title").alias("distinct_titles"),
        )
    )


def window_health(messages: DataFrame, window: Tumbling = WORD_WINDOW) -> DataFrame:
    """Report each window's delivery counts by type and the empty windows directly preceding it."""
    window_stats = aggregate_by_window(
        messages,
        window,
        [],
        count("*").alias("deliveries"),
        count_distinct("message_id").alias("messages"),
        count_if(col("payload").isNull()).alias("heartbeats"),
        count(payload_encoding_error()).alias("undecodable"),
        count_if(~decode_utf8(col("payload")).rlike(ASCII_WORD_PATTERN)).alias(
            "wordless"
        ),
    )
    with_epoch = window_stats.withColumn("second", unix_seconds("window_start"))
    with_previous = with_running_aggregates(
        with_epoch, F.max, ["second"], position=col("second"), blocks=DAY_BLOCK_SIZES
    )
    num_empty = expr(f"(second - second_before) div {window.seconds}") - 1
    return with_previous.select(
        *window_stats.columns, coalesce(num_empty, lit(0)).alias("empty_before")
    )


def trending_words(
    messages: DataFrame, window: Tumbling = WORD_WINDOW, limit: int = 10
) -> DataFrame:
    """Return the words in each window with the largest count increase over the previous window."""
    # Explode each count into its own window and the next to avoid a self-join.
    exploded_counts = count_message_words(messages, window).withColumn(
        "ahead", explode(lit([0, 1]))
    )
    window_start = add_seconds("window_start", col("ahead") * window.seconds).alias(
        "window_start"
    )
    previous_count = col("count") * col("ahead")
    paired_counts = exploded_counts.groupBy(window_start, "word").agg(
        F.sum(col("count") - previous_count).alias("count"),
        F.sum(previous_count).alias("previous_count"),
    )
    increase = col("count") - col("previous_count")
    top_words = top_n_per_group(
        paired_counts.filter(increase > 0),
        "window_start",
        limit,
        increase.desc(),
        "word",
    )
    return top_words.select(
        "window_start", "position", "word", "count", "previous_count"
    )


def roll_up_word_counts(window_counts: DataFrame) -> DataFrame:
    """Roll up per-window word counts to UTC hours, UTC days and an all-time total.

    `windows` is the number of windows in the period that contain the word, and `peak` is its
    maximum count in a single window.
    """
    utc_text = format_timestamp_ntz(to_utc_ntz("window_start"))
    periods = create_map(
        lit("hour"),
        substring_index(utc_text, ":", 1),
        lit("day"),
        substring_index(utc_text, " ", 1),
        lit("all"),
        lit("all"),
    )
    return (
        window_counts.select(explode(periods).alias("level", "period"), "word", "count")
        .groupBy("level", "period", "word")
        .agg(
            F.sum("count").alias("count"),
            count("*").alias("windows"),
            F.max("count").alias("peak"),
        )
    )


def combine_window_words(
    messages: DataFrame,
    summary_cols: list[Column],
    combine_fn: Callable[[Summary, Summary], Summary],
    window: Tumbling = WORD_WINDOW,
) -> DataFrame:
    """Aggregate each window's words with a user-defined associative and commutative function.

    `summary_cols` builds the initial summary from a `word` and its `count` in the window.
    """
    summaries = count_message_words(messages, window).select(
        "window_start", *summary_cols
    )
    return combine_per_key(summaries, ["window_start"], combine_fn)
