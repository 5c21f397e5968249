"""Corpus-level vocabulary reports over text lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    when,
)

from windrow.functions.text import ASCII_WORD_PATTERN, extract_words
from windrow.operators.graphs import page_rank
from windrow.operators.ordered import INTEGER_BLOCK_SIZES, with_running_aggregates
from windrow.operators.user_code import map_text
from windrow.operators.words import count_words, list_landing_days, with_landing_day


def top_words(lines: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent words with `position` and `share`, breaking ties by code point."""
    counts = count_words(lines)
    sort_order = [desc("count"), asc("word")]
    total = counts.agg(F.sum("count")).scalar()
    return (
        counts.orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            "word",
            "count",
            (col("count") / total).alias("share"),
        )
    )


def frequency_spectrum(lines: DataFrame) -> DataFrame:
    """Count words occurring exactly and at least `count` times, with cumulative text coverage."""
    histogram = count_words(lines).groupBy("count").agg(count("*").alias("words"))
    cumulative = with_running_aggregates(
        histogram.withColumn("occurrences", col("count") * col("words")),
        F.sum,
        ["words", "occurrences"],
        position=-col("count"),
        blocks=INTEGER_BLOCK_SIZES[:1],
    )
    cumulative_occurrences = col("occurrences") + coalesce("occurrences_before", lit(0))
    return cumulative.select(
        "count",
        "words",
        (col("words") + coalesce("words_before", lit(0))).alias("words_at_least"),
        (cumulative_occurrences / col("occurrences_overall")).alias("coverage"),
    )


def compare_tokenizers(lines: DataFrame) -> DataFrame:
    """Find words whose counts differ between the Unicode (file) and ASCII (message) tokenizers.

    Every ASCII token is contained in one Unicode token, so the text is tokenized once and only its
    distinct words are tokenized again.
    """
    word_and_ascii_tokens = concat(
        array("word"), extract_words("word", ASCII_WORD_PATTERN)
    )
    tokens = count_words(lines).select(
        "count", posexplode(word_and_ascii_tokens).alias("at", "word")
    )
    unicode_count = when(col("at") == 0, col("count")).otherwise(0)
    ascii_count = col("count") - unicode_count
    return (
        tokens.groupBy("word")
        .agg(
            F.sum(unicode_count).alias("unicode_count"),
            F.sum(ascii_count).alias("ascii_count"),
        )
        .filter(col("unicode_count") != col("ascii_count"))
    )


def daily_word_count_changes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each landing day's word counts with those of the previous landing day."""
    landing_days = lit(list_landing_days(files)).cast("array<date>")
    next_day = get(landing_days, array_position(landing_days, col("day")).cast("int"))
    counts = count_words(with_landing_day(lines, files), "day")
    # Explode each count into its own landing day and the next to avoid a self-join.
    exploded_counts = counts.select(
        "word", "count", posexplode(array("day", next_day)).alias("days_later", "day")
    )
    previous_count = col("count") * col("days_later")
    current_count = col("count") - previous_count
    before = col("count_before")
    after = col("count_after")
    status = (
        when(before == 0, "new")
        .when(after == 0, "gone")
        .when(after > before, "up")
        .when(after < before, "down")
        .otherwise("same")
    )
    return (
        exploded_counts.filter(col("day") > get(landing_days, 0))
        .groupBy("day", "word")
        .agg(
            F.sum(previous_count).alias("count_before"),
            F.sum(current_count).alias("count_after"),
        )
        .withColumn("status", status)
    )


def count_by_word_key(lines: DataFrame, key_fn: Callable[[str], str]) -> DataFrame:
    """Count occurrences and distinct `spellings`, grouping words by a user-defined key function.

    `key_fn` is called once per distinct word, not once per occurrence.
    """
    return (
        count_words(lines)
        .groupBy(map_text("word", key_fn).alias("word_key"))
        .agg(F.sum("count").alias("count"), count("*").alias("spellings"))
    )


def rank_words(
    lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each word's PageRank `score` in the bigram graph; bigrams do not span lines."""
    words = col("words")
    bigrams = arrays_zip(words, F.slice(words, 2, size(words)))
    edges = (
        lines.select(extract_words("value").alias("words"))
        .select(inline(bigrams).alias("source", "target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "word")
