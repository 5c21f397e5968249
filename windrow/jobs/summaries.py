"""Batch jobs that store compact word sketches, and approximate queries over those sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)
from pyspark.sql.types import StructType

from windrow.functions.times import (
    WORD_WINDOW,
    Tumbling,
    format_timestamp_ntz,
    to_utc_ntz,
    to_utc_date,
)
from windrow.loads import Load
from windrow.operators.sketches import CountMinSketch, build_vocabulary_sketches
from windrow.operators.words import count_words, explode_message_words
from windrow.schemas import BINARY, TIMESTAMP, INT, LONG, required
from windrow.sinks.tables import open_table

COUNTERS_SCHEMA = StructType(required(layer=INT, slot=INT, count=LONG))
VOCABULARY_SKETCHES_SCHEMA = StructType(
    required(window_start=TIMESTAMP, words=LONG, sketch=BINARY)
)

_COUNT_MIN = CountMinSketch()


def summarize_word_counts(lines: DataFrame, summary_table: str, load: Load) -> None:
    """Append a fixed-size count-min sketch of the word counts in `lines` to a table."""
    table = open_table(lines.sparkSession, summary_table, COUNTERS_SCHEMA)
    table.append(_COUNT_MIN.summarize(count_words(lines)), load)


def estimate_word_counts(terms: DataFrame, summary_table: str) -> DataFrame:
    """Estimate the word count of each `term` in all summarized lines, within 0.005% of `total`."""
    summary_df = open_table(terms.sparkSession, summary_table, COUNTERS_SCHEMA).read()
    return _COUNT_MIN.estimate(summary_df, terms)


def summarize_vocabulary(
    messages: DataFrame, summary_table: str, load: Load, window: Tumbling = WORD_WINDOW
) -> None:
    """Append an HLL sketch of each window's words. Late messages can be added in another load."""
    table = open_table(messages.sparkSession, summary_table, VOCABULARY_SKETCHES_SCHEMA)
    table.append(
        build_vocabulary_sketches(explode_message_words(messages), window), load
    )


def estimate_vocabulary(spark: SparkSession, summary_table: str) -> DataFrame:
    """Return exact `words` and estimated `distinct_words` per window, per day and overall."""
    periods = create_map(
        lit("window"),
        format_timestamp_ntz(to_utc_ntz("window_start")),
        lit("day"),
        to_utc_date("window_start").cast("string"),
        lit("all"),
        lit("all"),
    )
    return (
        open_table(spark, summary_table, VOCABULARY_SKETCHES_SCHEMA)
        .read()
        .select(explode(periods).alias("level", "period"), "words", "sketch")
        .groupBy("level", "period")
        .agg(
            F.sum("words").alias("words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
        )
    )
