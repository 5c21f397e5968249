"""Reports on the content of the vote topic. Redelivered messages are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    timestamp_diff,
    try_divide,
    unix_seconds,
    when,
)

from windrow.functions.hashing import hash_bucket
from windrow.functions.json import text_members
from windrow.functions.times import (
    MICROS_PER_SECOND,
    RECORD_WINDOW,
    WORD_WINDOW,
    Tumbling,
    to_utc_ntz,
)
from windrow.operators.joins import lookup_join
from windrow.operators.matching import TermMatcher
from windrow.operators.ordered import (
    DAY_BLOCK_SIZES,
    INTEGER_BLOCK_SIZES,
    with_running_aggregates,
    lower_median,
)
from windrow.operators.posts import post_lines
from windrow.operators.records import parse_payload
from windrow.operators.reuse import checkpoint
from windrow.operators.votes import (
    VOTE_FIELDS,
    deduplicate_votes,
    parse_valid_votes,
    count_votes_by_window,
)
from windrow.operators.windows import aggregate_by_window

# Maximum number of candidates to inline in a query plan as an array literal.
NAMES_PER_PAGE = 1000

# Chi-square critical value at p = 0.001 for four candidates (three degrees of freedom).
ANOMALY_THRESHOLD = 16.27

# Time zone offsets are multiples of this many minutes.
ZONE_STEP_MINUTES = 15


def tally_votes(messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `votes` and `share` for each candidate and write-in, with any configured `weight`."""
    zero_counts = candidates.select(
        col("candidate").alias("name"), lit(0).alias("votes"), "weight"
    )
    grouped_votes = deduplicate_votes(messages).groupBy(col("Vote").alias("name"))
    counts = grouped_votes.agg(count("*").alias("votes"))
    total = counts.agg(F.sum("votes")).scalar()
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.sum("votes").alias("votes"), F.max("weight").alias("weight"))
        .select("name", "votes", try_divide("votes", total).alias("share"), "weight")
    )


def running_totals(
    messages: DataFrame, candidates: DataFrame, window: Tumbling = RECORD_WINDOW
) -> DataFrame:
    """Return each candidate's votes, running `total` and `leading` flag per window with votes."""
    names = candidates.select("candidate")
    counts = checkpoint(
        lookup_join(
            count_votes_by_window(messages, window, "candidate"), names, "candidate"
        )
    )
    dense_counts = (
        _cross_join_candidates(counts.select("window_start").distinct(), names)
        .join(counts, ["window_start", "candidate"], "left")
        .fillna(0)
    )
    cumulative = with_running_aggregates(
        dense_counts,
        F.sum,
        ["votes"],
        position=unix_seconds("window_start"),
        blocks=DAY_BLOCK_SIZES,
        keys=["candidate"],
    ).withColumn("total", col("votes") + coalesce("votes_before", lit(0)))
    is_leading = col("total") == F.max("total").over(Window.partitionBy("window_start"))
    return cumulative.select(
        "window_start", "candidate", "votes", "total", is_leading.alias("leading")
    )


def detect_publisher_anomalies(
    messages: DataFrame, candidates: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Run a chi-square test of each publisher's votes against the positive candidate weights."""
    active_candidates = candidates.filter(col("weight") > 0).withColumnRenamed(
        "candidate", "Vote"
    )
    candidate_totals = active_candidates.agg(
        struct(F.sum("weight").alias("weight"), count("*").alias("names"))
    )
    grouped_votes = deduplicate_votes(messages.dropna(subset="publisher_id")).groupBy(
        "publisher_id", "Vote"
    )
    observed = (
        lookup_join(grouped_votes.count(), active_candidates, "Vote")
        .withColumn("votes", F.sum("count").over(Window.partitionBy("publisher_id")))
        .withColumn("ballot", candidate_totals.scalar())
    )
    expected = col("votes") * col("weight") / col("ballot.weight")
    # A candidate with no votes from the publisher adds exactly their expected count to the statistic.
    zero_vote_term = when(
        count("*") < F.max("ballot.names"), col("votes") - F.sum(expected)
    )
    chi_square = F.sum(
        (col("count") - expected) ** 2 / expected
    ) + zero_vote_term.otherwise(0.0)
    return (
        observed.groupBy("publisher_id", "votes")
        .agg(when(chi_square < 1e-9, 0.0).otherwise(chi_square).alias("chi_square"))
        .withColumn("flagged", col("chi_square") > threshold)
    )


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in the sequence numbers of valid votes, from 1 to each producer run's maximum."""
    votes = parse_valid_votes(messages.dropna(subset="run_id")).filter(
        col("Number") >= 1
    )
    sequence_numbers = with_running_aggregates(
        votes.select("run_id", "Number").distinct(),
        F.max,
        ["Number"],
        position=col("Number"),
        blocks=INTEGER_BLOCK_SIZES,
        keys=["run_id"],
    )
    first_missing = coalesce("Number_before", lit(0)) + 1
    return sequence_numbers.filter(first_missing < col("Number")).select(
        "run_id",
        first_missing.alias("first_missing"),
        (col("Number") - 1).alias("last_missing"),
        (col("Number") - first_missing).alias("missing"),
    )


def estimate_clock_offsets(messages: DataFrame) -> DataFrame:
    """Estimate time zone and clock skew per producer run from the median `Date - publish_time`."""
    offset = timestamp_diff("MICROSECOND", to_utc_ntz("publish_time"), "Date").alias(
        "offset"
    )
    offsets = deduplicate_votes(messages.dropna(subset="run_id")).select(
        "run_id", offset
    )
    micros_per_minute = 60 * MICROS_PER_SECOND
    zone_step_us = ZONE_STEP_MINUTES * micros_per_minute
    clock_skew = (
        pmod(col("median") + zone_step_us // 2, zone_step_us) - zone_step_us // 2
    )
    return (
        lower_median(offsets, "run_id", "offset")
        .withColumn("error_us", clock_skew)
        .select(
            "run_id",
            col("count").alias("votes"),
            col("median").alias("median_offset_us"),
            expr(f"(median - error_us) div {micros_per_minute}").alias("zone_minutes"),
            "error_us",
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields and when they were seen. Redeliveries are counted here."""
    payload_fields = parse_payload(text_members)
    return (
        messages.select("publish_time", explode(payload_fields).alias("field", "value"))
        .groupBy("field")
        .agg(
            count("*").alias("records"),
            count_if(col("value").isNull()).alias("nulls"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*VOTE_FIELDS))
    )


def compare_mentions_to_votes(
    messages: DataFrame,
    feed_lines: DataFrame,
    candidates: DataFrame,
    window: Tumbling = WORD_WINDOW,
) -> DataFrame:
    """Count each candidate's `votes` and the distinct posts that mention them, per window."""
    names = candidates.select("candidate", lower("candidate").alias("term"))
    posts = post_lines(feed_lines).select("received_at", "post_id", "text")
    mentions = aggregate_by_window(
        TermMatcher(names).match(posts),
        window,
        ["term"],
        count_distinct("post_id").alias("mentions"),
        time="received_at",
    )
    votes = lookup_join(
        count_votes_by_window(messages, window, "candidate"),
        names.drop("term"),
        "candidate",
    )
    mentions = lookup_join(mentions, names, "term").drop("term")
    return votes.join(mentions, ["window_start", "candidate"], "full").fillna(0)


def _cross_join_candidates(windows: DataFrame, names: DataFrame) -> DataFrame:
    """Cross join windows with candidates: inline a short list, or join a long one by hash bucket."""
    collected_names = [row.candidate for row in names.take(NAMES_PER_PAGE + 1)]
    if len(collected_names) <= NAMES_PER_PAGE:
        return windows.withColumn(
            "candidate", explode(lit(collected_names).cast("array<string>"))
        )
    num_buckets = names.count() // NAMES_PER_PAGE + 1
    replicated_windows = windows.withColumn(
        "page", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    bucketed_names = names.withColumn("page", hash_bucket(num_buckets, "candidate"))
    return lookup_join(replicated_windows, bucketed_names, "page").drop("page")
