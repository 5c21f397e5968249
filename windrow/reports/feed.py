"""Reports on the lines received from the post feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    max_by,
    struct,
    unix_micros,
    when,
)

from windrow.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from windrow.operators.graphs import find_roots
from windrow.operators.joins import lookup_join
from windrow.operators.matching import TermMatcher, usable_terms
from windrow.operators.ordered import with_running_aggregates
from windrow.operators.posts import parse_feed, post_lines

# A connection that is idle for at least this long is considered stalled.
STALL_SECONDS = 90

# Maps each output column to the kind of line it counts.
_LINE_KINDS = {
    "keep_alives": "keep_alive",
    "posts": "post",
    "notices": "notice",
    "malformed": "malformed",
}


def route_to_subscribers(lines: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Match post lines to subscribers by tracked term and count the matching `terms` per pair."""
    subscriptions = usable_terms(track_terms.select("subscriber", "term"))
    posts = post_lines(lines).select("line_id", "post_id", "text")
    return (
        lookup_join(TermMatcher(subscriptions).match(posts), subscriptions, "term")
        .groupBy("line_id", "subscriber", "post_id")
        .agg(count("*").alias("terms"))
    )


def connection_health(
    lines: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Report line counts by kind, the number of `stalls` and the longest idle gap per connection."""
    counts_by_timestamp = (
        parse_feed(lines)
        .groupBy("connection_id", unix_micros("received_at").alias("micros"))
        .agg(
            *[
                count_if(col("kind") == kind).alias(name)
                for name, kind in _LINE_KINDS.items()
            ]
        )
    )
    with_previous = with_running_aggregates(
        counts_by_timestamp,
        F.max,
        ["micros"],
        position=col("micros"),
        blocks=[10 * MICROS_PER_SECOND, SECONDS_PER_DAY],
        keys=["connection_id"],
    )
    gap = col("micros") - col("micros_before")
    same_timestamp_gap = when(sum(map(col, _LINE_KINDS)) > 1, 0)
    return with_previous.groupBy("connection_id").agg(
        *[F.sum(name).alias(name) for name in _LINE_KINDS],
        count_if(gap >= stall_seconds * MICROS_PER_SECOND).alias("stalls"),
        F.max(greatest(gap, same_timestamp_gap)).alias("longest_gap_us"),
    )


def reply_threads(lines: DataFrame) -> DataFrame:
    """Resolve each post's `root_id` and `depth` in its reply thread.

    A post's parent is taken from its latest line. The root may be a post that the feed never
    delivered. Both columns are null if the reply chain contains a cycle.
    """
    parents = (
        post_lines(lines)
        .groupBy(col("post_id").alias("node"))
        .agg(max_by("reply_to", struct("received_at", "line_id")).alias("parent"))
    )
    return find_roots(parents).toDF("post_id", "root_id", "depth")
