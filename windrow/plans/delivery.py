"""Queries on message timing and volume in the recorded topics, independent of message content."""

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import Tumbling
from windrow.jobs import publishing, votes
from windrow.models.forecast import forecast_volume
from windrow.reports import delivery
from windrow.session import new_work_dir
from windrow.sources.recorded import read_for_parsing, read_table, table_path
from windrow.sources.topics import open_topic


def vote_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume for 30-second, 2.05-minute and offset 7-minute tumbling windows."""
    windows = [
        Tumbling.of_minutes(0.5),
        Tumbling.of_minutes(2.05),
        Tumbling.of_minutes(7, offset=45),
    ]
    return delivery.window_sizes(_read_vote_messages(spark, data_dir), windows)


def window_file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows whose file would be overwritten if file names used only the time of day."""
    return delivery.find_label_collisions(_read_vote_messages(spark, data_dir))


def vote_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vote table against a streaming file archive, per window."""
    return delivery.reconcile_archive(
        read_for_parsing(spark, data_dir, "vote_messages")
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be dropped under each of five allowed-lateness thresholds."""
    return delivery.count_late_drops(
        _read_vote_messages(spark, data_dir), [0, 30, 120, 600, 1800]
    )


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail publish-to-delivery latency per topic and window."""
    titles_df = read_table(spark, data_dir, "title_messages")
    return delivery.lag_quantiles(
        {"titles": titles_df, "votes": _read_vote_messages(spark, data_dir)}
    )


def vote_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 messages per window for manual review."""
    return delivery.sample_for_audit(
        _read_vote_messages(spark, data_dir), size=20, seed=42
    )


def vote_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's predicted and actual message count for the next window."""
    return forecast_volume(_read_vote_messages(spark, data_dir))


def publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's messages to show when it was active or idle."""
    topic = table_path(data_dir, "vote_messages")
    output_path = new_work_dir(spark, "sessions")
    return votes.publisher_sessions(spark, topic, output_path).drain().output.read()


def shared_topic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both recorded topics as one stream, split it, and report volume per route and window."""
    shared_topic = table_path(data_dir, "{title_messages,vote_messages}")
    routes = {
        route: new_work_dir(spark, f"{route}_topic")
        for route in ("votes", "titles", "dead")
    }
    publishing.split_shared_topic(spark, shared_topic, *routes.values()).catch_up()
    messages_by_route = {
        route: open_topic(spark, address).read() for route, address in routes.items()
    }
    volume_df = delivery.topic_volume(messages_by_route).withColumnRenamed(
        "topic", "route"
    )
    return volume_df.select("route", "window_start", "messages", "payload_bytes")


def _read_vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vote_messages")
