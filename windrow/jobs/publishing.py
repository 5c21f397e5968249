"""Jobs that write to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.loads import STAGING_DIR, Load
from windrow.operators.records import payload_route
from windrow.operators.reuse import materialize
from windrow.operators.titles import validate_responses, title_messages
from windrow.operators.votes import to_messages
from windrow.schemas import RESPONSE_SCHEMA
from windrow.sources.topics import Topic, open_topic
from windrow.storage import ScratchDirectory
from windrow.streaming.job import StreamJob
from windrow.streaming.options import DEFAULT_OPTIONS, StreamOptions


def titles_to_topic(
    spark: SparkSession,
    input_path: str,
    output_topic: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Publish the title of each logged service response. Responses without one are quarantined."""

    def publish_batch(titles_df: DataFrame, load: Load) -> None:
        topic.publish(title_messages(titles_df), load)

    topic = open_topic(spark, output_topic)
    topic.create()
    job = StreamJob(spark, "titles", [input_path], topic, options)
    responses_df = job.screen(
        validate_responses(job.rows(input_path, RESPONSE_SCHEMA)), RESPONSE_SCHEMA
    )
    return job.write(
        responses_df, publish_batch, ["response_id", "fetched_at", "title"]
    )


def publish_votes(votes: DataFrame, output_topic: str, load: Load) -> Topic:
    """Republish vote table rows in the producers' format, with their original publish times."""
    topic = open_topic(votes.sparkSession, output_topic)
    topic.publish(to_messages(votes), load)
    return topic


def split_shared_topic(
    spark: SparkSession,
    input_topic: str,
    vote_topic: str,
    title_topic: str,
    dead_letter_topic: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Route messages from a topic shared by several producers, based only on their payload.

    JSON objects go to the vote topic and other text to the title topic. Empty and undecodable
    payloads go to the dead-letter topic, and heartbeats are dropped. Messages are not modified.
    """
    addresses = {"votes": vote_topic, "titles": title_topic, "dead": dead_letter_topic}
    topics = {route: open_topic(spark, address) for route, address in addresses.items()}

    def publish_batch(batch_df: DataFrame, load: Load) -> None:
        # Materialize to files, which are read in splits. Caching would store each task's entire
        # partition as one uncompressed block.
        with ScratchDirectory(job.checkpoint / STAGING_DIR) as scratch_dir:
            routed_df = materialize(batch_df, str(scratch_dir / "rows"))
            for route, topic in topics.items():
                topic.publish(routed_df.filter(col("route") == route), load)

    for topic in topics.values():
        topic.create()
    job = StreamJob(spark, "split", [input_topic], topics["dead"], options)
    return job.write(
        job.messages(input_topic).withColumn("route", payload_route()), publish_batch
    )
