"""Extract article titles from the logged responses of a random-article API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from windrow.functions.json import extract_path, is_object
from windrow.functions.text import encode_utf8
from windrow.operators.reuse import with_column_computed_once

# JSON path to the title in the response body.
TITLE_PATH = "$.query.random[0].title"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the extracted `title`, or a rejection `reason`: `no_body`, `not_json` or `no_title`."""
    body = col("body")
    reason = (
        when(col("title").isNotNull(), None)
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_object(body), "no_title")
        .otherwise("not_json")
    )
    parsed = with_column_computed_once(
        responses, "title", extract_path(body, TITLE_PATH)
    )
    return parsed.withColumn("reason", reason)


def title_messages(validated: DataFrame) -> DataFrame:
    """Convert validated responses with a title to messages, using fetch time as publish time."""
    return validated.filter(col("title").isNotNull()).select(
        col("response_id").alias("message_id"),
        encode_utf8(col("title")).alias("payload"),
        col("fetched_at").alias("publish_time"),
    )
