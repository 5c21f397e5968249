"""Read recorded inputs, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.sources.files import repartition_input

TABLE_SCHEMAS = {
    "candidates": schemas.CANDIDATE_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
    "events": schemas.EVENT_SCHEMA,
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "text_files": schemas.TEXT_FILE_SCHEMA,
    "text_lines": schemas.TEXT_LINE_SCHEMA,
    "title_messages": schemas.MESSAGE_SCHEMA,
    "title_responses": schemas.RESPONSE_SCHEMA,
    "track_terms": schemas.TRACK_TERM_SCHEMA,
    "vote_messages": schemas.MESSAGE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which streaming jobs can also use as their input."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table for text parsing, repartitioning it if configured in the session."""
    return repartition_input(read_table(spark, data_dir, table_name))
