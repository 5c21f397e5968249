"""Read Parquet and text files in batch or streaming mode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.storage import Location

# Session config key: the number of partitions to split Parquet input into before parsing.
INPUT_PARTITIONS = "spark.windrow.inputPartitions"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows from a file, a glob, or a directory and its subdirectories."""
    location = Location(spark, path)
    if location.is_file():
        # Spark can stream a single file only if its path is a glob.
        path = f"{location.parent}/{{{location.name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup="true", **(options or {})).load(path)


def repartition_input(df: DataFrame) -> DataFrame:
    """Repartition the input if the session sets `INPUT_PARTITIONS`, otherwise return it unchanged.

    Each row group is read by a single task, so this only helps inputs with fewer row groups than
    cores, and it costs a shuffle of the raw rows.
    """
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
