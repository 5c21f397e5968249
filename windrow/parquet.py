"""Shared helpers for all Parquet writes in the library."""

from pyspark.sql import DataFrame

from windrow.session import scoped_settings

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A row group (up to 128 MB by default) is read by one task, so smaller ones improve parallelism.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 * 2**20)}


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame as Parquet to a directory that must not already exist."""
    with scoped_settings(df.sparkSession, _WRITE_CONF):
        df.write.parquet(path, partitionBy=list(partition_by) or None)


def write_splittable_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet with small row groups so costly downstream work can be split across tasks."""
    with scoped_settings(df.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        write_parquet(df, path, *partition_by)
