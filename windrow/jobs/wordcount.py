"""Batch jobs that count words in text files and write the results."""

import hashlib
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from windrow.functions.text import format_count
from windrow.functions.times import timestamp_ntz_literal
from windrow.loads import STAGING_DIR, Load
from windrow.operators.reuse import materialize
from windrow.operators.words import count_words, get_run_timestamp
from windrow.reports.files import build_inverted_index
from windrow.schemas import TIMESTAMP_NTZ, DATE, LONG, STRING, required
from windrow.sinks.keyed import KeyedTable
from windrow.sinks.tables import Table, open_table
from windrow.sources.text import read_lines
from windrow.storage import Location, ScratchDirectory, move_all

RUN_COUNTS_SCHEMA = StructType(
    required(date=TIMESTAMP_NTZ, word_name=STRING, count=LONG)
)
WORD_TOTALS_SCHEMA = StructType(
    required(word=STRING, count=LONG, files=LONG, first_day=DATE, last_day=DATE)
)


def wordcount_to_text(
    spark: SparkSession, input_path: str, output_path: str, replace: bool = False
) -> None:
    """Count words in text files and write one `word: count` line per word to a directory.

    Raises `FileExistsError` if the directory holds a previous run's output, unless `replace` is
    set. In that case the old files are moved to `<output_path>_replaced` once the new counts are
    complete. Unrelated files are left untouched. Rerun with `replace` to recover from an
    interrupted run.
    """
    output = Location(spark, output_path)
    previous_files = [
        file
        for marker in output.glob("_runs/*")
        for file in output.glob(f"{marker.name}-*.txt")
    ]
    if previous_files and not replace:
        raise FileExistsError(f"The output {output} already exists; ask to replace it")
    counts = count_words(read_lines(spark, input_path))
    with ScratchDirectory(output / STAGING_DIR) as scratch:
        counts.select(format_count("word", "count")).write.text(str(scratch / "lines"))
        run_id = f"counts-{scratch.name}"
        part_files = scratch.glob("lines/part-*")
        (output / "_runs" / run_id).make_folder()
        if previous_files:
            backup_dir = (output.parent / f"{output.name}_replaced").make_folder()
            move_all((file, backup_dir / file.name) for file in previous_files)
        move_all(
            (part, output / f"{run_id}-{i:05d}.txt")
            for i, part in enumerate(part_files)
        )


def wordcount_to_table(
    spark: SparkSession,
    input_path: str,
    output_table: str,
    stamp: datetime | None = None,
) -> Table:
    """Count words in text files and append the counts to a table with the run timestamp.

    `stamp` defaults to the current UTC time. The write is idempotent: a run with the same input
    and timestamp as a previous one is treated as a retry and adds no duplicates.
    """
    stamp = get_run_timestamp(stamp)
    counts = count_words(read_lines(spark, input_path))
    rows = counts.withColumnRenamed("word", "word_name").withColumn(
        "date", timestamp_ntz_literal(stamp)
    )
    path_hash = hashlib.sha256(input_path.encode()).hexdigest()[:12]
    table = open_table(spark, output_table, RUN_COUNTS_SCHEMA)
    table.append(rows, Load(f"wordcount-{stamp:%Y%m%dT%H%M%S}-{path_hash}"))
    return table


def open_word_totals(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each word's cumulative `count`, number of `files`, and first and last day."""

    def merge_totals(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("count").alias("count"),
            F.sum("files").alias("files"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )

    return KeyedTable(spark, path, WORD_TOTALS_SCHEMA, ["word"], merge_totals)


def add_day_to_totals(lines: DataFrame, output_path: str, day: date) -> None:
    """Merge word counts from all files that landed on `day` into the totals. Idempotent per day."""
    file_counts = count_words(lines, "file_id").withColumns(
        {"files": lit(1), "first_day": lit(day), "last_day": lit(day)}
    )
    open_word_totals(lines.sparkSession, output_path).merge(
        file_counts, Load(f"day-{day}")
    )


def build_word_index(lines: DataFrame, index_path: str) -> DataFrame:
    """Write an inverted word index to a new directory and return it.

    The index is sorted by word, so lookups can skip most row groups. Frequent words are
    partitioned across multiple files by `file_id`.
    """
    partitioned = build_inverted_index(lines).repartitionByRange("word", "file_id")
    return materialize(partitioned.sortWithinPartitions("word", "file_id"), index_path)


def look_up_words(
    spark: SparkSession, index_path: str, words: Sequence[str]
) -> DataFrame:
    """Return the entries for `words` from a stored index."""
    return spark.read.parquet(index_path).filter(col("word").isin(list(words)))
