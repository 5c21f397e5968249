"""Pack pieces of documents into as few training sequences as possible.

A single plan for the whole corpus is computed from the histogram of piece lengths. Spark then
assigns row numbers within each length, which map each piece to its slot in the plan.
"""

import math
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from windrow.llm.frames import store
from windrow.llm.packing_plan import Pattern, plan_patterns
from windrow.session import get_shuffle_partitions

# Target number of row-numbering groups per task, to balance the load across tasks.
_GROUPS_PER_TASK = 8

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add each piece's 0-based `sequence_id` and its `offset` within that sequence.

    Sequences are contiguous and hold at most `capacity` tokens. Pieces that fill a sequence exactly
    are combined first, and the rest are packed by best fit (see `packing_plan`).

    Existing columns with these two names are replaced and all others are kept. Duplicate rows are
    packed separately, and empty input returns an empty DataFrame. Both columns are null for pieces
    whose length is null, less than 1 or greater than `capacity`. The result depends on the input
    rows and the number of shuffle partitions, but not on row order.
    """
    spark, pieces = pieces.sparkSession, store(pieces.drop(*_PLACEMENT_COLUMNS))
    is_packable = coalesce(col(length_column).between(1, capacity), lit(False))
    length = col(length_column).cast("long").alias("length")
    hash_columns = [
        f"`{name}`"
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    row_hash = xxhash64(*hash_columns).alias("hash")
    metadata = pieces.metadataColumn("_metadata")
    location_hash = xxhash64(metadata["file_name"], metadata["row_index"]).alias(
        "address"
    )
    valid_df = pieces.filter(is_packable).select(
        length, row_hash, location_hash, struct("*").alias("row")
    )
    length_counts = dict(valid_df.groupBy("length").count().collect())
    placements = _build_placement_table(spark, plan_patterns(length_counts, capacity))

    slot = col("number") - col("first_number")
    run_size = col("uses")
    packed_df = (
        _number_rows_by_length(valid_df, length_counts)
        .join(broadcast(placements), "length")
        .filter((slot >= 0) & (slot < run_size * col("sequences")))
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", slot, run_size)).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % run_size * col("length")).alias("offset"),
        )
    )
    return packed_df.unionByName(pieces.filter(~is_packable), allowMissingColumns=True)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces by `sequence_id`, returning token `ids` and piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = (
        packed_df.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), offsets)


def _number_rows_by_length(df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Assign 0-based row numbers within each length, salting lengths in proportion to frequency.

    Rows are salted by their hash. A large group of duplicate rows (identified by `crowd`) is salted
    by storage location instead and gets its own range of row numbers. Every broadcast table has at
    most one row per length plus a few per task.
    """
    spark = df.sparkSession
    group_size = sum(length_counts.values()) / (
        _GROUPS_PER_TASK * get_shuffle_partitions(spark)
    )
    salt_counts = [
        (length, math.ceil(count / group_size))
        for length, count in length_counts.items()
    ]
    hot_keys = (
        df.groupBy("hash").count().filter(col("count") > max(group_size, 1)).collect()
    )
    hot_key_salts = [
        (row_hash, group_id, math.ceil(count / group_size))
        for group_id, (row_hash, count) in enumerate(sorted(hot_keys), 1)
    ]
    salted = (
        df.join(
            broadcast(_create_lookup_df(spark, salt_counts, "length", "salts")),
            "length",
        )
        .join(
            broadcast(
                _create_lookup_df(spark, hot_key_salts, "hash", "crowd", "parts")
            ),
            "hash",
            "left",
        )
        .withColumn("salt", coalesce(pmod("address", "parts"), pmod("hash", "salts")))
        .fillna({"crowd": 0})
    )
    group_keys = ["length", "crowd", "salt"]
    running_total = F.sum("count").over(
        Window.partitionBy("length").orderBy("crowd", "salt")
    )
    group_offsets = (
        salted.groupBy(group_keys)
        .count()
        .withColumn("before", running_total - col("count"))
    )
    index_in_group = (
        row_number().over(Window.partitionBy(group_keys).orderBy("hash")) - 1
    )
    return (
        salted.withColumn("within", index_in_group)
        .join(broadcast(group_offsets), group_keys)
        .select("length", "row", (col("before") + col("within")).alias("number"))
    )


def _build_placement_table(
    spark: SparkSession, patterns: Counter[Pattern]
) -> DataFrame:
    """Build one row per run of equal lengths in a pattern, with the row numbers assigned to it."""
    placements = []
    assigned = Counter()
    sequence_id = 0
    for pattern, num_sequences in patterns.items():
        offset = 0
        for length, run in groupby(pattern):
            run_size = len(list(run))
            placements.append(
                (length, assigned[length], run_size, num_sequences, sequence_id, offset)
            )
            assigned[length] += run_size * num_sequences
            offset += run_size * length
        sequence_id += num_sequences
    column_names = (
        "length",
        "first_number",
        "uses",
        "sequences",
        "first_sequence",
        "first_offset",
    )
    return _create_lookup_df(spark, placements, *column_names)


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, list(column_names)))
