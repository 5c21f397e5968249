"""Count billions of hashes across a corpus and map the totals back to each document.

One row per hash and position would shuffle many times the size of the text. Instead, documents are
partitioned into blocks. Each block sends its distinct hashes once, packed into one request per
bucket, and the bucket responds with one byte per hash, in the same order. Positions are never
shuffled: each block recomputes them from its texts.

This also limits skew: a hash that makes up a third of the corpus reaches its bucket only once per
block. Blocks, requests and responses are deterministic, so any task can be retried after executor
loss.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from windrow.llm.arrays import from_binary, to_binary
from windrow.llm.frames import store

# A task needs about 20 times this much memory. Requests pack best when the hashes per block far
# outnumber the blocks, so use larger blocks for terabytes of text.
BLOCK_BYTES = 4 * 2**20

# Counts are capped here, since only zero, one and multiple occurrences need to be distinguished.
MIN_DUPLICATE_COUNT = 2

COUNT_REQUEST_SCHEMA = "block int, bucket int, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block int, bucket int, totals binary"

# Estimated per-row overhead in a block, excluding the text.
_ROW_BYTES = 64


class DocumentBlocks:
    """Documents hash-partitioned by id and text into `count` blocks of about `block_bytes` each.

    The input is read more than once, so it should be materialized. Duplicate texts are distributed
    by id, and rows with the same id and text are salted if they would overflow a block.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, block_bytes: int
    ):
        rows = docs.select(
            xxhash64(id_column, text_column).alias("hash"),
            col(text_column).cast("binary").alias("text"),
            struct("*").dropFields(text_column).alias("others"),
        )
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        is_hot_key = (count("*") > 1) & (F.sum(row_bytes) > block_bytes)
        key_stats = rows.groupBy("hash").agg(
            F.sum(row_bytes).alias("size"), is_hot_key.alias("is_crowd")
        )
        total_bytes, has_hot_keys = key_stats.agg(
            F.sum("size"), bool_or("is_crowd")
        ).first()
        if has_hot_keys:
            rows = _salt_hot_keys(
                rows, store(key_stats.filter("is_crowd").select("hash"))
            )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))
        block = pmod("hash", self.count).cast("int").alias("block")
        self._rows = rows.select(block, "text", "others")

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Call `func(block_id, rows, *tables)` for each non-empty block.

        `rows` holds the block's documents, sorted by the binary `text` column. Each table holds
        the rows of one of `side_inputs` whose `block` column matches the block id.
        """
        side_names = [f"side_{i}" for i in range(len(side_inputs))]

        def process_block(rows: pa.Table, side_rows: pa.Table | None) -> pa.Table:
            tables = [
                side_rows.select([name]).drop_null()[name].combine_chunks()
                for name in side_names
            ]
            tables = map(pa.Table.from_struct_array, tables)
            return func(rows["block"][0].as_py(), rows.sort_by("text"), *tables)

        blocks = self._rows.groupBy("block")
        if not side_inputs:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        tagged = [
            df.select("block", struct(*df.columns).alias(name))
            for df, name in zip(side_inputs, side_names)
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        )
        return blocks.cogroup(combined.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def replace_text(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Like `map`, but `func` returns one row per document, which replaces its text column."""
        result_schema = StructType.fromDDL(schema)

        def apply_with_passthrough(
            block_id: int, rows: pa.Table, *tables: pa.Table
        ) -> pa.Table:
            return func(block_id, rows, *tables).append_column("others", rows["others"])

        others_field = self._rows.schema["others"]
        result = self.map(
            apply_with_passthrough,
            StructType([*result_schema, others_field]),
            *side_inputs,
        )
        passthrough = [
            name
            for name in others_field.dataType.names
            if name.lower() not in result_schema.names
        ]
        return result.select(
            *(col("others")[name].alias(name) for name in passthrough),
            *result_schema.names,
        )


class BlockHashCounter:
    """Builds one block's count requests (`messages`) and decodes the responses.

    `routing_hashes` is a second, independent hash of the same values, used to assign buckets. Two
    values are therefore conflated only if their 64-bit hashes collide within a block or a bucket.
    The probability is about 1 in 10**13 per value, regardless of corpus size.
    """

    def __init__(
        self, hashes: np.ndarray, routing_hashes: np.ndarray, num_buckets: int
    ):
        self._distinct, self._inverse = np.unique(hashes, return_inverse=True)
        self._buckets = np.empty(len(self._distinct), np.min_scalar_type(num_buckets))
        self._buckets[self._inverse] = ((routing_hashes >> 32) * num_buckets) >> 32
        self._order = np.argsort(self._buckets, kind="stable")

    def messages(self, block_id: int) -> pa.Table:
        """Return one request row per bucket with this block's distinct hashes and their counts."""
        counts = np.minimum(np.bincount(self._inverse), MIN_DUPLICATE_COUNT).astype(
            np.uint8
        )
        buckets, starts = np.unique(self._buckets[self._order], return_index=True)
        offsets = np.append(starts, len(self._order))
        return pa.table(
            {
                "block": np.full(len(buckets), block_id, np.int32),
                "bucket": buckets.astype(np.int32),
                "hashes": to_binary(self._distinct[self._order], offsets),
                "counts": to_binary(counts[self._order], offsets),
            }
        )

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Return a boolean mask of the input hashes that occur more than once in the corpus."""
        totals = np.empty(len(self._distinct), np.uint8)
        totals[self._order] = from_binary(responses.sort_by("bucket")["totals"])[0]
        return (totals == MIN_DUPLICATE_COUNT)[self._inverse]


def count_hashes(requests: DataFrame) -> DataFrame:
    """Sum hash counts across all blocks and return one response with the totals per request."""

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        counts, offsets = from_binary(bucket_requests["counts"])
        hashes = from_binary(bucket_requests["hashes"])[0].view(np.uint64)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.minimum(np.bincount(inverse, counts), MIN_DUPLICATE_COUNT).astype(
            np.uint8
        )
        request_keys = bucket_requests.select(["block", "bucket"])
        return request_keys.append_column("totals", to_binary(totals[inverse], offsets))

    return requests.groupBy("bucket").applyInArrow(
        aggregate_bucket, _COUNT_RESPONSE_SCHEMA
    )


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Assign each hot-key row its own `hash`, materialized so it is stable across passes."""
    hot_rows = rows.join(hot_keys, "hash", "left_semi")
    salted = store(hot_rows.withColumn("hash", xxhash64(monotonically_increasing_id())))
    return rows.join(hot_keys, "hash", "left_anti").unionByName(salted)
