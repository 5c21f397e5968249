"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into `m` segments, each with its own hash table (Norouzi, Punjani and Fleet, 2014).
Step `m * r + s` probes the keys at Hamming distance `r` from segment `s` of the query. Any code
not found by step `t` differs in more than `t` bits, so a query's results are guaranteed to be
exact once its k-th verified distance is at most the last completed step.
"""

import math
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from windrow.llm.frames import store
from windrow.session import get_shuffle_partitions

_WORD_BITS = 64

# Narrower segments would save few lookups while creating more tables with larger buckets.
_MIN_SEGMENT_BITS = 16


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int

    def of(self, code_column: str) -> Column:
        mask = shiftrightunsigned(lit(-1).cast("long"), _WORD_BITS - self.width)
        return shiftrightunsigned(col(code_column)[self.word], self.shift).bitwiseAND(
            mask
        )


def binarize_by_sign(vector: Column | str, bits: int) -> Column:
    """Return a binary code with bit `i` set if component `i` is positive.

    Missing, null and NaN components map to 0. A null vector returns null.
    """

    def pack_word(start_bit: int) -> Column:
        def set_bit(value: Column, position: Column) -> Column:
            return when((value > 0) & ~isnan(value), _bit_mask(position)).otherwise(0)

        components = F.slice(vector, start_bit + 1, min(_WORD_BITS, bits - start_bit))
        zero = lit(0).cast("long")
        return aggregate(
            transform(components, set_bit), zero, lambda acc, x: acc.bitwiseOR(x)
        )

    return when(isnotnull(vector), array(*map(pack_word, range(0, bits, _WORD_BITS))))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 64,
    id_column: str = "id",
    code_column: str = "code",
    segment_bits: int | None = None,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, 1-based `rank`, id and `distance`.

    A code is an array of longs. Only its first `bits` bits are used, least significant first, and
    missing or null words are treated as zero. The default segment width is about log2 of the
    number of codes.

    Ties are broken by the smaller id, and a query present in `codes` matches itself. Rows with a
    null id or code are dropped from both inputs, duplicates are kept and other columns are ignored.
    If there are fewer than `k` codes, all are returned; if there are none, the result is empty.
    """
    if k < 1 or bits < 1:
        raise ValueError(f"Both k and bits must be positive, not {k} and {bits}")
    # Among identical codes, only the k smallest ids can appear in any query's top k.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    codes = _normalize_codes(codes, id_column, code_column, bits).withColumn(
        "place", row_number
    )
    codes = store(codes.filter(col("place") <= k).drop("place"))
    num_codes = codes.count()
    k = min(k, num_codes)
    segments = _build_segments(
        bits, segment_bits or max(math.log2(num_codes or 1), _MIN_SEGMENT_BITS)
    )
    keys = posexplode(array(*(segment.of("code") for segment in segments)))
    index_df = codes.select("id", "code", keys.alias("segment", "key"))

    queries = _normalize_codes(queries, id_column, code_column, bits).toDF(
        "query_id", "query"
    )
    # Initialize each distinct query with k placeholder rows that any real match will outrank.
    placeholders = {
        "id": lit(None).cast(codes.schema["id"].dataType),
        "distance": lit(bits + 1),
        "rank": explode(F.slice(sequence(lit(0), lit(k)), 2, k)),
    }
    top_k = store(queries.select("query").distinct().withColumns(placeholders))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    for radius in count():
        pending = top_k.filter(
            (col("rank") == k) & (col("distance") >= radius * len(segments))
        )
        if pending.isEmpty():
            break
        bounds = pending.select("query", col("distance").alias("bound"))
        matches = _verify_candidates(
            _generate_probes(bounds, segments, radius), index_df, segments
        )
        merged = top_k.drop("rank").unionByName(matches).withColumn("rank", rank)
        top_k = store(merged.filter(col("rank") <= k))
    neighbour_id = col("id").alias(id_column)
    return queries.join(top_k, "query").select(
        "query_id", "rank", neighbour_id, "distance"
    )


def _normalize_codes(
    df: DataFrame, id_column: str, code_column: str, bits: int
) -> DataFrame:
    def mask_word(start_bit: int) -> Column:
        mask = 2 ** (bits - start_bit) - 1 if bits - start_bit < _WORD_BITS else -1
        value = coalesce(get(code_column, start_bit // _WORD_BITS), lit(0))
        return value.cast("long").bitwiseAND(mask)

    code = array(*map(mask_word, range(0, bits, _WORD_BITS)))
    non_null_df = df.dropna(subset=[id_column, code_column])
    return non_null_df.select(col(id_column).alias("id"), code.alias("code"))


def _build_segments(bits: int, target_width: float) -> list[_Segment]:
    """Split a code into segments of about `target_width` bits that never cross a word boundary."""
    segments = []
    for word_index, start_bit in enumerate(range(0, bits, _WORD_BITS)):
        used_bits = min(_WORD_BITS, bits - start_bit)
        num_segments = max(1, round(used_bits / target_width))
        boundaries = [used_bits * i // num_segments for i in range(num_segments + 1)]
        segments += [
            _Segment(word_index, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _generate_probes(
    bounds: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Generate keys exactly `radius` bits from each query segment, skipping steps past `bound`."""
    lookups = [
        struct(
            lit(segment_index).alias("segment"),
            lit(radius * len(segments) + segment_index).alias("step"),
            lit(segment.width).alias("width"),
            segment.of("query").alias("key"),
        )
        for segment_index, segment in enumerate(segments)
    ]
    # Repartition explicitly: a few queries explode into many probes, which AQE cannot anticipate.
    repartitioned = bounds.repartition(
        get_shuffle_partitions(bounds.sparkSession), "query"
    )
    probes = repartitioned.select(
        "*", lit(-1).alias("flipped"), inline(array(*lookups))
    )
    probes = probes.filter((col("step") <= col("bound")) & (col("width") >= radius))
    for remaining_flips in range(radius, 0, -1):
        next_positions = sequence(col("flipped") + 1, col("width") - remaining_flips)
        probes = probes.withColumn("flipped", explode(next_positions))
        probes = probes.withColumn(
            "key", col("key").bitwiseXOR(_bit_mask(col("flipped")))
        )
    return probes


def _verify_candidates(
    probes: DataFrame, index_df: DataFrame, segments: list[_Segment]
) -> DataFrame:
    """Return the codes first found by these probes that are within the query's distance bound."""
    segment_distances = [
        bit_count(seg.of("query").bitwiseXOR(seg.of("code"))) for seg in segments
    ]
    distance = sum(segment_distances, lit(0))
    steps = [dist * len(segments) + i for i, dist in enumerate(segment_distances)]
    is_new = least("step", *steps) == col("step")
    # Force a sort-merge join: Spark estimates one probe per query and would broadcast the probes.
    candidates = probes.join(index_df.hint("merge"), ["segment", "key"])
    matches = candidates.filter((distance <= col("bound")) & is_new)
    return matches.select("query", "id", distance.alias("distance"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
