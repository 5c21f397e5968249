"""Group near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from windrow.llm.components import connected_components
from windrow.llm.frames import document_key, key_by_document, map_texts, store

SEED = 42

# Maximum number of fingerprints compared per probe. Larger buckets are split, not truncated.
BUCKET_SIZE = 256

# Segment width at each level: first for the full fingerprint, then within oversized buckets.
_SEGMENT_BITS = (32, 16, 8)

# Above this distance, the Hamming balls around a segment are too large to enumerate.
_MAX_HAMMING_DISTANCE = 7

_VOTE_BATCH_SIZE = 2**16 - 1
_BUCKET_COLUMNS = ["shift", "key"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Words in a shingle are joined by spaces,
    and duplicate shingles are counted. Text shorter than `shingle_words` forms a single shingle,
    and text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's lowest id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Identical
    fingerprints share one node, so duplicates are never expanded into pairs, however numerous.

    Null and empty texts have fingerprint zero and are grouped like any other. Text is never
    truncated, extra columns are ignored, and empty input gives empty output. Duplicate rows are
    preserved, and `component_id` is null only if every id in the group is null.
    """
    groups = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    assignments = groups.select("document.id", "fingerprint", "first.id")
    return assignments.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each `assign_simhash_groups` group, with all columns."""
    groups = _cluster_documents(
        docs, shingle_words, max_distance, id_column, text_column
    )
    representatives = groups.filter(col("document") == col("first")).select("document")
    keyed_docs = key_by_document(docs, id_column, text_column)
    return (
        keyed_docs.join(representatives, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find all fingerprint pairs `left < right` within Hamming distance `max_distance`.

    The input must be distinct and materialized. A pair may be returned more than once.

    A matching pair differs by at most half of `max_distance` in one of its two segments. Each
    fingerprint therefore enumerates the small Hamming balls around its segments, joins on those
    keys to find candidates, and verifies the full distance.

    Near duplicates cause bucket skew. Fingerprints in an oversized bucket differ only in their
    other segment, so the search is repeated on the two halves of that segment.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {_MAX_HAMMING_DISTANCE} bits, not {max_distance}"
        )
    entries = fingerprints.toDF("right").withColumn("shift", lit(0))
    probes = entries.select(
        col("right").alias("left"), col("right").alias("code"), "shift"
    )
    pair_dfs = []
    for width in _SEGMENT_BITS:
        entries = _bucket_entries(entries, width)
        probes = _expand_probes(probes, width, max_distance)
        bucket_counts = entries.groupBy(_BUCKET_COLUMNS).count()
        skewed_buckets = store(
            bucket_counts.filter(col("count") > bucket_size).select(_BUCKET_COLUMNS)
        )
        if width == _SEGMENT_BITS[-1] or skewed_buckets.isEmpty():
            pair_dfs.append(_verify_candidates(probes, entries, max_distance))
            break
        unskewed_entries = store(
            entries.join(skewed_buckets, _BUCKET_COLUMNS, "left_anti")
        )
        pair_dfs.append(_verify_candidates(probes, unskewed_entries, max_distance))
        entries = store(entries.join(skewed_buckets, _BUCKET_COLUMNS, "left_semi"))
        probes = store(probes.join(skewed_buckets, _BUCKET_COLUMNS, "left_semi"))
    return reduce(DataFrame.union, pair_dfs)


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and group representative's key (`first`)."""
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    doc_fingerprints = store(
        docs.select(document_key(id_column, text_column), fingerprint)
    )
    sort_key = struct(col("document.id").isNull().alias("is_unnamed"), "document")
    nodes = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    roots = connected_components(
        find_near_pairs(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    nodes = nodes.withColumn("root", coalesce("root", "fingerprint"))
    representatives = nodes.groupBy("root").agg(
        F.min("least")["document"].alias("first")
    )
    assignments = store(
        nodes.join(representatives, "root").select("fingerprint", "first")
    )
    return doc_fingerprints.join(assignments, "fingerprint")


def _bucket_entries(entries: DataFrame, width: int) -> DataFrame:
    """Assign each entry to two buckets by masking the lower or upper half of its remaining bits."""
    shift = explode(array("shift", col("shift") + width)).alias("shift")
    return entries.select("right", shift).withColumn("key", _bucket_key("right", width))


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to the buckets reachable within its remaining bit-flip budget."""
    # With b flips left, the upper half differs in at most b / 2 bits or the lower in (b - 1) / 2.
    flips_sql = ", ".join(
        f"({masked_offset}, {sum(1 << bit for bit in flips)}L, {2 * num_flips + (masked_offset > 0)})"
        for masked_offset in (0, width)
        for num_flips in range((max_distance - (masked_offset > 0)) // 2 + 1)
        for flips in combinations(range(width), num_flips)
    )
    left = col("left")
    code = col("code")
    shift = col("shift")
    flips = call_function("shiftleft", col("flips"), shift + width - col("ignored"))
    expanded_probes = (
        probes.select(left, code, shift)
        .selectExpr("*", f"inline(array({flips_sql})) AS (ignored, flips, cost)")
        .filter(col("cost") + bit_count(left.bitwiseXOR(code)) <= max_distance)
        .select(left, code.bitwiseXOR(flips), shift + col("ignored"))
        .toDF("left", "code", "shift")
        .withColumn("key", _bucket_key("code", width))
    )
    bucket_upper_bound = col("key").bitwiseOR(
        _segment_mask(width).bitwiseAND(2**63 - 1)
    )
    return expanded_probes.filter(left < bucket_upper_bound)


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to entries by bucket and filter the pairs by their full Hamming distance."""
    left, right = col("left"), col("right")
    is_match = (left < right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
    # Force a sort-merge join: Spark estimates probe size before expansion and might broadcast them.
    return (
        probes.join(entries.hint("merge"), _BUCKET_COLUMNS)
        .filter(is_match)
        .select(left, right)
    )


def _segment_mask(width: int) -> Column:
    return call_function("shiftleft", lit(2**width - 1).cast("long"), col("shift"))


def _bucket_key(code_column: str, width: int) -> Column:
    return col(code_column).bitwiseAND(bitwise_not(_segment_mask(width)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
        bits[row] = _majority_bits(np.fromiter(hashes, "<u8"))
    return pa.array(np.packbits(bits).view("<i8"))


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    votes = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _VOTE_BATCH_SIZE].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * votes > len(hashes)
