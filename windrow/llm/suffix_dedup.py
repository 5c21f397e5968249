"""Deduplicate byte substrings using a suffix array built in Spark by prefix doubling.

Ranking the suffix at every byte would shuffle the corpus hundreds of times over, so the array is
sparse: it only holds suffixes that start at a phrase (see `phrases`), with phrases as its alphabet.
This misses no duplicates, because identical substrings are chunked into identical phrases.

1. The initial rank of a suffix is the fingerprint of its first phrase.
2. Each suffix is paired with the one that starts where its ranked prefix ends. Spark sorts the rank
   pairs and assigns new ranks, doubling the number of phrases each rank covers. A suffix drops out
   as soon as its rank is unique or its shared prefix is long enough to be removed.
3. Shared prefixes are aligned to phrase boundaries, but duplicates can start and end anywhere.
   Substrings that extend beyond a shared prefix are checked at every byte offset against all
   candidates with the same first phrase.

A position is a long with the block id in the high 32 bits and the byte offset into the block's
texts in the low 32 bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    lead,
    monotonically_increasing_id,
    shiftright,
    when,
)

from windrow.llm.arrays import (
    Spans,
    from_binary,
    merge_spans,
    lengths_to_offsets,
    uncovered_mask,
    concat_ranges,
    split_spans_by_row,
    to_binary,
)
from windrow.llm.blocks import (
    BLOCK_BYTES,
    COUNT_REQUEST_SCHEMA,
    DocumentBlocks,
    BlockHashCounter,
    count_hashes,
)
from windrow.llm.frames import SPANS_TYPE, Materializer, scratch_store, store
from windrow.llm.phrases import PhraseChunker, hash_spans, compute_rolling_hashes

_BLOCK_SHIFT = 32

# Substrings starting in [`start`, `end`) have this as their first phrase and contain no unique one.
_SUFFIX_SCHEMA = "position long, length long, rank long, start long, end long"
_SPAN_SCHEMA = "start long, end long"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Substrings never cross document boundaries. Occurrences may be in the same document and may
    overlap. Duplicates are detected on the original input, and all occurrences are removed. With
    `whole_characters`, removed spans are widened to character boundaries so that the remaining
    bytes can be cast to a string.

    Each row is returned with the text column replaced by `n_bytes`, `n_removed`, `removed` (maximal
    half-open byte spans) and `kept_bytes`. Existing columns with these names are overwritten.

    Null text is treated as empty, text is never truncated, and empty input yields empty output. Ids
    may be null or duplicated: each row is a separate document, so duplicate rows match each other.
    """
    chunker = PhraseChunker(min_bytes)
    blocks = DocumentBlocks(docs, id_column, text_column, block_bytes)
    with scratch_store(docs.sparkSession) as materialize:
        suffixes = materialize(_compute_initial_ranks(blocks, chunker))
        prefixes = find_shared_prefixes(
            suffixes, chunker.overlap, min_bytes, materialize
        )
        shared_spans = store(_merge_block_spans(prefixes, in_order=True))
        candidates = store(
            _merge_block_spans(
                _find_boundary_candidates(suffixes, shared_spans, min_bytes)
            )
        )
    num_buckets = blocks.count

    def build_candidate_counter(
        data: np.ndarray, candidates: pa.Table
    ) -> BlockHashCounter:
        return BlockHashCounter(
            *compute_rolling_hashes(data, _to_block_spans(candidates), min_bytes),
            num_buckets,
        )

    def build_count_requests(
        block_id: int, rows: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        return build_candidate_counter(
            from_binary(rows["text"])[0], candidates
        ).messages(block_id)

    def remove_duplicates(
        block_id: int,
        rows: pa.Table,
        shared_spans: pa.Table,
        candidates: pa.Table,
        responses: pa.Table,
    ) -> pa.Table:
        data, offsets = from_binary(rows["text"])
        match_starts = _expand_span_positions(candidates)[
            build_candidate_counter(data, candidates).repeated(responses)
        ]
        starts, ends = _to_block_spans(shared_spans)
        spans = np.append(starts, match_starts), np.append(
            ends, match_starts + min_bytes
        )
        return _remove_byte_spans(
            data, offsets, _widen_spans(data, *spans) if whole_characters else spans
        )

    responses = count_hashes(
        blocks.map(build_count_requests, COUNT_REQUEST_SCHEMA, candidates)
    )
    return blocks.replace_text(
        remove_duplicates, _RESULT_SCHEMA, shared_spans, candidates, responses
    )


def find_shared_prefixes(
    suffixes: DataFrame, overlap: int, threshold: int, materialize: Materializer = store
) -> DataFrame:
    """Return the `start` and `end` of each shared prefix of at least `threshold` bytes.

    Uses prefix doubling. Each suffix has a `position` and a `rank` that identifies its first
    `length` bytes. Its successor is the next suffix in the block, provided that one starts
    `overlap` bytes before those bytes end. `materialize` stores the result of each iteration.
    """
    ranked = suffixes.select("position", "length", "rank")
    is_pair = col("next_rank").isNotNull()
    pair_columns = ["rank", "next_rank"]
    finished = []
    for iteration in count():
        paired = materialize(
            _pair_suffix_ranks(ranked, 2**iteration, overlap, threshold)
        )
        finished.append(paired.filter(~is_pair))
        pairs = paired.filter(is_pair)
        if pairs.isEmpty():
            break
        # Aggregate before sorting, so a passage that occurs in every document sorts as one row.
        new_ranks = (
            pairs.groupBy(pair_columns)
            .count()
            .filter(col("count") > 1)
            .orderBy(pair_columns)
            .select(*pair_columns, monotonically_increasing_id().alias("new_rank"))
        )
        reranked = pairs.join(new_ranks, pair_columns).withColumn(
            "rank", col("new_rank")
        )
        ranked = reranked.select("position", "length", "rank")
    return reduce(DataFrame.union, finished).select(
        col("position").alias("start"), (col("position") + col("length")).alias("end")
    )


def _pair_suffix_ranks(
    ranked: DataFrame, num_phrases: int, overlap: int, threshold: int
) -> DataFrame:
    """Return suffixes that reach `threshold`, and the rest with `next_rank` and combined `length`.

    Each rank covers `num_phrases` phrases, so a suffix's successor is that many rows ahead. If a
    row in between was dropped, the pair is unique or overlaps a finished prefix and is dropped too.
    """
    block_window = Window.partitionBy(shiftright("position", _BLOCK_SHIFT)).orderBy(
        "position"
    )
    lead_columns = {
        f"next_{name}": lead(name, num_phrases).over(block_window)
        for name in ranked.columns
    }
    length = col("length")
    is_short = col("length") < threshold
    is_adjacent = col("next_position") == col("position") + length - overlap
    new_length = when(is_short, length + col("next_length") - overlap).otherwise(length)
    rank_columns = [
        when(is_short, col(name)).alias(name) for name in ("rank", "next_rank")
    ]
    remaining = ranked.withColumns(lead_columns).filter(
        ~is_short | (is_adjacent & isnotnull("next_rank"))
    )
    return remaining.select("position", new_length.alias("length"), *rank_columns)


def _compute_initial_ranks(blocks: DocumentBlocks, chunker: PhraseChunker) -> DataFrame:
    """Return the suffixes whose first phrase is duplicated, ranked by that phrase's hash."""
    num_buckets = blocks.count

    def build_count_requests(block_id: int, rows: pa.Table) -> pa.Table:
        data, offsets = from_binary(rows["text"])
        return BlockHashCounter(
            *hash_spans(data, *chunker.phrases(data, offsets)), num_buckets
        ).messages(block_id)

    def rank_phrases(block_id: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        data, offsets = from_binary(rows["text"])
        starts, ends = chunker.phrases(data, offsets)
        hashes, routing_keys = hash_spans(data, starts, ends)
        is_duplicate = BlockHashCounter(hashes, routing_keys, num_buckets).repeated(
            responses
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        # A duplicate must end within its text and before the end of the next unique phrase.
        limits = np.where(is_duplicate, offsets[text_indices + 1], ends - 1)
        max_ends = np.minimum.accumulate(limits[::-1])[::-1]
        block_base = block_id << _BLOCK_SHIFT
        suffixes = {
            "position": block_base + starts,
            "length": ends - starts,
            "rank": hashes.astype(np.int64),
            "start": block_base
            + np.maximum(np.append(0, starts + 1)[:-1], offsets[text_indices]),
            "end": block_base + np.minimum(starts, max_ends - chunker.min_bytes) + 1,
        }
        return pa.table(suffixes).filter(is_duplicate)

    return blocks.map(
        rank_phrases,
        _SUFFIX_SCHEMA,
        count_hashes(blocks.map(build_count_requests, COUNT_REQUEST_SCHEMA)),
    )


def _find_boundary_candidates(
    suffixes: DataFrame, shared_spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ranges of start positions for possible duplicates beyond the shared prefixes.

    The ranges of all other suffixes with the same rank are included as potential matches.
    """

    def find_uncovered_ranks(suffixes: pa.Table, shared_spans: pa.Table) -> pa.Table:
        (starts, ends), (range_starts, range_ends) = merge_spans(
            *_to_block_spans(shared_spans)
        ), _to_block_spans(suffixes)
        covered_until = np.append(0, ends)[
            np.searchsorted(starts, range_starts, "right")
        ]
        is_uncovered = range_ends - 1 + min_bytes > covered_until
        return pa.table({"rank": np.unique(suffixes["rank"].to_numpy()[is_uncovered])})

    candidates = suffixes.filter(col("start") < col("end")).select(
        "rank", "start", "end"
    )
    by_block = (
        _with_block(candidates).groupBy("block").cogroup(shared_spans.groupBy("block"))
    )
    uncovered_ranks = by_block.applyInArrow(find_uncovered_ranks, "rank long")
    return candidates.join(uncovered_ranks, "rank", "left_semi")


def _merge_block_spans(spans: DataFrame, in_order: bool = False) -> DataFrame:
    """Merge the spans of each block. Sorted input (`in_order`) mostly merges before the shuffle."""

    def merge(spans: pa.Table) -> pa.Table:
        merged = merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
        return pa.table(list(merged), ["start", "end"])

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merge(pa.table(batch)).to_batches()

    spans = spans.select("start", "end")
    if in_order:
        spans = spans.mapInArrow(merge_batches, _SPAN_SCHEMA)
    return _with_block(
        _with_block(spans).groupBy("block").applyInArrow(merge, _SPAN_SCHEMA)
    )


def _with_block(spans: DataFrame) -> DataFrame:
    return spans.withColumn("block", shiftright("start", _BLOCK_SHIFT).cast("int"))


def _to_block_spans(table: pa.Table) -> Spans:
    """Convert spans of global positions to byte offsets within their block."""
    offset_mask = 2**_BLOCK_SHIFT - 1
    return (
        table["start"].to_numpy() & offset_mask,
        table["end"].to_numpy() & offset_mask,
    )


def _expand_span_positions(table: pa.Table) -> np.ndarray:
    starts, ends = _to_block_spans(table)
    return concat_ranges(starts, ends - starts)


def _widen_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    is_continuation_byte = np.append(data >> 6 == 0b10, False)
    is_continuation_byte[0] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return starts, ends


def _remove_byte_spans(data: np.ndarray, offsets: np.ndarray, spans: Spans) -> pa.Table:
    spans = merge_spans(*spans)
    removed, n_removed = split_spans_by_row(spans, offsets)
    n_bytes = np.diff(offsets)
    kept_bytes = to_binary(
        data[uncovered_mask(spans, len(data))], lengths_to_offsets(n_bytes - n_removed)
    )
    return pa.table(
        {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": removed,
            "kept_bytes": kept_bytes,
        }
    )
