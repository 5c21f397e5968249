"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each segment concatenates the words of its documents and holds
one posting list per term, so even the most frequent term's posting lists fit in a task and building
the index needs no shuffle.

A search first prunes each segment's postings to the positions near the phrases' anchors. Each
phrase is then routed only to the segments that contain one of its anchors, where its posting lists
are intersected. The cost scales with the sum of the corpus and phrase sizes, not their product.
"""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, size
from pyspark.sql.types import StructType

from windrow.functions.hashing import hash_bucket
from windrow.llm.anchors import AnchorBloomFilter, hash_terms, with_anchors
from windrow.llm.arrays import (
    from_binary,
    merge_spans,
    lengths_to_offsets,
    uncovered_mask,
    lengths_to_parent_indices,
    batch_slices,
    concat_ranges,
    to_binary,
    to_lists,
)
from windrow.llm.frames import (
    BATCH_BYTES,
    document_key,
    map_texts,
    store,
    text_batch_slices,
)
from windrow.llm.words import NON_ALPHANUMERIC, WordSpans

SEGMENT_BYTES = 16 * 2**20

# Each row is either a posting list (`term`, `positions` as little-endian uint32, and their `count`)
# or a document entry (`document`, its word `count`, and the position of its `first` word).
_ENTRY_SCHEMA = "segment long, term string, positions binary, count long, first long"

# Filtering posting lists by term hash bucket bounds the broadcast size for any number of terms.
_TERM_BUCKETS = 2**20

_CANDIDATE_BATCH_SIZE = 2**19
_POSITION_BITS = 32
_SENTINEL_POSITION = 2**31


def extract_terms(text: Column | str) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms, counts = _terms(texts)
        return to_lists(terms, lengths_to_offsets(counts))

    return map_texts(text, tokenize, "array<string>")


def build_index_entries(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build the index rows for `docs`. The result must be materialized before it is searched."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, chunks in enumerate(
            _rebatch_by_segment(batches, segment_bytes), first_segment_id
        ):
            yield from _build_segment(segment_id, chunks).to_batches(2**16)

    texts = docs.select(
        document_key(id_column, text_column), col(text_column).alias("text")
    )
    schema = StructType([*StructType.fromDDL(_ENTRY_SCHEMA), texts.schema["document"]])
    return texts.mapInArrow(index_partition, schema.toNullable())


class PhraseIndex:
    """A persisted inverted index of a corpus, built once and reused across searches."""

    def __init__(self, entries: DataFrame):
        self._entries = entries

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Index every word in `docs` and write to `path` (by default, in the shared directory)."""
        return cls(
            store(
                build_index_entries(docs, id_column, text_column, segment_bytes), path
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the `document` key and `n_words` of each indexed row."""
        documents = self._entries.filter(col("first").isNotNull())
        return documents.select("document", col("count").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each phrase's `terms` in order, allowing up to `slop` intervening words in total.

        Each match has the `document` key, the `phrase_id`, and the word offsets of its `start` and
        earliest `end` (exclusive). A match is exact if it has the same length as its phrase.
        Phrases are deduplicated, and a phrase with no terms matches nothing.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative: {slop}")
        phrases = (
            phrases.select("phrase_id", "terms").filter(size("terms") > 0).distinct()
        )
        anchored_phrases = store(with_anchors(phrases, slop))
        pruned_entries = store(self._near_anchors(anchored_phrases, slop))
        anchor_matches = pruned_entries.select("segment", "anchor").join(
            anchored_phrases, "anchor"
        )
        lookups = store(
            anchor_matches.select("segment", "phrase_id", "terms").distinct()
        )
        segments = pruned_entries.filter(col("anchor").isNull()).drop("anchor")
        span_schema = StructType.fromDDL("start long, end long")
        schema = StructType(
            [segments.schema["document"], phrases.schema["phrase_id"], *span_schema]
        )
        grouped = segments.groupBy("segment").cogroup(lookups.groupBy("segment"))
        return grouped.applyInArrow(partial(_search_segment, slop=slop), schema)

    def _near_anchors(self, anchored_phrases: DataFrame, slop: int) -> DataFrame:
        """Prune each segment to the entries a match may need, plus a row per candidate `anchor`."""
        bucket = hash_bucket(_TERM_BUCKETS, "term").alias("bucket")
        query_buckets = (
            anchored_phrases.select(explode("terms").alias("term"))
            .select(bucket)
            .distinct()
        )
        candidates = self._entries.select("*", bucket).join(
            broadcast(query_buckets), "bucket", "left_semi"
        )
        postings = candidates.drop("bucket").filter(col("term").isNotNull())
        segments = postings.unionByName(self._entries.filter(col("first").isNotNull()))
        schema = StructType([*segments.schema, *StructType.fromDDL("anchor long")])
        anchor_filter = AnchorBloomFilter(anchored_phrases)
        grouped = segments.groupBy("segment")
        return grouped.applyInArrow(
            lambda entries: _prune_segment(entries, anchor_filter, slop), schema
        )


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = WordSpans(texts, NON_ALPHANUMERIC, lower=True)
    return words.spellings().view(pa.string()), words.counts


def _rebatch_by_segment(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each segment's documents as a list of small batches, regardless of input batch size."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in text_batch_slices(
            batch["text"], min(segment_bytes, BATCH_BYTES)
        ):
            chunk = batch[row_slice]
            if chunks and buffered_bytes + chunk.nbytes > segment_bytes:
                yield chunks
                chunks, buffered_bytes = [], 0
            chunks.append(chunk)
            buffered_bytes += chunk.nbytes
    if chunks:
        yield chunks


def _build_segment(number: int, chunks: list[pa.RecordBatch]) -> pa.Table:
    terms, counts = zip(*(_terms(chunk["text"]) for chunk in chunks))
    terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
    counts = np.concat(counts)
    postings = terms.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(postings)
    postings <<= _POSITION_BITS
    postings |= np.arange(len(postings), dtype=np.uint32)
    postings.sort()
    positions = to_binary(postings.astype("<u4"), lengths_to_offsets(frequencies))
    posting_lists = pa.table(
        {"term": terms.dictionary, "positions": positions, "count": frequencies}
    )
    documents = pa.concat_arrays([chunk["document"] for chunk in chunks])
    doc_entries = pa.table(
        {
            "count": counts,
            "first": lengths_to_offsets(counts)[:-1],
            "document": documents,
        }
    )
    entries = pa.concat_tables([posting_lists, doc_entries], promote_options="default")
    return entries.add_column(0, "segment", pa.array(np.full(len(entries), number)))


def _prune_segment(
    entries: pa.Table, anchor_filter: AnchorBloomFilter, slop: int
) -> pa.Table:
    posting_lists = entries.filter(entries["term"].is_valid())
    doc_entries = entries.select(["count", "first", "document"]).filter(
        entries["first"].is_valid()
    )
    sizes = posting_lists["count"].to_numpy()
    positions = from_binary(posting_lists["positions"])[0].view("<u4")
    doc_starts = doc_entries["first"].to_numpy()
    doc_lengths = doc_entries["count"].to_numpy()
    token_hashes = np.ones(doc_lengths.sum(), np.uint64)
    token_hashes[positions] = np.repeat(hash_terms(posting_lists["term"]), sizes)
    hits, matched_anchors = anchor_filter.scan(token_hashes)

    radius = anchor_filter.longest + slop
    starts, ends = merge_spans(
        (hits - radius).clip(0), (hits + radius).clip(0, len(token_hashes))
    )
    retained_indices = np.flatnonzero(
        ~uncovered_mask((starts, ends), len(token_hashes))[positions]
    )
    offsets = np.searchsorted(retained_indices, lengths_to_offsets(sizes))
    retained_positions = to_binary(positions[retained_indices], offsets)
    sizes = np.diff(offsets)
    has_overlap = np.searchsorted(ends, doc_starts, "right") < np.searchsorted(
        starts, doc_starts + doc_lengths
    )
    tables = [
        pa.table(
            {
                "term": posting_lists["term"],
                "positions": retained_positions,
                "count": sizes,
            }
        ).filter(sizes > 0),
        doc_entries.filter(has_overlap),
        pa.table({"anchor": matched_anchors}),
    ]
    pruned = pa.concat_tables(tables, promote_options="default")
    return pruned.add_column(
        0, "segment", pa.repeat(entries["segment"][0], len(pruned))
    )


class _Postings:
    """A segment's posting lists, packed into one sorted array of (term id, position) keys."""

    def __init__(self, posting_lists: pa.Table):
        self._terms = posting_lists["term"].combine_chunks()
        # Append an empty posting list to represent all terms missing from the segment.
        self.sizes = np.append(posting_lists["count"].to_numpy(), 0)
        self._firsts = lengths_to_offsets(self.sizes)
        self._positions = from_binary(posting_lists["positions"])[0].view("<u4")
        keys = (
            lengths_to_parent_indices(self.sizes) << _POSITION_BITS
        ) | self._positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def numbers(self, terms: pa.Array) -> np.ndarray:
        term_ids = pc.index_in(terms, self._terms).fill_null(len(self._terms))
        return term_ids.to_numpy().astype(np.int64)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            concat_ranges(self._firsts[term_ids], self.sizes[term_ids])
        ].astype(np.int64)

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after its entry in `min_positions`."""
        base_keys = term_ids << _POSITION_BITS
        next_keys = self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
        return np.minimum(next_keys - base_keys, _SENTINEL_POSITION)


def _search_segment(entries: pa.Table, lookups: pa.Table, *, slop: int) -> pa.Table:
    postings = _Postings(entries.filter(entries["term"].is_valid()))
    phrase_idx, starts, ends = np.hstack(
        [np.empty((3, 0), int), *_match_phrases(postings, lookups, slop)]
    )
    doc_entries = entries.filter(entries["first"].is_valid())
    doc_entries = doc_entries.sort_by([("first", "ascending"), ("count", "ascending")])
    doc_starts = doc_entries["first"].to_numpy()
    doc_lengths = doc_entries["count"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    matches = {
        "document": doc_entries["document"].take(doc_idx),
        "phrase_id": lookups["phrase_id"].take(phrase_idx),
        "start": starts - doc_starts[doc_idx],
        "end": ends - doc_starts[doc_idx],
    }
    return pa.table(matches).filter(matches["end"] <= doc_lengths[doc_idx])


def _match_phrases(
    postings: _Postings, lookups: pa.Table, slop: int
) -> Iterator[np.ndarray]:
    """Intersect posting lists, rarest term first. Yield stacked phrase indices, starts and ends."""
    term_ids = postings.numbers(pc.list_flatten(lookups["terms"]))
    lengths = pc.list_value_length(lookups["terms"]).to_numpy()
    base_offsets = lengths_to_offsets(lengths)[:-1]
    order = np.lexsort(
        (postings.sizes[term_ids], lengths_to_parent_indices(lengths))
    ) - np.repeat(base_offsets, lengths)
    rarest_terms = term_ids[base_offsets + order[base_offsets]]
    for batch in batch_slices(
        postings.sizes[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        phrase_idx = batch.start + lengths_to_parent_indices(
            postings.sizes[rarest_terms[batch]]
        )
        max_starts = (
            postings.positions(rarest_terms[batch]) - order[base_offsets[phrase_idx]]
        )
        starts = max_starts[:, None] - np.arange(slop + 1)
        candidates = np.unique(
            ((phrase_idx[:, None] << _POSITION_BITS) + starts)[starts >= 0]
        )
        phrase_idx, starts = np.divmod(candidates, 2**_POSITION_BITS)
        for step in range(1, lengths[batch].max()):
            offsets = order[
                base_offsets[phrase_idx] + np.minimum(step, lengths[phrase_idx] - 1)
            ]
            positions = postings.next_position(
                term_ids[base_offsets[phrase_idx] + offsets], starts + offsets
            )
            within_slop = positions <= starts + offsets + slop
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]

        # Proximity is not enough: the terms must occur in order, with the first at the start.
        ends = starts.copy()
        for offset in range(lengths[phrase_idx].max(initial=0)):
            has_next = offset < lengths[phrase_idx]
            next_terms = term_ids[base_offsets[phrase_idx[has_next]] + offset]
            ends[has_next] = postings.next_position(next_terms, ends[has_next]) + 1
        matches_start = (
            postings.next_position(term_ids[base_offsets[phrase_idx]], starts) == starts
        )
        is_match = matches_start & (ends - starts <= lengths[phrase_idx] + slop)
        yield np.stack((phrase_idx, starts, ends))[:, is_match]
