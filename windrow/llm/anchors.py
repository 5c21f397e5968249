"""Prefilter phrase searches with anchors: n-grams of a phrase, at least one intact in any match.

In a large corpus almost every term occurs in almost every segment, but an n-gram occurs in few.
Anchors are compared by hash, so they can rule out a match but cannot confirm one.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bit_or,
    call_function,
    collect_set,
    count,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from windrow.llm.arrays import from_binary, lengths_to_offsets
from windrow.llm.words import rolling_hashes, hash_spans

# Each distinct width costs one pass over a segment. Longer phrases are anchored by a subphrase.
_MAX_ANCHOR_WIDTH = 16

# A hash's top bits select a 64-bit word of the filter; these shifts select four bits in that word.
_BIT_SHIFTS = (16, 22, 28, 34)

# Caps the filter at 16 MB. The false positive rate rises beyond roughly four million anchors.
_MAX_SLOT_BITS = 21

_POSITION_BATCH_SIZE = 2**16


def with_anchors(phrases: DataFrame, slop: int) -> DataFrame:
    """Explode phrases to one row per anchor, adding its hash (`anchor`) and term count (`width`).

    Each phrase gets `slop + 1` n-grams that share no gap between terms, so inserting `slop` words
    leaves at least one intact. Phrases too short for this are anchored by their longest term.
    """
    width = least(
        ((size("terms") - 1) / (slop + 1)).cast("int") + 1, lit(_MAX_ANCHOR_WIDTH)
    )
    indices = sequence(lit(0), lit(slop))
    ngrams = transform(indices, lambda i: F.slice("terms", i * (width - 1) + 1, width))
    terms_with_length = transform(
        "terms", lambda term: struct(length(term), term.alias("term"))
    )
    ngrams = when(width > 1, ngrams).otherwise(
        array(array(array_max(terms_with_length)["term"]))
    )
    anchor_columns = {
        "anchor": arrow_udf(_hash_ngrams, "long")("run"),
        "width": size("run"),
    }
    return (
        phrases.withColumn("run", explode(ngrams))
        .withColumns(anchor_columns)
        .drop("run")
    )


def hash_terms(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a 64-bit hash of each term."""
    data, offsets = from_binary(terms)
    return hash_spans(data, offsets[:-1], offsets[1:])


class AnchorBloomFilter:
    """A Bloom filter of materialized anchors, with no false negatives and ~0.1% false positives.

    `longest` is the maximum number of terms in any of the anchored phrases.
    """

    def __init__(self, anchored_phrases: DataFrame):
        stats = anchored_phrases.agg(
            count("*"), collect_set("width"), F.max(size("terms"))
        )
        num_anchors, self._widths, max_terms = stats.first()
        self.longest = max_terms or 0
        slot_bits = min(max(num_anchors.bit_length() - 1, 1), _MAX_SLOT_BITS)
        self._slot_shift = 64 - slot_bits
        slot = shiftrightunsigned("anchor", self._slot_shift).cast("int").alias("slot")
        bit_positions = [
            shiftright("anchor", shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        ]
        bit_masks = [
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        ]
        word = bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("word")
        slot_words = anchored_phrases.groupBy(slot).agg(word).toArrow()
        self._words = np.zeros(2**slot_bits, np.uint64)
        self._words[slot_words["slot"].to_numpy()] = (
            slot_words["word"].to_numpy().view(np.uint64)
        )

    def scan(self, term_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and distinct hashes of candidate anchors in `term_hashes`."""
        candidates = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(term_hashes), _POSITION_BATCH_SIZE):
            for width in self._widths:
                hashes = rolling_hashes(
                    term_hashes[offset : offset + _POSITION_BATCH_SIZE + width - 1],
                    width,
                )
                positions = self._admitted(hashes)
                candidates.append(
                    np.stack((offset + positions, hashes[positions].view(np.int64)))
                )
        starts, anchors = np.hstack(candidates)
        return starts, np.unique(anchors)

    def _admitted(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        words = self._words[hashes >> self._slot_shift]
        for shift in _BIT_SHIFTS:
            matches = np.flatnonzero((words >> ((hashes >> shift) & 63)) & 1)
            positions = positions[matches]
            words = words[matches]
            hashes = hashes[matches]
        return positions


def _hash_ngrams(runs: pa.Array) -> pa.Array:
    term_hashes = hash_terms(pc.list_flatten(runs))
    widths = pc.list_value_length(runs).to_numpy()
    starts = lengths_to_offsets(widths)[:-1]
    hashes = np.empty(len(runs), np.uint64)
    for width in np.unique(widths):
        hashes[widths == width] = rolling_hashes(term_hashes, width)[
            starts[widths == width]
        ]
    return pa.array(hashes.view(np.int64))
