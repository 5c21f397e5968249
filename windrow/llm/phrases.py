"""Content-defined chunking, which splits identical passages at the same boundaries.

The boundaries form a string synchronizing set (Kempa and Kociumaka, STOC 2019). A position is an
anchor if the minimum hash in the window of byte n-grams starting there is the first or the last. A
phrase runs from one anchor to the end of the next anchor's window, so adjacent phrases overlap.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from windrow.llm.arrays import (
    Spans,
    splitmix64_finalize,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from windrow.llm.words import BASE, OTHER_BASE, rolling_hashes

_GROUP_BYTES = 4

# Knuth's multiplier for hashing 32-bit integers.
_MULTIPLIER = 2654435761

# Number of spans or bytes hashed per batch, small enough to stay in the CPU cache.
_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class PhraseChunker:
    """The coarsest chunker for which every `min_bytes`-byte string contains a complete phrase."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.max_gap < 1:
            raise ValueError(
                f"Repeats must be at least 6 bytes long, not {self.min_bytes}"
            )

    @property
    def max_gap(self) -> int:
        """The number of consecutive positions guaranteed to contain an anchor (two on average)."""
        return (self.min_bytes + 1 - _GROUP_BYTES) // 3

    @property
    def overlap(self) -> int:
        """The number of bytes that determine whether a position is an anchor."""
        return self.max_gap + _GROUP_BYTES

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Spans:
        """Return the ordered phrase spans of the texts that start at `offsets` in `data`."""
        anchors = self._anchors(data)
        starts = anchors[:-1]
        ends = anchors[1:] + self.overlap
        within_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
        return starts[within_text], ends[within_text]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.overlap:
            return np.empty(0, np.int64)
        ngrams = np.ndarray(len(data) - _GROUP_BYTES + 1, "<u4", data, strides=(1,))
        hashes = ((ngrams * _MULTIPLIER) >> 16).astype(np.uint16)
        window_min, width, gap = hashes, 1, self.max_gap
        while width < gap:
            step = min(width, gap - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        return np.flatnonzero(
            (hashes[:-gap] <= window_min[1:]) | (hashes[gap:] < window_min[:-1])
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit XXH3 hash of each byte span, as two rows of 64-bit halves."""
    content, digests = data.tobytes(), bytearray()
    for batch_start in range(0, len(starts), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        spans = [
            content[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        digests += b"".join(map(xxhash.xxh3_128_digest, spans))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T


def compute_rolling_hashes(
    data: np.ndarray, start_ranges: Spans, length: int
) -> np.ndarray:
    """Return two rows of rolling hashes for `length`-byte windows starting in `start_ranges`."""
    starts = start_ranges[0]
    counts = start_ranges[1] - start_ranges[0]
    sizes = counts + length - 1
    byte_hashes = splitmix64_finalize(np.arange(1, 257, dtype=np.uint64))
    hash_batches = [np.empty((2, 0), np.uint64)]
    for batch in batch_slices(sizes, _BATCH_SIZE):
        token_hashes = byte_hashes[data[concat_ranges(starts[batch], sizes[batch])]]
        window_starts = concat_ranges(
            lengths_to_offsets(sizes[batch])[:-1], counts[batch]
        )
        hash_batches.append(
            [
                rolling_hashes(token_hashes, length, base)[window_starts]
                for base in (BASE, OTHER_BASE)
            ]
        )
    return np.concatenate(hash_batches, axis=1)
