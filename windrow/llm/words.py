"""Vectorized word splitting and hashing for Arrow batches, without a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import (
    from_binary,
    splitmix64_finalize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary,
)

# Word separators: ASCII whitespace, or any non-alphanumeric ASCII character.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Two unrelated odd multipliers for polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans:
    """The words in a batch of texts, stored as UTF-8 byte spans. Null texts have no words.

    The words of text `i` are at `offsets[i]:offsets[i + 1]`. `lower` only lowercases ASCII letters.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes, lower: bool = False
    ):
        data, text_offsets = from_binary(texts)
        # Insert a space before, between and after the texts so no word crosses a text boundary.
        padded = np.insert(data, text_offsets, ord(" ")).tobytes()
        self.data = np.frombuffer(padded.lower() if lower else padded, np.uint8)
        word_byte_table = bytes(code not in separators for code in range(256))
        self._inside = np.frombuffer(padded.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(
            self.starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        lanes = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64_finalize(lanes + remaining_bytes.view(np.uint64) * BASE)

    lengths = ends - starts
    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_spans] - 1) // 8
    lane_offsets = 8 * concat_ranges(np.ones_like(extra_lanes), extra_lanes)
    span_indices = np.repeat(long_spans, extra_lanes)
    np.add.at(
        hashes,
        span_indices,
        hash_lanes(
            starts[span_indices] + lane_offsets, lengths[span_indices] - lane_offsets
        ),
    )
    return hashes


def rolling_hashes(tokens: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of `width` token hashes, in O(1) per window.

    Each hash is the sum of `tokens[i + j] * base**j`, computed as a difference of two prefix sums.
    """
    num_windows = max(len(tokens) - width + 1, 0)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(num_windows, pow(base, -1, 2**64), np.uint64))
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers
