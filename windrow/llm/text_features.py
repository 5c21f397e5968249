"""Feature hashing for text: bag-of-words features and thermometer-encoded text measures."""

import string

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import from_binary, splitmix64_finalize
from windrow.llm.ordinal import SparseMatrix
from windrow.llm.words import NON_ALPHANUMERIC, WordSpans

# Enough buckets that even a long benign text is unlikely to collide with a predictive word.
HASH_BITS = 31

# Word counts are normalized to a typical text length, with padding added to each text's length.
_TYPICAL_WORDS, _PADDING_WORDS = 300, 30

# A measure feature has the same value as a word that occurs this many times in a typical text.
_MEASURE_COUNT = 9

_SENTENCE_MARKS = ".,"


def extract_hashed_features(texts: pa.Array) -> SparseMatrix:
    """Return one row of hashed features per text: even columns for words, odd for measures.

    A word's value is the square root of its normalized frequency, so long and short texts are
    comparable. A measure sets one feature for every threshold it exceeds, so rare extreme values
    still activate known features.
    """
    words = WordSpans(texts, NON_ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    measures = _compute_text_measures(texts, words, hashes)
    measure_ids, rows, thresholds = np.nonzero(
        measures[..., None] > np.arange(measures.max(initial=0))
    )
    word_keys = _pack_cell_keys(words.rows(), hashes) & ~1
    measure_keys = (
        _pack_cell_keys(
            rows,
            splitmix64_finalize(
                (thresholds * len(measures) + measure_ids).astype(np.uint64)
            ),
        )
        | 1
    )
    cell_keys, counts = np.unique(
        np.append(word_keys, measure_keys), return_counts=True
    )
    rows = cell_keys >> HASH_BITS
    columns = cell_keys & (2**HASH_BITS - 1)
    scaled_counts = counts * _TYPICAL_WORDS / (words.counts + _PADDING_WORDS)[rows]
    return SparseMatrix(
        rows, columns, np.sqrt(np.where(columns & 1, _MEASURE_COUNT, scaled_counts))
    )


def _pack_cell_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (rows << HASH_BITS) | (hashes >> (64 - HASH_BITS)).astype(np.int64)


def _compute_text_measures(
    texts: pa.Array, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Return one row of binned values per measure: word count, word length and several ratios."""
    data, text_offsets = from_binary(texts)
    content = data.tobytes()
    byte_counts = np.maximum(np.diff(text_offsets), 1)
    word_counts = np.maximum(words.counts, 1)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def compute_char_ratio(characters: str) -> np.ndarray:
        mask = content.translate(bytes(chr(code) in characters for code in range(256)))
        return count_per_text(np.frombuffer(mask, bool), text_offsets) / byte_counts

    bigram_starts = words.window_starts(2)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    symbols = "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    )
    char_classes = string.ascii_uppercase, string.digits, _SENTENCE_MARKS, symbols, "\n"
    ratios = np.array(
        [
            *map(compute_char_ratio, char_classes),
            count_per_text(is_repeated, words.offsets) / word_counts,
        ]
    )
    # The square root gives small ratios finer bins than large ones.
    scaled_measures = (
        np.log2(1 + words.counts),
        4 * np.log2(1 + byte_counts / word_counts),
        *(8 * np.sqrt(ratios)),
    )
    return np.floor(scaled_measures)
