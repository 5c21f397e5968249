"""Column functions for tokenization, UTF-8 encoding and decoding, and word count formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all, try_validate_utf8

# Word patterns: Unicode for files and posts, ASCII for message payloads.
UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_']+"
ASCII_WORD_PATTERN = r"[A-Za-z']+"


def extract_words(text: Column | str, pattern: str = UNICODE_WORD_PATTERN) -> Column:
    """Tokenize `text` into words, preserving order and case, without normalization."""
    return regexp_extract_all(text, lit(pattern), 0)


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload to a string; null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Encode a string as a UTF-8 binary payload."""
    return text.cast("binary")


def format_count(word: Column | str, count: Column | str) -> Column:
    """Format a word and its count as `word: count`."""
    return concat_ws(": ", word, count)
