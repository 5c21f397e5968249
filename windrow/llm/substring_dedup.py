"""Remove duplicate passages by counting the Rabin-Karp hashes of sliding word windows."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.arrays import (
    Spans,
    merge_spans,
    lengths_to_offsets,
    uncovered_mask,
    split_spans_by_row,
    to_lists,
)
from windrow.llm.blocks import (
    BLOCK_BYTES,
    COUNT_REQUEST_SCHEMA,
    DocumentBlocks,
    BlockHashCounter,
    count_hashes,
)
from windrow.llm.frames import SPANS_TYPE
from windrow.llm.words import OTHER_BASE, WHITESPACE, WordSpans, rolling_hashes

_RESULT_SCHEMA = f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `window_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences may be in
    the same document and may overlap. Duplicates are detected on the original input, and every
    occurrence is removed, including the first.

    These output columns replace the text column and any existing columns with the same names:
    `n_words`, `n_removed`, `removed` (the maximal half-open intervals of word offsets) and
    `kept_text` (the remaining words, joined by single spaces).

    Null or empty text has no words, text is never truncated, and empty input gives empty output.
    Ids may be null or duplicated: each row is its own document, so duplicate rows match each other.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    blocks = DocumentBlocks(docs, id_column, text_column, block_bytes)
    num_buckets = blocks.count

    def count_windows(words: WordSpans) -> BlockHashCounter:
        token_hashes = words.hashes()
        starts = words.window_starts(window_words)
        hashes = rolling_hashes(token_hashes, window_words)[starts]
        return BlockHashCounter(
            hashes,
            rolling_hashes(token_hashes, window_words, OTHER_BASE)[starts],
            num_buckets,
        )

    def build_count_requests(block_id: int, rows: pa.Table) -> pa.Table:
        return count_windows(WordSpans(rows["text"], WHITESPACE)).messages(block_id)

    def remove_windows(block_id: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        words = WordSpans(rows["text"], WHITESPACE)
        starts = words.window_starts(window_words)[
            count_windows(words).repeated(responses)
        ]
        return _remove_word_spans(words, merge_spans(starts, starts + window_words))

    responses = count_hashes(blocks.map(build_count_requests, COUNT_REQUEST_SCHEMA))
    return blocks.replace_text(remove_windows, _RESULT_SCHEMA, responses)


def _remove_word_spans(words: WordSpans, spans: Spans) -> pa.Table:
    removed_spans, n_removed = split_spans_by_row(spans, words.offsets)
    kept_words = words.spellings().filter(uncovered_mask(spans, len(words)))
    kept_text = pc.binary_join(
        to_lists(kept_words, lengths_to_offsets(words.counts - n_removed)), b" "
    )
    return pa.table(
        {
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": removed_spans,
            "kept_text": kept_text.view(pa.string()),
        }
    )
