"""Find license names and notices in documents by diagonal voting.

Each word n-gram shared by a document and a template votes for a diagonal: its document position
minus its template position. An exact copy puts all its votes on one diagonal, while an inserted or
deleted word shifts the subsequent votes to an adjacent diagonal.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from windrow.llm.arrays import lengths_to_offsets, to_lists, to_structs
from windrow.llm.frames import document_key, map_texts, store
from windrow.llm.license_texts import TEMPLATES, Template
from windrow.llm.words import NON_ALPHANUMERIC, WordSpans, rolling_hashes
from windrow.operators.reuse import with_column_computed_once

_NGRAMS_TYPE = "struct<n_words: long, grams: array<struct<width: long, hash: long, position: long>>>"
_SPAN_TYPE = "struct<start: long, end: long, matched: long>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 4,
    min_score: float = 0.7,
    max_drift: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_words` and template `matches`, sorted by position.

    A match has `start` and exclusive `end` word offsets, the template's `name` and `label`, and a
    `score` of at least `min_score`. The score is the number of words matched in order, divided by
    the template or span length, whichever is greater. Words are runs of ASCII letters, digits and
    non-ASCII characters, with only A-Z lowercased. Templates of up to `ngram_size` words must match
    exactly. In longer ones, edits may shift words by `max_drift` times the template length.

    Null or empty texts have no words, and long texts are never truncated. Each input row produces
    one output row, even with a null or duplicate id. Other columns are ignored, and empty input
    returns an empty DataFrame. Ties between neighbouring diagonals go to the earlier one.
    """
    if ngram_size < 1 or max_drift <= 0:
        raise ValueError(
            f"gram_words and max_drift must be positive: {ngram_size}, {max_drift}"
        )
    hasher = _TemplateNgramHasher(templates, ngram_size)
    doc_key = document_key(id_column, text_column)
    hashed = docs.select(
        doc_key, map_texts(text_column, hasher.of_texts, _NGRAMS_TYPE).alias("text")
    )
    hashed = store(hashed.select("document", "text.*"))
    # Safe to broadcast: the size depends on the caller's templates, not on the corpus.
    template_ngrams = broadcast(docs.sparkSession.createDataFrame(hasher.places))
    votes = hashed.select("document", inline("grams")).join(
        template_ngrams, ["width", "hash"]
    )
    matches = _verify_bands(_build_diagonal_bands(votes, max_drift), min_score)
    doc_matches = matches.groupBy("document").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    return hashed.join(doc_matches, "document", "left").select(
        col("document.id").alias(id_column),
        "n_words",
        coalesce("matches", array()).alias("matches"),
    )


class _TemplateNgramHasher:
    """Computes rolling n-gram hashes over template word ids, in a base above the vocabulary size.

    Hashes are collision-free as long as `base**n` is less than 2**64.
    """

    def __init__(self, templates: Sequence[Template], ngram_size: int):
        names, labels, texts = (
            pa.array([getattr(template, field) for template in templates], pa.string())
            for field in Template._fields
        )
        words = WordSpans(texts, NON_ALPHANUMERIC, lower=True)
        self._vocabulary = words.spellings().unique()
        word_ids = self._numbers(words)
        widths = np.minimum(words.counts, ngram_size)
        all_word_ids = np.arange(len(self._vocabulary) + 1)
        self._is_used = {
            int(width): np.isin(all_word_ids, word_ids[widths[words.rows()] == width])
            for width in np.unique(widths[widths > 0])
        }
        rows, ngrams = self._grams(words)
        columns = {
            "width": ngrams.field("width"),
            "hash": ngrams.field("hash"),
            "place": ngrams.field("position"),
            "name": names.take(rows),
            "label": labels.take(rows),
            "size": words.counts[rows],
        }
        self.places = pa.table(columns).filter(
            columns["width"].to_numpy() == widths[rows]
        )

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Return the word count and hashed n-grams of each text."""
        words = WordSpans(texts, NON_ALPHANUMERIC, lower=True)
        rows, ngrams = self._grams(words)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_structs(n_words=words.counts, grams=to_lists(ngrams, offsets))

    def _numbers(self, words: WordSpans) -> np.ndarray:
        word_ids = pc.index_in(words.spellings(), self._vocabulary)
        return word_ids.fill_null(len(self._vocabulary)).to_numpy()

    def _grams(self, words: WordSpans) -> tuple[np.ndarray, pa.Array]:
        """Return row indices and n-grams, skipping n-grams with a word no template can match."""
        word_ids = self._numbers(words)
        chunks = [np.empty((4, 0), np.int64)]
        base = (len(self._vocabulary) + 2) | 1
        for width, is_used in self._is_used.items():
            starts = words.window_starts(width)
            prefix_sums = lengths_to_offsets(is_used[word_ids])
            starts = starts[prefix_sums[starts + width] - prefix_sums[starts] == width]
            hashes = rolling_hashes(word_ids.astype(np.uint64), width, base)[
                starts
            ].astype(np.int64)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            chunks.append(
                [rows, np.full(len(rows), width), hashes, starts - words.offsets[rows]]
            )
        ngrams = np.hstack(chunks)
        rows, widths, hashes, positions = ngrams[
            :, np.argsort(ngrams[0], kind="stable")
        ]
        return rows, to_structs(width=widths, hash=hashes, position=positions)


def _build_diagonal_bands(votes: DataFrame, max_drift: float) -> DataFrame:
    """Group votes by diagonal and merge each local maximum with its neighbours into a band."""
    template_columns = ["name", "label", "size", "width"]
    diagonal = (col("position") - col("place")).alias("diagonal")
    diagonals = votes.groupBy("document", *template_columns, diagonal).agg(
        collect_set(struct("position", "place")).alias("votes")
    )
    # Occurrences of a template that is a single n-gram are never merged, even when adjacent.
    drift = when(col("size") > col("width"), col("size") * max_drift).otherwise(0.5)
    diagonal_window = Window.partitionBy("document", "name").orderBy(
        col("diagonal") / drift
    )
    band_window = diagonal_window.rangeBetween(-1, 1)
    rank_key = struct(size("votes"), -col("diagonal"))
    return diagonals.select(
        "document",
        *template_columns,
        flatten(collect_list("votes").over(band_window)).alias("votes"),
        (rank_key == F.max(rank_key).over(band_window)).alias("leads"),
    ).filter("leads")


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Return a `match` for each band whose words in template order score at least `min_score`."""
    candidates = bands.filter(size("votes") * col("width") >= min_score * col("size"))
    spans = with_column_computed_once(
        candidates, "span", arrow_udf(_find_ordered_spans, _SPAN_TYPE)("votes", "width")
    )
    start = col("span.start")
    end = col("span.end")
    score = col("span.matched") / greatest("size", end - start)
    match = struct(start, end, "name", "label", score.alias("score"))
    return spans.filter(score >= min_score).select("document", match.alias("match"))


def _find_ordered_spans(bands: pa.Array, widths: pa.Array) -> pa.Array:
    spans = np.zeros((3, len(bands)), np.int64)
    for row, (votes, width) in enumerate(zip(bands.to_pylist(), widths.to_pylist())):
        chain = np.array(
            _find_longest_chain([(vote["position"], vote["place"]) for vote in votes])
        )
        new_word_counts = np.diff(chain, axis=0).min(axis=1).clip(max=width)
        spans[:, row] = chain[0, 0], chain[-1, 0] + width, width + new_word_counts.sum()
    return to_structs(start=spans[0], end=spans[1], matched=spans[2])


def _find_longest_chain(votes: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Find the longest subsequence of votes increasing in both positions, by patience sorting."""
    tail_positions = []
    tail_votes = []
    predecessors = {}
    for vote in sorted(votes, key=lambda vote: (vote[0], -vote[1])):
        length = bisect_left(tail_positions, vote[1])
        predecessors[vote] = tail_votes[length - 1] if length else None
        tail_positions[length : length + 1], tail_votes[length : length + 1] = [
            vote[1]
        ], [vote]
    chain = [tail_votes[-1]]
    while predecessors[chain[-1]]:
        chain.append(predecessors[chain[-1]])
    return chain[::-1]
