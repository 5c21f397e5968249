"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, using the largest n with
at least one match. The predicted language has the highest mean score over all words in the text.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    log,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from windrow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_lists,
    to_structs,
)
from windrow.llm.frames import map_texts, store, with_struct_fields
from windrow.llm.words import WHITESPACE, WordSpans, hash_spans
from windrow.session import get_shuffle_partitions

UNDETERMINED = "und"

# Bytes of text per batch. Each distinct word is scored only once per batch.
_BROADCAST_BYTES = 4 * 2**20

# Sentinel n-gram size under which whole words are stored.
_WHOLE_WORD_SIZE = 0


@dataclass(frozen=True)
class _FrequencyTable:
    """Sparse lookup table from word or n-gram hashes to per-language log frequencies.

    Log frequencies are relative to the baseline for a term unseen in that language.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    def mean_scores(
        self, hashes: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean score per language over known hashes, and whether it has any."""
        positions = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        positions, word_indices = (
            positions[positions >= 0],
            word_indices[positions >= 0],
        )
        language_counts = self.offsets[positions + 1] - self.offsets[positions]
        entries = concat_ranges(self.offsets[positions], language_counts)
        flat_indices = (
            np.repeat(word_indices, language_counts) * shape[1]
            + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.scores[entries], shape[0] * shape[1]
        ).reshape(shape)
        known_counts = np.bincount(word_indices, minlength=shape[0])
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, most common first, with word and n-gram frequency tables indexed by size."""

    languages: list[str]
    frequencies: list[_FrequencyTable]
    folding: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        words, has_letter = _extract_letter_words(texts, self.folding)
        encoded = words.spellings().dictionary_encode()
        rows = words.rows()
        scores = self._word_scores(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        totals = [
            np.bincount(rows, lang_scores[word_ids], len(texts))
            for lang_scores in scores.T
        ]
        # Add a fallback candidate for UNDETERMINED, selected only when no language can be.
        is_identifiable = has_letter & bool(self.languages)
        means = np.vstack([*totals, np.full(len(texts), -1e9)]) / np.maximum(
            words.counts, 1
        )
        predictions = np.where(
            is_identifiable, means.argmax(axis=0), len(self.languages)
        )
        probs = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_structs(
            lang_pred=labels.take(predictions),
            score=np.where(is_identifiable, probs, 0.0),
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        data, offsets = from_binary(pc.binary_join_element_wise(b" ", words, b" ", b""))
        shape = (len(words), len(self.languages))
        unscored = np.arange(len(words))
        hashes = hash_spans(data, offsets[:-1] + 1, offsets[1:] - 1)
        scores, is_known = self.frequencies[_WHOLE_WORD_SIZE].mean_scores(
            hashes, unscored, shape
        )
        char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        word_starts = np.searchsorted(char_offsets, offsets)
        for size in range(len(self.frequencies) - 1, 0, -1):
            unscored = unscored[~is_known]
            counts = np.maximum(
                word_starts[unscored + 1] - word_starts[unscored] - size + 1, 0
            )
            ngram_starts = concat_ranges(word_starts[unscored], counts)
            hashes = hash_spans(
                data, char_offsets[ngram_starts], char_offsets[ngram_starts + size]
            )
            scores[unscored], is_known = self.frequencies[size].mean_scores(
                hashes, lengths_to_parent_indices(counts), (len(unscored), shape[1])
            )
        return scores


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    max_ngram_size: int = 4,
    min_frequency: float = 1e-5,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit word and character n-gram frequencies on about `examples_per_language` texts per language.

    Texts are sampled and deduplicated by hash. A word is a lowercased run of letters and combining
    marks. Terms below `min_frequency` in a language are pruned and handled by backoff, so the model
    has at most `1 / min_frequency` entries per language and n-gram size.

    Rows with a null text or language are ignored, as are other columns.
    """
    spark = docs.sparkSession
    folding_table = _build_case_folding_table()
    language = col(language_column).cast("string").alias("language")
    labelled = docs.select(language, col(text_column).alias("text")).dropna()
    labelled = labelled.withColumn("hash", xxhash64("text"))
    text_counts = store(
        labelled.groupBy("language").agg(approx_count_distinct("hash").alias("texts"))
    )
    sampled = labelled.join(text_counts, "language").filter(
        pmod("hash", "texts") < examples_per_language
    )
    repartitioned = sampled.repartition(get_shuffle_partitions(spark), "hash")
    examples = repartitioned.dropDuplicates(["hash", "language"])

    def tokenize(texts: pa.Array) -> pa.Array:
        words, _ = _extract_letter_words(texts, folding_table)
        return to_lists(words.spellings().view(pa.string()), words.offsets)

    word = explode(map_texts("text", tokenize, "array<string>")).alias("word")
    vocabulary = examples.select("language", word).groupBy("language", "word").count()
    counts = store(_count_ngrams(vocabulary, max_ngram_size))
    totals = store(
        counts.groupBy("language", "size").agg(F.sum("count").alias("total"))
    )
    frequency = col("count") / col("total")
    entries = (
        counts.join(totals, ["language", "size"])
        .filter(frequency >= min_frequency)
        .select(
            "language",
            "size",
            "gram",
            log(frequency / (min_frequency / 2)).alias("score"),
        )
        .toArrow()
    )
    labels = [
        row.language
        for row in sorted(text_counts.collect(), key=lambda row: (-row.texts, row))
    ]
    by_size = [
        entries.filter(pc.field("size") == size) for size in range(max_ngram_size + 1)
    ]
    return LanguageModel(
        labels,
        [_build_frequency_table(table, labels) for table in by_size],
        folding_table,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score`, the softmax of the mean per-word log likelihoods.

    Existing columns with these names are replaced. Predictions depend only on the text, whatever
    its length, so duplicate rows get the same result. Ties go to the language with the most
    examples. Null texts and texts without letters get `und` with a score of 0, as do all texts if
    the model has no languages. Empty input returns an empty DataFrame.
    """
    schema = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs, map_texts(text_column, model.identify, schema, _BROADCAST_BYTES)
    )


def _count_ngrams(vocabulary: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count whole words and the character n-grams of space-padded words, per language."""
    size = col("size")
    padded = concat(lit(" "), "word", lit(" "))
    sizes = sequence(lit(_WHOLE_WORD_SIZE), least(lit(max_ngram_size), length(padded)))
    last_start = when(size == _WHOLE_WORD_SIZE, 1).otherwise(length(padded) - size + 1)
    ngram = array_join(F.slice("characters", col("first"), size), "")
    ngrams = (
        vocabulary.withColumn("characters", split(padded, ""))
        .select("*", explode(sizes).alias("size"))
        .select("*", explode(sequence(lit(1), last_start)).alias("first"))
        .withColumn(
            "gram", when(size == _WHOLE_WORD_SIZE, col("word")).otherwise(ngram)
        )
    )
    counts = ngrams.groupBy("language", "size", "gram").agg(
        F.sum("count").alias("count")
    )
    return counts.filter(col("gram") != " ")


def _build_frequency_table(entries: pa.Table, labels: list[str]) -> _FrequencyTable:
    data, offsets = from_binary(entries["gram"])
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    unique_hashes, language_counts = np.unique(hashes, return_counts=True)
    languages = pc.index_in(
        entries["language"], pa.array(labels, pa.string())
    ).to_numpy()
    scores = entries["score"].to_numpy()
    return _FrequencyTable(
        unique_hashes,
        lengths_to_offsets(language_counts),
        languages[order],
        scores[order],
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.frombuffer("".join(folded).encode("utf-32-le"), "<u4")


def _extract_letter_words(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[WordSpans, np.ndarray]:
    """Return the case-folded words and whether each text contains a letter, not just marks."""
    folded = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        folded.append(folding_table.take(code_points).tobytes().decode("utf-32-le"))
    has_letter = np.array([any(map(str.isalpha, text)) for text in folded], bool)
    return WordSpans(pa.array(folded, pa.large_string()), WHITESPACE), has_letter
