"""Queries on the recorded text files."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.summaries import estimate_word_counts, summarize_word_counts
from windrow.jobs.wordcount import build_word_index
from windrow.loads import Load
from windrow.models import classifier
from windrow.models.topics import find_topics
from windrow.operators.words import count_words
from windrow.reports import files, vocabulary
from windrow.session import new_work_dir
from windrow.sources.recorded import read_for_parsing, read_table


def document_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the text column of the documents table."""
    return count_words(read_for_parsing(spark, data_dir, "documents"), text="text")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their share of all occurrences."""
    return vocabulary.top_words(_lines(spark, data_dir))


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of word frequencies and their cumulative text coverage."""
    return vocabulary.frequency_spectrum(_lines(spark, data_dir))


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose counts differ between the file and message tokenizers."""
    return vocabulary.compare_tokenizers(_lines(spark, data_dir))


def word_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added words, removed words and count changes between consecutive landing days."""
    return vocabulary.daily_word_count_changes(
        _lines(spark, data_dir), _files(spark, data_dir)
    )


def wordcount_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using a Python UDF that normalizes case, ligatures and full-width characters."""
    return vocabulary.count_by_word_key(_lines(spark, data_dir), fold_spelling)


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the bigram graph."""
    return vocabulary.rank_words(_lines(spark, data_dir))


def word_count_summary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tracked term's count from a persisted fixed-size sketch."""
    summary_path = new_work_dir(spark, "word_summary")
    summarize_word_counts(_lines(spark, data_dir), summary_path, Load("recorded"))
    return estimate_word_counts(
        read_table(spark, data_dir, "track_terms"), summary_path
    )


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, words and distinct words per file to detect empty or anomalous inputs."""
    return files.file_stats(_lines(spark, data_dir), _files(spark, data_dir))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist an inverted index from words to the files and lines that contain them."""
    return build_word_index(_lines(spark, data_dir), new_work_dir(spark, "word_index"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords per file by TF-IDF."""
    return files.extract_keywords(_lines(spark, data_dir))


def file_collection_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a collection for the newest and the unlabeled files, training on the rest."""
    lines = _lines(spark, data_dir)
    model_path = new_work_dir(spark, "collection_model")
    training_files, prediction_files = classifier.split_for_training(
        _files(spark, data_dir)
    )
    classifier.train(lines, training_files, model_path)
    return classifier.predict(
        lines, prediction_files.select("file_id", "collection"), model_path
    )


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's topic distribution and the top words of each topic."""
    return find_topics(_lines(spark, data_dir))


def fold_spelling(word: str) -> str:
    """Apply NFKC normalization and case folding to a word."""
    return unicodedata.normalize("NFKC", word).casefold()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "text_lines")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")
