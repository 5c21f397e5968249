"""Reports on the words in each text file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    log,
    posexplode,
    posexplode_outer,
    size,
)

from windrow.functions.text import extract_words
from windrow.operators.joins import lookup_join
from windrow.operators.ordered import top_n_per_group
from windrow.operators.reuse import materialize
from windrow.operators.words import count_words


def file_stats(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count lines, words and distinct words per file; all metrics are 0 for an empty file."""
    words = lines.withColumn("length", length("value").cast("long")).select(
        "file_id",
        "length",
        posexplode_outer(extract_words("value")).alias("at", "word"),
    )
    has_no_words = col("at").isNull()
    stats = words.groupBy("file_id").agg(
        count_if(has_no_words | (col("at") == 0)).alias("lines"),
        count_if(has_no_words).alias("wordless_lines"),
        count("word").alias("words"),
        count_distinct("word").alias("distinct_words"),
        F.max("length").alias("longest_line"),
    )
    return files.select("file_id").join(stats, "file_id", "left").fillna(0)


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Return the `count`, number of matching `lines`, and first and last line per word and file.

    Each line's distinct words are prepended to its full word array, so a single aggregation can
    count both lines and occurrences.
    """
    words = col("words")
    exploded_words = (
        lines.select("file_id", "line_no", extract_words("value").alias("words"))
        .withColumn("distinct", array_distinct(words))
        .withColumn("distinct_words", size("distinct"))
        .select("*", posexplode(concat("distinct", words)).alias("at", "word"))
    )
    is_distinct_entry = col("at") < col("distinct_words")
    return exploded_words.groupBy("word", "file_id").agg(
        count_if(~is_distinct_entry).alias("count"),
        count_if(is_distinct_entry).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def extract_keywords(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` keywords per file by TF-IDF."""
    counts = materialize(count_words(lines, "file_id"))
    doc_frequencies = materialize(counts.groupBy("word").agg(count("*").alias("files")))
    num_files = counts.agg(count_distinct("file_id")).scalar()
    tf_idf = col("count") * log(num_files / col("files"))
    scored = lookup_join(counts, doc_frequencies, "word").withColumn("score", tf_idf)
    keywords = top_n_per_group(
        scored, "file_id", limit, F.round("score", 9).desc(), "word"
    )
    return keywords.select("file_id", "position", "word", "count", "files", "score")
