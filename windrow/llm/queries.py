"""Corpus operators with their production parameters, as functions of `(spark, data_dir)`.

The queries read full tables and return digests instead of texts, token ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    sort_array,
    substring_index,
    when,
)

from windrow.llm import production
from windrow.llm.decontamination import find_contamination
from windrow.llm.hamming_search import find_nearest_codes, binarize_by_sign
from windrow.llm.language import fit_language_model, identify_languages
from windrow.llm.license_texts import BASE_PHRASES
from windrow.llm.licenses import scan_licenses
from windrow.llm.packing import pack_pieces
from windrow.llm.phrase_index import PhraseIndex
from windrow.llm.production import read_table
from windrow.llm.quality import fit_quality_model, rate_documents
from windrow.llm.simhash import assign_simhash_groups
from windrow.llm.substring_dedup import remove_repeated_windows
from windrow.llm.suffix_dedup import remove_repeated_bytes
from windrow.llm.warc import read_warc, write_warc
from windrow.session import new_work_dir


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest embeddings by sign-bit Hamming distance for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    num_bits = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        "vec_id", binarize_by_sign("embedding", num_bits).alias("code")
    )
    queries = codes.filter(col("vec_id") % 100 == 0)
    return find_nearest_codes(
        codes, queries, production.NUM_NEIGHBOURS, num_bits, id_column="vec_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `selected` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, production.read_ratings(spark, data_dir))
    rated_docs = rate_documents(
        docs.select("doc_id", "text"), model, min_grade=production.CLEAN
    )
    return rated_docs.drop("text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the result for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, production.MIN_DUPLICATE_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return their positions."""
    pieces = production.tokenize(read_table(spark, data_dir, "documents"))
    digests = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(digests, production.SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, with offsets for the three most common."""
    base_names = [template.name for template in BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["name"].isin(base_names))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word windows and summarize the result for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_windows(docs, production.MIN_DUPLICATE_WORDS).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = assign_simhash_groups(docs, production.SHINGLE_WORDS, production.NEAR_BITS)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, and read back metadata."""
    warc_dir = new_work_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    size = when(headers["warc-type"] == "revisit", content_length).otherwise(
        length("payload")
    )
    return read_warc(spark, warc_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches and summarize the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        index, items, production.CONTAMINATION_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
