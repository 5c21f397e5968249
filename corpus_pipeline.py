"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes
the full output of the previous one. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, struct, when

from windrow.llm import production
from windrow.llm.decontamination import drop_contaminated
from windrow.llm.frames import store
from windrow.llm.packing import assemble_sequences, pack_pieces
from windrow.llm.quality import fit_quality_model, rate_documents
from windrow.llm.simhash import drop_near_duplicates
from windrow.llm.suffix_dedup import remove_repeated_bytes
from windrow.session import create_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least as likely to be clean as to be low quality or toxic.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If no
    document is labelled, all documents are kept.
    """
    model = fit_quality_model(docs, production.read_ratings(spark, sf_dir))
    nested_df = docs.select("text", struct("*").alias("row"))
    return (
        rate_documents(nested_df, model, min_grade=production.CLEAN)
        .filter("selected")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows are deduplicated to one row. Documents without words form a single cluster.
    """
    return drop_near_duplicates(docs, production.SHINGLE_WORDS, production.NEAR_BITS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of 200 bytes or more, and update `n_chars`.

    A document is dropped if only whitespace remains after removal. Documents with nothing to
    remove pass through unchanged, even if their text is null or empty.
    """
    other_columns = struct("*").dropFields("text").alias("row")
    nested_df = docs.select(
        "doc_id", "text", isnotnull("text").alias("has_text"), other_columns
    )
    deduped_df = remove_repeated_bytes(
        nested_df, production.MIN_DUPLICATE_BYTES, whole_characters=True
    )
    text = when(col("has_text"), col("kept_bytes").cast("string"))
    is_changed = col("n_removed") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length(text)).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_changed | text.rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Documents without words are kept, and duplicate rows are kept or dropped together.
    """
    benchmark_df = production.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, production.CONTAMINATION_WINDOW_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence.

    Null or empty text produces a piece containing only the EOS token. Duplicate rows are each
    packed separately.
    """
    pieces = production.tokenize(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces, production.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to the shared directory and reading it back."""
    docs = production.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    pieces = run(create_session("corpus_pipeline"), arguments.data_dir)
    assemble_sequences(pieces).write.parquet(arguments.output_dir)
