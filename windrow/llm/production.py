"""Table readers and parameters shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from windrow.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from windrow.sources.recorded import table_path

# Document quality grades, from worst to best.
JUNK, TOXIC, CLEAN = range(3)

NUM_NEIGHBOURS = 10
SHINGLE_WORDS, NEAR_BITS = 3, 2
MIN_DUPLICATE_BYTES = 200
MIN_DUPLICATE_WORDS = 35
CONTAMINATION_WINDOW_WORDS = 10
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each labelled document's `grade` from `quality` and `toxic` (null if undetermined)."""
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(toxic == 1, TOXIC)
    grade = grade.when((quality == 1) & (toxic == 0), CLEAN)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of token ids that each fit in one sequence."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
