"""Discover topics in text files with Spark's variational latent Dirichlet allocation (LDA)."""

import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from windrow.functions.hashing import hash_bucket
from windrow.operators.joins import lookup_join
from windrow.operators.ordered import top_n_per_group
from windrow.operators.reuse import materialize
from windrow.operators.words import count_words
from windrow.parquet import write_parquet
from windrow.schemas import LONG, optional
from windrow.session import get_shuffle_partitions, new_work_dir

_RESULT_SCHEMA = "file_id long, topic int, weight double, leading_words string"
_PROBABILITIES_SCHEMA = "feature int, chances array<double>"


def find_topics(
    lines: DataFrame,
    topics: int = 10,
    steps: int = 20,
    leading: int = 8,
    features: int = 2**14,
    seed: int = 42,
) -> DataFrame:
    """Return the `weight` and `leading_words` of each `topic` for every file that contains words.

    A file's weights sum to 1. Every training iteration reads all files. The vocabulary is not
    filtered: all words are hashed into `features` buckets, and any can be a topic's top word.
    Counts are down-weighted by document frequency, so words common to all files do not rank highly.
    """
    counts = materialize(count_words(lines, "file_id"))
    num_files = counts.agg(count_distinct("file_id")).first()[0]
    if num_files == 0:
        return lines.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    rarity = ((1 - count("*") / (num_files + 1)) ** 2).alias("rarity")
    term_weights = lookup_join(
        counts, materialize(counts.groupBy("word").agg(rarity)), "word"
    ).select(
        "file_id",
        "word",
        hash_bucket(features, "word").alias("feature"),
        (col("count") * col("rarity")).alias("value"),
    )
    term_weights = materialize(term_weights)
    vectors = _build_feature_vectors(term_weights, features)
    model = LDA(
        k=topics,
        maxIter=steps,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        # Smooth priors keep early iterations from locking files into their initial topics.
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        topicConcentration=0.1,
    ).fit(vectors)
    topic_distribution = vector_to_array("topicDistribution").alias("mix")
    doc_topics = materialize(
        model.transform(vectors).select("file_id", topic_distribution)
    )
    labels = broadcast(_top_words_per_topic(term_weights, doc_topics, model, leading))
    weights = doc_topics.select("file_id", posexplode("mix").alias("topic", "weight"))
    return weights.join(labels, "topic", "left").select(
        *weights.columns, "leading_words"
    )


def _build_feature_vectors(term_weights: DataFrame, num_features: int) -> DataFrame:
    """Build a sparse vector of length `num_features` per file, using VectorUDT's storage format."""
    spark = term_weights.sparkSession
    entries = (
        term_weights.groupBy("file_id", "feature")
        .agg(F.sum("value").alias("value"))
        .repartition(get_shuffle_partitions(spark), "file_id")
        .groupBy("file_id")
        .agg(sort_array(collect_list(struct("feature", "value"))).alias("entries"))
    )
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_features).alias("size"),
        col("entries.feature").alias("indices"),
        col("entries.value").alias("values"),
    )
    path = new_work_dir(spark, "vectors")
    vectors = entries.select("file_id", vector_struct.alias("features"))
    write_parquet(vectors.sortWithinPartitions("file_id"), path)
    return spark.read.schema(
        StructType(optional(file_id=LONG, features=VectorUDT()))
    ).parquet(path)


def _top_words_per_topic(
    term_weights: DataFrame, doc_topics: DataFrame, model: LDAModel, leading: int
) -> DataFrame:
    """Return one row per topic with its top words by expected weighted count, joined by spaces.

    Each term weight is allocated across topics using its file's topic distribution, which
    disambiguates words whose hashes collide.
    """
    matrix = model.topicsMatrix().toArray()
    columns = {
        "feature": range(len(matrix)),
        "chances": list(matrix / matrix.sum(axis=0)),
    }
    # Broadcast the fixed-size model to avoid materializing a topic distribution with every term.
    probabilities = broadcast(
        term_weights.sparkSession.createDataFrame(
            pa.table(columns), _PROBABILITIES_SCHEMA
        )
    )
    joined = lookup_join(term_weights, doc_topics, "file_id").join(
        probabilities, "feature"
    )
    joint_probs = [
        col("mix")[topic] * col("chances")[topic] for topic in range(matrix.shape[1])
    ]
    expected_counts = (
        joined.withColumn("value", col("value") / sum(joint_probs))
        .groupBy("word")
        .agg(array(*(F.sum(col("value") * prob) for prob in joint_probs)).alias("uses"))
        .select("word", posexplode("uses").alias("topic", "uses"))
    )
    top_words = top_n_per_group(expected_counts, "topic", leading, desc("uses"), "word")
    ranked = sort_array(collect_list(struct("position", "word")))
    return top_words.groupBy("topic").agg(
        array_join(ranked["word"], " ").alias("leading_words")
    )
