"""Predict a file's collection from its word counts.

The model is naive Bayes with Jelinek-Mercer smoothing: each collection's word frequencies are
interpolated equally with those of the whole training set. Words unseen in a collection add nothing
to its score, so the model is a sparse table over the full vocabulary and inference is a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, max_by, struct

from windrow.functions.times import to_utc_date
from windrow.operators.joins import lookup_join
from windrow.operators.reuse import materialize
from windrow.operators.words import count_words
from windrow.parquet import write_parquet

# Weights are fixed-point integers, so scores do not depend on summation order.
_WEIGHT_SCALE = 1_000_000
_WEIGHTS_SCHEMA = "word string, collection string, weight long"
_COLLECTIONS_SCHEMA = "collection string, count long"


def split_for_training(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labeled files that landed before the latest UTC landing day, and all others."""
    latest_day = files.agg(F.max(to_utc_date("landed_at"))).first()[0]
    is_training = col("collection").isNotNull() & (
        to_utc_date("landed_at") < lit(latest_day)
    )
    return files.filter(is_training), files.filter(~is_training)


def train(lines: DataFrame, files: DataFrame, model_path: str) -> None:
    """Train on files that all have a `collection` label and save the model to a new directory."""
    labeled_lines = lookup_join(lines, files.select("file_id", "collection"), "file_id")
    counts = materialize(count_words(labeled_lines, "collection"))
    sizes = materialize(counts.groupBy("collection").agg(F.sum("count").alias("size")))
    corpus_freq = (
        F.sum("count").over(Window.partitionBy("word"))
        / sizes.agg(F.sum("size")).scalar()
    )
    log_ratio = log1p(col("count") / col("size") / corpus_freq)
    weights = lookup_join(counts, sizes, "collection").select(
        "word", "collection", (log_ratio * _WEIGHT_SCALE).cast("long").alias("weight")
    )
    write_parquet(weights, f"{model_path}/weights")
    write_parquet(files.groupBy("collection").count(), f"{model_path}/collections")


def predict(lines: DataFrame, files: DataFrame, model_path: str) -> DataFrame:
    """Add each file's `predicted` collection using a saved model.

    Files with no known words fall back to the most common collection, or null for an empty model.
    """
    spark = lines.sparkSession
    weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{model_path}/weights")
    collections = spark.read.schema(_COLLECTIONS_SCHEMA).parquet(
        f"{model_path}/collections"
    )
    most_common = collections.agg(
        max_by("collection", struct("count", "collection"))
    ).scalar()
    counts = materialize(
        count_words(lookup_join(lines, files.select("file_id"), "file_id"), "file_id")
    )
    predictions = (
        lookup_join(counts, weights, "word")
        .groupBy("file_id", "collection")
        .agg(F.sum(col("count").cast("decimal(19)") * col("weight")).alias("score"))
        .groupBy("file_id")
        .agg(max_by("collection", struct("score", "collection")).alias("predicted"))
    )
    return files.join(predictions, "file_id", "left").withColumn(
        "predicted", coalesce("predicted", most_common)
    )
