"""Score document quality with an ordinal regression model trained on graded examples."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    when,
    xxhash64,
)

from windrow.llm.arrays import lengths_to_parent_indices, to_lists, to_structs
from windrow.llm.frames import map_texts, scratch_store, with_struct_fields
from windrow.llm.ordinal import SparseMatrix, fit_cumulative_logit, tail_probabilities
from windrow.llm.text_features import extract_hashed_features

_FEATURES_TYPE = "array<struct<column: int, value: float>>"
_RATING_TYPE = (
    "struct<expected_grade: double, tail_probability: double, selected: boolean>"
)


@dataclass(frozen=True)
class QualityModel:
    """Sorted feature hashes, their weights, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability distribution over `grades`."""
        scores = _project_features(extract_hashed_features(texts), self.features).times(
            self.weights, len(texts)
        )
        return -np.diff(
            tail_probabilities(scores, self.thresholds), prepend=1, append=0
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    min_z_score: float = 4.0,
    l2_penalty: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Fit a model on at most `max_examples` rated documents, sampled by a hash of their id.

    Grades are a small set of numbers, where higher is better. A feature is selected only if the
    examples containing it deviate from the rest by at least `min_z_score` standard errors at some
    threshold. Without this test, rare words in long documents would accumulate into noise.

    Ratings with a null id, a null grade or no matching document are ignored, as are extra columns.
    A document contributes one example per distinct grade. Null text is treated as empty, and if an
    id has several texts, the lexicographic maximum is used.
    """
    key = col(id_column).alias("id")
    grade = col(grade_column).cast("double").alias("grade")
    texts = docs.select(key, col(text_column).alias("text"))
    valid_ratings = (
        ratings.select(key, grade)
        .dropna()
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sampled_ratings = valid_ratings.orderBy(xxhash64("id"), "id", "grade").limit(
        max_examples
    )
    with scratch_store(docs.sparkSession) as materialize:
        by_example = texts.join(broadcast(sampled_ratings), "id").groupBy("id", "grade")
        examples = materialize(by_example.agg(F.max("text").alias("text")))
        features, effect_sizes = _select_significant_features(examples, min_z_score)
        vector = map_texts(
            "text", partial(_extract_feature_lists, features=features), _FEATURES_TYPE
        )
        sample = examples.select("id", "grade", vector.alias("vector")).toArrow()
    sample = sample.sort_by([("id", "ascending"), ("grade", "ascending")])
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    rows = lengths_to_parent_indices(pc.list_value_length(sample["vector"]).to_numpy())
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(sample["vector"]).flatten()
    )
    # Scale by effect size so that the most predictive features are regularized least.
    scaled = SparseMatrix(
        rows, columns.astype(np.int64), values * effect_sizes[columns]
    )
    weights, thresholds = fit_cumulative_logit(
        scaled, levels, len(features), l2_penalty
    )
    return QualityModel(features, weights * effect_sizes, grades, thresholds)


def rate_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of a grade >= `min_grade`) and `selected`.

    A document is selected if its tail probability is at least `min_probability`. Existing columns
    with these names are overwritten. Scores depend only on the text, which may be any length, so
    duplicate rows get the same score. Null text is treated as empty, and empty input gives empty
    output. A model trained on no examples returns null for both scores and selects every document.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        if len(model.grades):
            probabilities = model.chances(texts)
            expected_grade = (probabilities * model.grades).sum(axis=1)
            tail_probability = (
                probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
            )
        selected = pc.greater_equal(tail_probability, min_probability).fill_null(True)
        return to_structs(
            expected_grade=expected_grade,
            tail_probability=tail_probability,
            selected=selected,
        )

    return with_struct_fields(docs, map_texts(text_column, score_batch, _RATING_TYPE))


def _select_significant_features(
    examples: DataFrame, min_z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return significant feature hashes and their largest shifts in the share above a threshold."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    total = sum(grade_counts.values())
    doc_freq = F.count("*")
    effect_sizes = [lit(0.0)]
    for threshold in sorted(grade_counts)[:-1]:
        base_rate = (
            sum(count for grade, count in grade_counts.items() if grade > threshold)
            / total
        )
        effect_size = F.abs(count_if(col("grade") > threshold) / doc_freq - base_rate)
        std_error = sqrt(base_rate * (1 - base_rate) * (1 / doc_freq - 1 / (total + 1)))
        effect_sizes.append(when(effect_size >= min_z_score * std_error, effect_size))
    hashes = explode(
        map_texts("text", _extract_feature_lists, _FEATURES_TYPE)["column"]
    ).alias("hash")
    significant_features = (
        examples.select("grade", hashes)
        .groupBy("hash")
        .agg(array_max(array(*effect_sizes)).alias("effect"))
        .filter(col("effect") > 0)
        .toArrow()
        .sort_by("hash")
    )
    return (
        significant_features["hash"].to_numpy(),
        significant_features["effect"].to_numpy(),
    )


def _extract_feature_lists(
    texts: pa.Array, features: np.ndarray | None = None
) -> pa.Array:
    """Return each text's features keyed by hash, or only the given `features` keyed by index."""
    matrix = extract_hashed_features(texts)
    rows, columns, values = (
        matrix if features is None else _project_features(matrix, features)
    )
    entries = to_structs(
        column=columns.astype(np.int32), value=values.astype(np.float32)
    )
    return to_lists(entries, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _project_features(matrix: SparseMatrix, features: np.ndarray) -> SparseMatrix:
    """Filter the matrix to `features`, replacing each hash with its index in that array."""
    indices = pc.index_in(matrix.columns, pa.array(features)).fill_null(-1).to_numpy()
    return SparseMatrix(
        matrix.rows[indices >= 0], indices[indices >= 0], matrix.values[indices >= 0]
    )
