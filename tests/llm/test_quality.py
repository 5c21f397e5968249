"""Test ordinal regression against known parameters and the quality classifier on held-out text."""

import numpy as np
import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text
from windrow.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_logit,
    negative_log_likelihood,
    tail_probabilities,
)
from windrow.llm.quality import fit_quality_model, rate_documents

RATING_SCHEMA = "doc_id long, grade int"


def dense_to_sparse(matrix):
    return SparseMatrix(*np.nonzero(matrix), matrix[np.nonzero(matrix)])


def generate_graded_documents(doc_ids):
    """Yield synthetic junk, toxic and clean documents, graded 1, 3 and 5 respectively."""
    for doc_id in doc_ids:
        text = generate_text(doc_id, 60 + doc_id % 200)
        variants = [
            text.upper().replace(" ", "!! "),
            f"{text} grawlix snarf grawlix",
            text,
        ]
        yield doc_id, variants[doc_id % 3], 1 + 2 * (doc_id % 3)


@pytest.fixture(scope="module")
def model(spark):
    examples = list(generate_graded_documents(range(400)))
    ratings = [(doc_id, grade) for doc_id, _, grade in examples] + [
        (None, 1),
        (5, None),
        (0, 1),
        (-1, 9),
    ]
    docs_df = documents(
        spark,
        [(doc_id, text) for doc_id, text, _ in examples] * 2 + edge_case_documents(),
    )
    return fit_quality_model(
        docs_df, spark.createDataFrame(ratings, RATING_SCHEMA), max_examples=600
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = dense_to_sparse(rng.normal(size=(40, 5))), np.arange(40) % 4, 0.3
    params = rng.normal(size=8)
    steps = 1e-6 * np.eye(8)
    losses = [
        [
            negative_log_likelihood(params + delta, *loss_args)[0]
            for delta in (step, -step)
        ]
        for step in steps
    ]
    numerical_gradient = [
        (loss_plus - loss_minus) / 2e-6 for loss_plus, loss_minus in losses
    ]
    assert negative_log_likelihood(params, *loss_args)[1] == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([1.5, -0.7, 0.0])
    thresholds = np.array([-1.0, 0.2, 2.0])
    features = rng.normal(size=(20_000, 3))
    tail_probs = tail_probabilities(features @ weights, thresholds)
    levels = (rng.random((len(features), 1)) < tail_probs).sum(axis=1)
    fitted_params = fit_cumulative_logit(
        dense_to_sparse(features), levels, 3, ridge=0.0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_predicts_grades_of_held_out_documents(spark, model):
    held_out = list(generate_graded_documents(range(1000, 1150)))
    rated_df = rate_documents(
        documents(spark, [example[:2] for example in held_out]), model, 5
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    for (_, _, grade), row in zip(held_out, rated_df.orderBy("doc_id").collect()):
        assert abs(row.expected_grade - grade) < 1 and row.selected == (grade == 5)


def test_training_sample_is_deduplicated(spark):
    def fit_model(examples):
        docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
        ratings_df = spark.createDataFrame(
            [(doc_id, grade) for doc_id, _, grade in examples], RATING_SCHEMA
        )
        return fit_quality_model(docs_df, ratings_df, max_examples=90)

    baseline_model = fit_model(list(generate_graded_documents(range(90))))
    duplicates_model = fit_model(list(generate_graded_documents(range(90))) * 10)
    assert duplicates_model.grades.tolist() == [1, 3, 5]
    assert duplicates_model.weights.tolist() == baseline_model.weights.tolist()


def test_edge_case_ratings_depend_only_on_text(spark, model):
    docs_df = documents(spark, edge_case_documents())
    rating_by_text = {}
    rated_df = rate_documents(docs_df, model, min_grade=3)
    assert rated_df.columns == [*docs_df.columns, "tail_probability"]
    for row in rated_df.collect():
        rating = row.expected_grade, row.tail_probability
        assert 1 <= rating[0] <= 5 and 0 <= rating[1] <= 1
        assert rating_by_text.setdefault(row.text or "", rating) == rating
    assert rate_documents(documents(spark, []), model, 3).collect() == []


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, None, True)), ([(1, 0), (2, 0)], (0.0, 0.0, False))],
)
def test_model_handles_empty_or_single_grade_ratings(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    rated_df = rate_documents(
        docs_df,
        fit_quality_model(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA)),
        1,
    )
    result_df = rated_df.select("expected_grade", "tail_probability", "selected")
    assert result_df.collect() == [expected] * 2
