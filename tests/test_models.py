"""Test the trained models on held-out accuracy and against NumPy. Small inputs are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    DAY,
    assert_close,
    timestamp_at,
    make_df,
    make_message,
    rows,
    text_lines,
)
from windrow.models import classifier
from windrow.models.forecast import forecast_volume
from windrow.models.topics import find_topics
from windrow.plans.delivery import vote_volume_forecast
from windrow.plans.words import file_collection_classifier
from windrow.schemas import TEXT_FILE_SCHEMA
from windrow.session import get_shared_dir


def catalog(spark, files):
    records = [
        {
            "file_id": file_id,
            "path": "any",
            "collection": collection,
            "landed_at": timestamp_at(day * DAY),
        }
        for file_id, (collection, day) in files.items()
    ]
    return make_df(spark, records, TEXT_FILE_SCHEMA)


def classify(spark, tmp_path, files, texts):
    lines_df = text_lines(spark, texts)
    model_path = str(tmp_path / "model")
    training_df, inference_df = classifier.split_for_training(catalog(spark, files))
    classifier.train(lines_df, training_df, model_path)
    return dict(
        rows(
            classifier.predict(lines_df, inference_df, model_path),
            "file_id",
            "predicted",
        )
    )


def test_classifier_beats_majority_baseline_on_held_out_files(spark, recorded):
    result_df = file_collection_classifier(spark, str(recorded / "sf0.01"))
    held_out = rows(result_df.dropna(subset="collection"), "collection", "predicted")
    correct_count = sum(label == predicted for label, predicted in held_out)
    majority_count = max(Counter(label for label, _ in held_out).values())
    assert (correct_count - majority_count) / len(held_out) >= 0.3


def test_classifier_predicts_from_words_and_falls_back_to_majority_class(
    spark, tmp_path
):
    files = {1: ("sea", 0), 2: ("farm", 0), 3: ("farm", 0)}
    files |= {4: ("farm", 1), 5: (None, 0), 6: ("new", 1)}
    texts = {
        1: ["the ship sails"],
        2: ["the cow eats"],
        4: ["the ship"],
        5: ["unheard"],
    }
    assert classify(spark, tmp_path, files, texts) == {4: "sea", 5: "farm", 6: "farm"}


def test_classifier_predicts_null_without_training_files(spark, tmp_path):
    assert classify(spark, tmp_path, {1: ("sea", 0)}, {1: ["ship"]}) == {1: None}


def run_forecast(spark, counts):
    messages = [
        make_message(30 * window, None, publisher_id=publisher)
        for publisher, window in Counter(counts).elements()
    ]
    return rows(forecast_volume(make_df(spark, [*messages, make_message(DAY, None)])))


def reference_forecast(counts):
    features = {
        (publisher, window): [1, *(counts[publisher, window - lag] for lag in range(3))]
        for publisher, window in counts
    }
    windows = [window for _, window in counts]
    midpoint = (min(windows) + max(windows)) / 2
    training_keys = [
        (publisher, window) for publisher, window in counts if window < midpoint
    ]
    targets = [counts[publisher, window + 1] for publisher, window in training_keys]
    coefficients = np.linalg.lstsq(
        [features[key] for key in training_keys], targets, rcond=None
    )[0]
    return [
        (
            publisher,
            timestamp_at(30 * window),
            counts[publisher, window + 1],
            float(coefficients @ features[publisher, window]),
        )
        for publisher, window in sorted(counts.keys() - training_keys)
    ]


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(2)
    counts = Counter((rng.randrange(4), rng.randrange(21)) for _ in range(200))
    assert_close(run_forecast(spark, counts), reference_forecast(counts))


def test_forecast_matches_reference_on_recorded_topic(spark, recorded):
    deliveries = pq.read_table(
        recorded / "sf0.01" / "vote_messages.parquet"
    ).to_pylist()
    counts = Counter(
        (
            row["publisher_id"],
            (row["publish_time"] - timestamp_at(0)) // timedelta(seconds=30),
        )
        for row in deliveries
        if row["publisher_id"] is not None
    )
    result_df = vote_volume_forecast(spark, str(recorded / "sf0.01"))
    assert_close(rows(result_df), reference_forecast(counts))


def test_forecast_with_one_or_no_training_examples(spark):
    assert run_forecast(spark, {(1, 0): 2, (1, 1): 3}) == [
        (1, timestamp_at(30), 0, 3.0)
    ]
    assert run_forecast(spark, {(1, 0): 2}) == [(1, timestamp_at(0), 0, None)]


def test_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    topic_words = [[f"{topic}{n}" for n in range(12)] for topic in ("sea", "farm")]
    texts = {
        n: [" the ".join(rng.choices(topic_words[n % 2], k=60))] for n in range(40)
    }
    lines_df = text_lines(spark, texts | {99: ["--"]})
    topic_distributions = defaultdict(list)
    for file_id, _, weight, top_words in rows(
        find_topics(lines_df, topics=2, leading=5)
    ):
        topic_distributions[file_id].append((weight, top_words.split()))
    assert sorted(topic_distributions) == list(range(40))
    for file_id, distribution in topic_distributions.items():
        weight, top_words = max(distribution)
        assert sum(weight for weight, _ in distribution) == pytest.approx(1)
        assert (
            weight > 0.8
            and len(top_words) == 5
            and set(top_words) <= set(topic_words[file_id % 2])
        )


def test_recovers_rare_word_topic_in_large_vocabulary(spark):
    rng = random.Random(5)
    rare_words = [f"rare{n}" for n in range(10)]
    common_words = [f"common{n}" for n in range(4500)]
    texts = {n: [" ".join(rng.sample(common_words, 3600))] for n in range(30)}
    for file_id in range(4):
        texts[file_id].append(" ".join(rare_words * 50))
    topics_df = find_topics(text_lines(spark, texts), topics=2, leading=5)
    rare_topic_weights = rows(
        topics_df.filter("leading_words NOT LIKE '%common%'"), "file_id", "weight"
    )
    assert [file_id for file_id, weight in rare_topic_weights if weight > 0.5] == [
        0,
        1,
        2,
        3,
    ]


def test_topic_distribution_is_stored_per_file_not_per_word(spark, no_broadcast):
    shared_dir = Path(get_shared_dir(spark))
    existing_files = set(shared_dir.glob("windrow/rows-*/*.parquet"))
    texts = {
        n: [" ".join(f"w{n + position}" for position in range(30))] for n in range(4)
    }
    assert find_topics(text_lines(spark, texts), topics=2, steps=1).count() == 8
    new_tables = map(
        pq.read_table, set(shared_dir.glob("windrow/rows-*/*.parquet")) - existing_files
    )
    assert sum(
        len(table) for table in new_tables if "mix" in table.column_names
    ) == len(texts)
