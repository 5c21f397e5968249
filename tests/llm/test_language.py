"""Test language identification against a reference scorer and on held-out synthetic texts."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, edge_case_documents, generate_text
from windrow.llm.language import fit_language_model, identify_languages

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri".split(),
    "bb": "ka lo mi zü ber sch un".split(),
    "cc": "да ко ми ну ре".split(),
}


def make_labelled_df(spark, examples):
    return spark.createDataFrame(examples, "text string, lang string").withColumn(
        "hash", lit(0)
    )


def identify(spark, model, texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def extract_ngrams(word, size):
    ngrams = [
        f" {word} "[start : start + size] for start in range(len(word) + 3 - size)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def reference_word_scores(word, counts):
    for size in (0, 4, 3, 2, 1):
        if known_ngrams := [
            ngram
            for ngram in extract_ngrams(word, size)
            if any(ngram in lang_counts for lang_counts in counts[size])
        ]:
            return [
                sum(
                    math.log(lang_counts[ngram] / lang_counts.total() or 5e-6)
                    for ngram in known_ngrams
                )
                / len(known_ngrams)
                for lang_counts in counts[size]
            ]
    return [0] * len(counts[0])


@pytest.fixture(scope="module")
def examples():
    return [
        (generate_text(seed, 20, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    """Fit the language model. The empty text gives `bb` the most examples, so it wins ties."""
    edge_cases = [(None, "dd"), ("unlabelled", None), ("", "bb"), examples[0]]
    return fit_language_model(make_labelled_df(spark, examples + edge_cases))


def test_scores_match_per_word_backoff_reference(spark, examples, model):
    words_by_lang = [
        " ".join(text for text, label in examples if label == lang).split()
        for lang in SYLLABLES
    ]
    counts = [
        [
            Counter(ngram for word in words for ngram in extract_ngrams(word, n))
            for words in words_by_lang
        ]
        for n in range(5)
    ]
    texts = ["ka", "schunberzüka tari", "xschx", "qzq", "qзq kaka", "b"]
    for text, (lang, score) in zip(texts, identify(spark, model, texts)):
        scores_by_lang = zip(
            *(reference_word_scores(word, counts) for word in text.split())
        )
        likelihoods = [math.exp(sum(scores) / len(scores)) for scores in scores_by_lang]
        assert lang == max(
            ["bb", "aa", "cc"], key=dict(zip(SYLLABLES, likelihoods)).get
        )
        assert score == pytest.approx(max(likelihoods) / sum(likelihoods))


def test_classifies_held_out_texts_case_insensitively(spark, model):
    labels = list(SYLLABLES) * 20
    texts = [
        generate_text(100 + seed, 15, SYLLABLES[lang]).upper()
        for seed, lang in enumerate(labels)
    ]
    assert [lang for lang, _ in identify(spark, model, texts)] == labels


def test_scores_full_text_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['cc'])}"
    assert identify(spark, model, [text])[0][0] == "cc"


def test_handles_ties_and_texts_without_letters(spark, model):
    predictions = identify(spark, model, [None, "", "12 ?! 😀", "́", "日本語"])
    assert predictions == [("und", 0.0)] * 4 + [("bb", pytest.approx(1 / 3))]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = documents(spark, edge_case_documents())
    predictions_df = identify_languages(
        docs, fit_language_model(docs.withColumn("lang", lit("xx")))
    )
    assert predictions_df.columns == docs.columns
    predictions = sorted(predictions_df.select("lang_pred", "score").collect())
    assert predictions == [("und", 0)] * 4 + [("xx", 1)] * 8
    assert identify(spark, model, []) == []
    assert identify(
        spark, fit_language_model(make_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0)]
