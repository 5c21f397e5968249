"""Test phrase search, proximity search and contamination detection against a brute-force scan."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
    make_spans,
    terms,
)
from windrow.llm import phrase_index
from windrow.llm.decontamination import find_contamination, drop_contaminated
from windrow.llm.phrase_index import PhraseIndex
from windrow.session import scoped_settings

ITEM_SCHEMA = "item_id long, text string"


def reference_phrase_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if [word] == phrase[:1]):
        n_matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            n_matched += word == phrase[n_matched]
            if n_matched == len(phrase):
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_search_matches_brute_force_scan(spark, tmp_path, no_broadcast, slop):
    rng = random.Random(slop)

    def sample_words(limit):
        return rng.choices(
            "abcdefz", [40, 20, 10, 5, 2, 1, 0.1], k=rng.randrange(limit)
        )

    texts = [sample_words(60) for _ in range(80)]
    phrases = [sample_words(7) for _ in range(40)] + [["unseen"]]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    PhraseIndex.build(docs, str(tmp_path / "index"), segment_bytes=300)
    queries_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        queries_df.union(queries_df), slop
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in reference_phrase_matches(text, phrase, slop)
    ]
    assert has_same_rows(
        matches_df.select("document.id", "phrase_id", "start", "end"), expected
    )


@pytest.mark.parametrize("words", [0, 20])
def test_segments_span_small_batches_and_stay_bounded(spark, tmp_path, words):
    records = [(doc_id, generate_text(doc_id, words)) for doc_id in range(600)] + [
        (600, "the last one")
    ]
    path = str(tmp_path / "index")
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        index = PhraseIndex.build(
            documents(spark, records).coalesce(1), path, segment_bytes=4000
        )
    assert 1 < spark.read.parquet(path).select("segment").distinct().count() < 40
    contaminated_df = find_contamination(
        index, spark.createDataFrame([(7, "last one")], ITEM_SCHEMA)
    ).filter("n_hit > 0")
    assert has_same_rows(contaminated_df, [(600, 3, make_spans([(1, 3)]), 2, [7])])


def test_finds_contamination_for_long_short_and_edge_case_items(spark):
    long_item = [f"w{i}" for i in range(12)]
    items = [
        (10, " ".join(long_item)),
        (9, "Short, ITEM"),
        (9, "short item"),
        (None, "nameless"),
    ]
    items += [(1, None), (2, "?!"), (3, "Über"), (4, generate_text("item", 5000))]
    records = [
        (1, "x " + "-".join(long_item[:11]).upper() + " short\nitem"),
        (2, " ".join(long_item[:9])),
        (3, " ".join(long_item[9:]) + " short"),
        (4, "item nameless über"),
    ]
    index = PhraseIndex.build(
        documents(spark, records + edge_case_documents()).coalesce(1)
    )
    expected = [
        (1, 14, make_spans([(1, 11), (2, 12), (12, 14)]), 13, [9, 10]),
        (4, 3, make_spans([(1, 2)]), 1, []),
        *(
            (doc_id, len(terms(text)), [], 0, [])
            for doc_id, text in records[1:3] + edge_case_documents()
        ),
    ]
    assert has_same_rows(
        find_contamination(index, spark.createDataFrame(items, ITEM_SCHEMA)), expected
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = documents(
        spark, [(1, "a x b c"), (1, "a x y b c"), (None, "a b c"), (None, None)] * 2
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, "a b c")], ITEM_SCHEMA), slop=1
    )
    assert clean_df.dtypes == docs.dtypes
    assert has_same_rows(
        clean_df.select("doc_id", "text"), [(1, "a x y b c"), (None, None)] * 2
    )


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert (
        find_contamination(
            PhraseIndex.build(documents(spark, [])), benchmark_df
        ).collect()
        == []
    )
    index = PhraseIndex.build(documents(spark, [(1, "a")]))
    assert has_same_rows(
        find_contamination(index, benchmark_df.limit(0)), [(1, 1, [], 0, [])]
    )


@pytest.fixture
def lookups(spark, monkeypatch):
    """Return an accumulator that counts (phrase, segment) lookups."""
    lookup_count = spark.sparkContext.accumulator(0)
    original_search = phrase_index._search_segment

    def count_and_search(entries, phrases, *, slop):
        lookup_count.add(len(phrases))
        return original_search(entries, phrases, slop=slop)

    monkeypatch.setattr(phrase_index, "_search_segment", count_and_search)
    return lookup_count


def test_lookups_deduplicate_windows_and_prune_non_matching_segments(spark, lookups):
    rng = random.Random(3)
    texts = [rng.choices("abcdefghijkl", k=150) for _ in range(20)]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    items = [(item_id, " ".join(texts[7][40:50])) for item_id in range(30)]
    items += [
        (item_id, " ".join(rng.choices("abcdefghijkl", k=12)))
        for item_id in range(30, 80)
    ]
    index = PhraseIndex.build(docs, segment_bytes=400)
    contaminated_df = find_contamination(
        index, spark.createDataFrame(items, ITEM_SCHEMA)
    ).filter("n_hit > 0")
    assert has_same_rows(
        contaminated_df, [(7, 150, make_spans([(40, 50)]), 10, list(range(30)))]
    )
    assert lookups.value == 1


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_long_and_gapped_phrases_throughout_long_document(spark, slop):
    rng = random.Random(slop)
    words = [f"w{rng.randrange(300)}" for _ in range(66_000)]
    phrases = [
        words[:60],
        words[-60:],
        *(words[pos : pos + 10] for pos in range(65_525, 65_538)),
    ]
    for pos in range(1000, 61_000, 2000):
        phrases.append(words[pos : pos + rng.randrange(5, 70)])
        for _ in range(rng.randrange(4)):
            del phrases[-1][rng.randrange(len(phrases[-1]))]
    queries_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    matches_df = PhraseIndex.build(documents(spark, [(1, " ".join(words))])).search(
        queries_df, slop
    )
    expected = [
        (phrase_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for span in reference_phrase_matches(words, phrase, slop)
    ]
    assert has_same_rows(matches_df.select("phrase_id", "start", "end"), expected)
