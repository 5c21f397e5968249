"""The array steps inside tasks, against their plain definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import terms
from windrow.llm.arrays import (
    from_binary,
    merge_spans,
    lengths_to_offsets,
    uncovered_mask,
    batch_slices,
    split_spans_by_row,
)
from windrow.llm.phrases import PhraseChunker
from windrow.llm.words import (
    BASE,
    NON_ALPHANUMERIC,
    WHITESPACE,
    WordSpans,
    rolling_hashes,
)

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("aB9 é\t\n\x00,😀 ", max_size=60), max_size=6)


@hypothesis_settings
@given(texts)
def test_words_are_split_as_their_patterns_say(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    for words, expected in [
        (
            WordSpans(column, WHITESPACE),
            [(text or "").encode().split() for text in texts],
        ),
        (WordSpans(column, NON_ALPHANUMERIC, lower=True), list(map(terms, texts))),
    ]:
        spellings = words.spellings().to_pylist()
        assert spellings == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        hashes = words.hashes().tolist()
        assert (
            len(set(hashes)) == len(set(spellings)) == len(set(zip(hashes, spellings)))
        )


def test_words_that_differ_in_order_or_padding_get_different_hashes():
    words = WordSpans(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa a a\0 a\0\0"]), WHITESPACE
    )
    assert len(set(words.hashes())) == 5


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
def test_a_rolling_hash_is_the_polynomial_of_its_window(tokens, width):
    windows = [tokens[i : i + width] for i in range(len(tokens) - width + 1)]
    expected = [
        sum(token * BASE**j for j, token in enumerate(run)) % 2**64 for run in windows
    ]
    assert rolling_hashes(np.array(tokens, np.uint64), width).tolist() == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(1, 5))))
def test_merged_spans_cover_the_same_places_and_are_cut_at_rows(pairs):
    starts, lengths = np.array(pairs, np.int64).reshape(-1, 2).T
    covered = {start + step for start, length in pairs for step in range(length)}
    merged = merge_spans(starts, starts + lengths)
    assert set(np.flatnonzero(~uncovered_mask(merged, 30))) == covered
    assert (merged[0][1:] > merged[1][:-1]).all()
    offsets = np.array([0, 0, 7, 7, 8, 30, 30])
    lists, totals = split_spans_by_row(merged, offsets)
    for low, high, own, total in zip(offsets, offsets[1:], lists.to_pylist(), totals):
        places = [
            low + place for span in own for place in range(span["start"], span["end"])
        ]
        assert places == sorted(covered & set(range(low, high))) and total == len(
            places
        )


def test_portions_respect_the_budget_unless_one_item_exceeds_it():
    parts = batch_slices(np.array([3, 0, 2, 9, 1, 4, 1]), 5)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=90), max_size=3), st.integers(6, 30))
def test_every_long_string_holds_a_phrase_and_equal_strings_the_same_ones(
    texts, length
):
    data, offsets = from_binary(pa.array(texts, pa.string()))
    assert (
        offsets.tolist() == lengths_to_offsets([len(text) for text in texts]).tolist()
    )
    phrases = list(zip(*PhraseChunker(length).phrases(data, offsets)))
    seen = {}
    for low, high in zip(offsets, offsets[1:]):
        for place in range(low, high - length + 1):
            end = place + length
            inside = [
                (a - place, b - place) for a, b in phrases if place <= a < b <= end
            ]
            assert (
                inside
                and seen.setdefault(bytes(data[place : place + length]), inside)
                == inside
            )
