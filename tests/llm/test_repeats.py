"""Test byte-level and word-level substring deduplication against brute-force window counts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import stages_run
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
    make_spans,
    reference_remove_repeats,
)
from windrow.llm.blocks import DocumentBlocks
from windrow.llm.substring_dedup import remove_repeated_windows
from windrow.llm.suffix_dedup import remove_repeated_bytes, find_shared_prefixes

BYTE_RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"]
WORD_RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "removed", "kept_text"]


def reference_byte_dedup(records, width):
    encoded_texts = [(text or "").encode() for _, text in records]
    for (doc_id, _), text, (removed_spans, kept_bytes) in zip(
        records, encoded_texts, reference_remove_repeats(encoded_texts, width)
    ):
        yield doc_id, len(text), len(text) - len(kept_bytes), removed_spans, bytes(
            kept_bytes
        )


def reference_word_dedup(records, width):
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in records]
    for (doc_id, _), words, (removed_spans, kept_words) in zip(
        records, tokenized_texts, reference_remove_repeats(tokenized_texts, width)
    ):
        yield doc_id, len(words), len(words) - len(
            kept_words
        ), removed_spans, b" ".join(kept_words).decode()


def generate_overlapping_documents(seed, source, min_length, max_length, separator):
    """Build documents from overlapping excerpts of `source` to produce repeats of varying length."""
    rng = random.Random(seed)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return separator.join(
            source[start : start + rng.randint(min_length, max_length)]
        )

    return [
        (doc_id, separator.join(sample_excerpt() for _ in range(3)))
        for doc_id in range(60)
    ]


def test_byte_dedup_matches_reference(spark, no_broadcast):
    passage = "".join(random.Random(0).choices("abcdefgh", k=900))
    records = [
        *generate_overlapping_documents(1, generate_text(1, 9000), 150, 420, ""),
        *((100 + n, f"{n}{passage[:199]}{n}") for n in range(3)),
        *((110 + n, f"{n}{passage[300:500]}{n}") for n in range(3)),
        (120, passage[600:700]),
        (121, passage[700:900]),
        (122, passage[600:899]),
        (130, "x" * 200),
        (131, "y" * 201),
        (132, "start " + "again and " * 70 + "stop"),
        *edge_case_documents(),
    ]
    result_df = remove_repeated_bytes(documents(spark, records), block_bytes=50_000)
    assert has_same_rows(
        result_df.select(BYTE_RESULT_COLUMNS), reference_byte_dedup(records, 200)
    )
    assert (
        len(set(result_df.columns)) == len(result_df.columns)
        and "block" in result_df.columns
    )


@pytest.mark.parametrize("width", [6, 19])
def test_byte_dedup_removes_short_repeats_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    sizes = [rng.randrange(width**2 // 3) for _ in range(width * 2)]
    records = [
        (doc_id, "".join(rng.choices("ab", k=size)))
        for doc_id, size in enumerate(sizes)
    ]
    result_df = remove_repeated_bytes(documents(spark, records, clashing=False), width)
    assert has_same_rows(result_df, reference_byte_dedup(records, width))


def test_prefix_doubling_finds_shared_prefixes(spark):
    suffix_rows = [
        (position, 1, ord(char)) for position, char in enumerate("abracadabra")
    ]
    suffixes_df = spark.createDataFrame(
        suffix_rows, "position long, length long, rank long"
    )
    assert has_same_rows(
        find_shared_prefixes(suffixes_df, overlap=0, threshold=4), [(0, 4), (7, 11)]
    )


def test_prefix_doubling_shuffles_each_suffix_twice_per_round(spark, no_broadcast):
    suffix_rows = [(position, 1, position % 5) for position in range(5000)]
    suffixes_df = spark.createDataFrame(
        suffix_rows, "position long, length long, rank long"
    )
    with stages_run(spark) as stages:
        shared_prefixes_df = find_shared_prefixes(suffixes_df, overlap=0, threshold=8)
    # Expect seven shuffles: by block and by pair in each of three rounds, then once more by block.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 7.1 * 5000
    assert has_same_rows(
        shared_prefixes_df, [(start, start + 8) for start in range(4993)]
    )


def test_prefix_doubling_does_not_pair_across_gaps_or_null_ranks(spark):
    ranks = [None if char == "?" else ord(char) for char in "ab cd abcd abcd ab?d ab?d"]
    suffix_rows = [
        (position, 1, rank) for position, rank in enumerate(ranks) if rank != ord(" ")
    ]
    suffixes_df = spark.createDataFrame(
        suffix_rows, "position long, length long, rank long"
    )
    assert has_same_rows(
        find_shared_prefixes(suffixes_df, overlap=0, threshold=4), [(6, 10), (11, 15)]
    )


def test_byte_dedup_fully_removes_repeats_with_mixed_phrase_lengths(spark):
    # Synthetic lines ending in runs of dashes, where every byte starts a new phrase.
    lines = [
        generate_text(f"line {n}", n % 40 + 1) + "-" * (60 + n % 23) for n in range(150)
    ]
    records = generate_overlapping_documents(6, "".join(lines), 150, 700, "")
    records += [records[0], (None, records[1][1]), (2, None), (None, None), (3, "")]
    result_df = remove_repeated_bytes(documents(spark, records), block_bytes=20_000)
    assert has_same_rows(
        result_df.select(BYTE_RESULT_COLUMNS), reference_byte_dedup(records, 200)
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The characters on either side of the repeat differ between documents but share a UTF-8 byte.
    docs_df = documents(spark, [(1, "<é0123456789ä>"), (2, "(ǩ0123456789ö)")])
    result_df = remove_repeated_bytes(docs_df, 10, whole_characters=True)
    decoded_df = result_df.select("doc_id", "removed", col("kept_bytes").cast("string"))
    assert has_same_rows(
        decoded_df, [(1, make_spans([(1, 15)]), "<>"), (2, make_spans([(1, 15)]), "()")]
    )


@pytest.mark.parametrize("width", [1, 35])
def test_word_dedup_matches_reference(spark, width):
    passage = generate_text("passage", 35)
    records = [
        *generate_overlapping_documents(2, generate_text(2, 7000).split(), 25, 70, " "),
        (100, f"before {passage} after"),
        (101, passage.replace(" ", "\t\r\n")),
        (102, passage.upper()),
        (103, "echo " * 36),
        (104, "once " * 35),
        *edge_case_documents(),
    ]
    result_df = remove_repeated_windows(
        documents(spark, records), width, block_bytes=50_000
    )
    assert has_same_rows(
        result_df.select(WORD_RESULT_COLUMNS), reference_word_dedup(records, width)
    )
    assert result_df.select("others", "block").distinct().collect() == [
        ("extra", "extra")
    ]


def test_word_dedup_removes_every_copy_of_duplicated_text(spark):
    duplicates_df = spark.range(3000).select(
        col("id").alias("name"), lit(generate_text(3, 60)).alias("body")
    )
    result_df = remove_repeated_windows(
        duplicates_df, id_column="name", text_column="body"
    )
    assert result_df.groupBy("n_removed", "kept_text").count().collect() == [
        (60, "", 3000)
    ]


def make_duplicate_rows():
    """Return two large groups of duplicate (id, text) rows, a row quoting one, and unique rows."""
    return [
        *[(None, generate_text("unnamed", 60))] * 600,
        *[(7000, generate_text("named", 60))] * 600,
        (
            7001,
            f"{generate_text(4, 40)} {generate_text('named', 60)} {generate_text(5, 40)}",
        ),
        *((doc_id, generate_text(f"other {doc_id}", 60)) for doc_id in range(600)),
    ]


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    blocks = DocumentBlocks(
        documents(spark, make_duplicate_rows()), "doc_id", "text", block_bytes=50_000
    )
    block_sizes = blocks.map(
        lambda block, rows: pa.table({"size": [len(rows)]}), "size long"
    )
    block_sizes = [size for (size,) in block_sizes.collect()]
    assert (
        sum(block_sizes) == len(make_duplicate_rows())
        and max(block_sizes) < 2 * sum(block_sizes) / blocks.count
    )


def test_duplicate_rows_are_counted_across_blocks(spark, no_broadcast):
    records = make_duplicate_rows()
    docs_df = documents(spark, records)
    byte_dedup_df = remove_repeated_bytes(docs_df, block_bytes=50_000)
    assert has_same_rows(
        byte_dedup_df.select(BYTE_RESULT_COLUMNS), reference_byte_dedup(records, 200)
    )
    word_dedup_df = remove_repeated_windows(docs_df, block_bytes=50_000)
    assert has_same_rows(
        word_dedup_df.select(WORD_RESULT_COLUMNS), reference_word_dedup(records, 35)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_empty_input_and_null_text_and_rejects_zero_width(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert has_same_rows(
        remove(documents(spark, [(1, None)])).select("doc_id", "removed"), [(1, [])]
    )
    with pytest.raises(ValueError):
        remove(documents(spark, []), 0)
