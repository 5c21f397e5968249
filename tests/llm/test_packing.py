"""Test tokenization against the reference tokenizer, and sequence packing against its bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
)
from windrow.llm.packing import assemble_sequences, pack_pieces
from windrow.llm.packing_plan import plan_patterns
from windrow.llm.tokens import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from windrow.session import scoped_settings

FRAGMENTS = [*"ab .,'\n\t1é😀  \u0085\x1c", "  ", "'s", "'ll", " the", "<|endoftext|>"]


def reference_token_pieces(records, max_length):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        for piece, end in enumerate(ends):
            start = max(end - max_length, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that all sequences are contiguous and within capacity, and return their count."""
    seq_lengths = defaultdict(int)
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text("utf-8")
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=size % 25)) for size in range(3000)),
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ((ids, counts),) = CachingEncoder(tokenizer_json).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("added", [[], ["a<|"]])
def test_partial_separators_are_encoded_as_regular_text(added):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.add_special_tokens(added)
    fragments = [*FRAGMENTS[:-1], "<", "<|endoftext|", "text|>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=size % 25)) for size in range(3000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ((ids, counts),) = CachingEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("remembered_bytes", [0, 2**11, 2**24])
def test_encoder_cache_does_not_affect_token_ids(remembered_bytes):
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8")
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, remembered_bytes)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(4)] for _ in range(30)
    ]
    for texts in [[None, ""], *batches, batches[-1], [None], *batches]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ((ids, counts),) = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_only_first_piece_can_be_shorter_than_max_length(spark):
    records = [
        (size, " a" * size) for size in (62, 63, 64, 127, 128)
    ] + edge_case_documents()
    pieces = tokenize_into_pieces(
        documents(spark, records), resolve_tokenizer_path("byte_bpe_50k.json"), 64, 2
    )
    assert has_same_rows(pieces, reference_token_pieces(records, 64))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.just(10**12)))
def test_plan_assigns_every_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for pattern, n_sequences in plan_patterns(length_counts, 40).items():
        assert 0 < sum(pattern) <= 40 and n_sequences > 0
        for length in pattern:
            assigned_counts[length] += n_sequences
    assert assigned_counts == length_counts


def test_exact_fit_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pack 5 and 4 together and need a third sequence.
    patterns = plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert sorted(map(sorted, patterns.elements())) == [[2, 3, 5], [2, 4, 4]]
    assert sorted(*plan_patterns({50: 1, 23: 1, 16: 1, 11: 1}, 100)) == [11, 16, 23, 50]


def test_combination_is_rolled_back_when_residual_needs_its_pieces():
    assert plan_patterns({70: 4, 25: 4}, 100) == {(70, 25): 4}


def test_residual_pieces_use_best_fit():
    assert plan_patterns({70: 1, 48: 1, 45: 1, 5: 1}, 100) == {(70,): 1, (48, 45, 5): 1}


def test_packing_is_near_optimal_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [1 + int(rng.expovariate(1 / 70)) % 256 for _ in range(5000)]
    lengths += [256] * 3000 + [100] * 900
    packed_df = pack_pieces(
        spark.createDataFrame(enumerate(lengths), "piece long, length long"), 256
    )
    assert has_same_rows(packed_df.select("piece", "length"), enumerate(lengths))
    assert (
        validate_and_count_sequences(packed_df, 256)
        <= math.ceil(sum(lengths) / 256) * 1.001
    )


def test_handles_duplicate_pieces_invalid_lengths_and_column_collisions(spark):
    pieces = spark.createDataFrame(zip([4, 4, 4, 4, None, 0, 9]), "length int")
    extra_columns = {
        name: create_map(lit(1), lit(2)) for name in ("offset", "row", "number", "salt")
    }
    packed_df = pack_pieces(pieces.withColumns(extra_columns), 8)
    assert packed_df.columns == [
        "length",
        "row",
        "number",
        "salt",
        "sequence_id",
        "offset",
    ]
    expected = [
        (4, 0, 0),
        (4, 0, 4),
        (4, 1, 0),
        (4, 1, 4),
        *((n, None, None) for n in (None, 0, 9)),
    ]
    assert has_same_rows(packed_df.select("length", "sequence_id", "offset"), expected)


def test_assembled_sequences_contain_piece_token_ids(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(30)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path("byte_bpe_50k.json"), 32, 2),
        32,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 8, 2
    )
    assert pack_pieces(pieces, 8).collect() == []


def test_duplicate_pieces_are_numbered_across_multiple_partitions(spark):
    metadata_col = when(col("id") % 4 == 0, col("id")).alias("_metadata")
    pieces = spark.range(8000).select(metadata_col, lit(2).alias("length"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_rows = (
            pack_pieces(pieces, 8).withColumn("task", spark_partition_id()).collect()
        )
    placements = sorted((row.sequence_id, row.offset) for row in packed_rows)
    assert placements == [
        (sequence_id, offset) for sequence_id in range(2000) for offset in (0, 2, 4, 6)
    ]
    assert max(Counter(row.task for row in packed_rows).values()) < len(packed_rows) / 3
    repartitioned_rows = pack_pieces(pieces.repartition(3), 8).collect()
    assert Counter(map(tuple, repartitioned_rows)) == Counter(
        row[:-1] for row in packed_rows
    )
