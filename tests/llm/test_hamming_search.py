"""Test nearest-neighbour search on binary codes against brute-force Hamming distance ranking."""

import random

import pytest

from tests.helpers import evaluate_expression
from tests.llm.corpora import has_same_rows, to_signed_int64
from windrow.llm.hamming_search import find_nearest_codes, binarize_by_sign

SCHEMA = "id long, code array<long>, distance string, rank string"


def table(spark, codes):
    return spark.createDataFrame(
        [(code_id, code, "extra", "extra") for code_id, code in codes], SCHEMA
    )


def to_int64_words(value):
    return [to_signed_int64(value % 2**64), to_signed_int64(value >> 64)]


@pytest.mark.parametrize("bits, segment_bits", [(64, None), (100, 6), (5, None)])
def test_nearest_neighbours_match_brute_force_scan(
    spark, no_broadcast, bits, segment_bits
):
    rng = random.Random(bits)
    values = [rng.getrandbits(bits) for _ in range(400)]
    values += [values[0]] * 200 + [
        values[1] ^ (1 << rng.randrange(bits)) for _ in range(30)
    ]
    codes = list(zip(rng.sample(range(10_000), len(values)), values))
    queries = [*codes[:6], codes[500], (-1, rng.getrandbits(bits))]
    expected = []
    for query_id, query in queries:
        nearest = sorted(
            ((query ^ code).bit_count(), code_id) for code_id, code in codes
        )[:7]
        expected += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        ]
    input_dfs = [
        table(spark, [(code_id, to_int64_words(code)) for code_id, code in records])
        for records in (codes, queries)
    ]
    assert has_same_rows(
        find_nearest_codes(*input_dfs, 7, bits, segment_bits=segment_bits), expected
    )


def test_handles_edge_case_rows_and_fewer_than_k_codes(spark):
    codes_df = table(
        spark,
        [(1, [0b111]), (1, [0b111]), (2, None), (None, [0]), (3, []), (4, [None])],
    )
    queries_df = table(spark, [(9, [0b1000]), (8, None)])
    expected = [(9, 1, 3, 0), (9, 2, 4, 0), (9, 3, 1, 3), (9, 4, 1, 3)]
    assert has_same_rows(
        find_nearest_codes(codes_df, queries_df, k=10, bits=3), expected
    )


def test_empty_codes_or_queries_return_no_rows(spark):
    nonempty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        find_nearest_codes(empty_df, nonempty_df, 3).collect()
        == find_nearest_codes(nonempty_df, empty_df, 3).collect()
        == []
    )


def test_binarize_by_sign_sets_bits_for_positive_components(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, None, float("nan"), 0.0, 2.0],
        [-1.0] * 63 + [1.0, 1.0, 1.0],
    ]
    codes = evaluate_expression(
        spark, vectors, "array<float>", binarize_by_sign("x", 65)
    )
    assert codes == [None, [0, 0], [0b100001, 0], [-(2**63), 1]]
