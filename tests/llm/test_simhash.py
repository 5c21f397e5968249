"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    reference_components,
    reference_near_pairs,
    reference_simhash,
    generate_text,
    has_same_rows,
    to_signed_int64,
)
from windrow.llm.components import connected_components
from windrow.llm.simhash import (
    drop_near_duplicates,
    find_near_pairs,
    assign_simhash_groups,
)


def test_groups_match_connected_components_of_near_pairs(spark, no_broadcast):
    base_text = generate_text("original", 1500)
    records = [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id)}") for doc_id in range(40)
    ]
    records += [
        (50, "Two Words"),
        (51, "two\nwords"),
        (52, "É"),
        (53, "é"),
        *edge_case_documents(),
    ]
    fingerprints = [reference_simhash(text) for _, text in records]
    roots = reference_components(fingerprints, reference_near_pairs(fingerprints, 2))
    assert len(set(roots.values())) < len(roots)

    def get_min_id_in_group(fingerprint):
        doc_ids = [
            doc_id
            for (doc_id, _), other in zip(records, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        return min(set(doc_ids) - {None}, default=None)

    expected = [
        (doc_id, to_signed_int64(fingerprint), get_min_id_in_group(fingerprint))
        for (doc_id, _), fingerprint in zip(records, fingerprints)
    ]
    assert has_same_rows(assign_simhash_groups(documents(spark, records)), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(
        spark, [(7, "a b c"), (3, "A  B C"), (3, "a b  c"), *edge_case_documents()[:-2]]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        deduplicated_df.select("doc_id"), zip([3, 901, None, 904, 905, 905, -906])
    )


@pytest.mark.parametrize(
    "max_bits, bucket_size", [(0, 256), (2, 256), (2, 3), (3, 3), (4, 40)]
)
def test_finds_all_near_pairs_in_oversized_buckets(spark, max_bits, bucket_size):
    rng, fingerprints = random.Random(max_bits), set()
    for center in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        for bit_positions in [range(64)] * 70 + [range(6)] * 20 + [range(58, 64)] * 20:
            flipped_bits = rng.sample(bit_positions, rng.randrange(5))
            fingerprints.add(
                to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    pairs = find_near_pairs(fingerprints_df, max_bits, bucket_size).collect()
    assert set(map(tuple, pairs)) == reference_near_pairs(fingerprints, max_bits)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 700)), (7000, 7000)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert has_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_simhash_groups(documents(spark, [])).collect() == []
