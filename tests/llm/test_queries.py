"""Test the built-in corpus queries on recorded tables against SQL, brute force or held-out labels."""

import base64
import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    reference_components,
    reference_near_pairs,
    reference_simhash,
    has_same_rows,
)
from tests.llm.test_packing import reference_token_pieces, validate_and_count_sequences
from tests.llm.test_repeats import reference_byte_dedup
from windrow.llm import production, queries, queries_sql
from windrow.llm.quality import fit_quality_model, rate_documents


@pytest.fixture(scope="module")
def data_dir(recorded):
    return str(recorded / "sf0.01")


def read(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def test_hamming_neighbours_have_full_recall(spark, data_dir):
    vec_ids, vectors = zip(*read(data_dir, "embeddings", "vec_id", "embedding"))
    sign_bits, expected = np.array(vectors) > 0, []
    for query_id, query_bits in (
        (vec_id, bits) for vec_id, bits in zip(vec_ids, sign_bits) if vec_id % 100 == 0
    ):
        nearest = sorted(zip((sign_bits != query_bits).sum(axis=1).tolist(), vec_ids))[
            :10
        ]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    assert has_same_rows(queries.hamming_neighbours(spark, data_dir), expected)


def test_document_quality_rates_every_document(spark, data_dir):
    rated_df = queries.document_quality(spark, data_dir)
    assert rated_df.columns == [
        "doc_id",
        "expected_grade",
        "tail_probability",
        "selected",
    ]
    assert has_same_rows(
        rated_df.dropna().select("doc_id"), read(data_dir, "documents", "doc_id")
    )


def test_quality_model_predicts_held_out_labels(spark, recorded):
    docs_df = production.read_table(spark, str(recorded / "sf0.1"), "documents")
    ratings_df = production.read_ratings(spark, str(recorded / "sf0.1"))
    held_out_filter = "doc_id % 5 = 0"
    model = fit_quality_model(docs_df, ratings_df.filter(f"NOT {held_out_filter}"))
    rated_df = rate_documents(
        docs_df.join(ratings_df.filter(held_out_filter), "doc_id"),
        model,
        production.CLEAN,
    )
    selection_rates = dict(
        rated_df.groupBy("grade").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[production.CLEAN] > 0.98
    assert (
        selection_rates[production.TOXIC] < 0.25
        and selection_rates[production.JUNK] < 0.03
    )


def test_suffix_array_dedup(spark, data_dir):
    reference_rows = reference_byte_dedup(
        read(data_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_rows
    ]
    assert has_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)


def test_sequence_packing(spark, data_dir):
    pieces = list(
        reference_token_pieces(read(data_dir, "documents", "doc_id", "text"), 1024)
    )
    packed_df = queries.sequence_packing(spark, data_dir)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert has_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = math.ceil(sum(piece[3] for piece in pieces) / 1024)
    assert validate_and_count_sequences(packed_df, 1024) <= 1.01 * lower_bound


def test_document_languages(spark, data_dir):
    true_langs = dict(read(data_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_document_licenses(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    assert_matches_sql(
        result_df.drop("labels", "score"),
        queries_sql.BASE_LICENSE_MENTIONS_SQL,
        data_dir,
    )
    for row in result_df.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and row.score == 1
        )


def test_substring_dedup(spark, data_dir):
    reference_sql = queries_sql.SUBSTRING_DEDUP_SQL
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir), reference_sql, data_dir
    )


def test_simhash_dedup(spark, data_dir):
    records = read(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in records}
    roots = reference_components(
        fingerprints.values(), reference_near_pairs(fingerprints.values(), 2)
    )
    min_id_by_root = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id_by_root[roots[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert has_same_rows(queries.simhash_dedup(spark, data_dir), expected)


def test_warc_round_trip(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(read(data_dir, "pages", "page_id", "html")):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert has_same_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_benchmark_contamination(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_HITS_SQL, data_dir)
    assert not result_df.filter("contaminated").isEmpty()
