"""Test the pipeline on a synthetic corpus with one case per stage, and on edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
)
from tests.llm.test_quality import generate_graded_documents
from windrow.llm import production
from windrow.llm.tokens import resolve_tokenizer_path

ITEM = generate_text("item", 14)
PASSAGE = generate_text("passage", 60)
EXAMPLES = list(generate_graded_documents(range(150)))
SYNTHETIC_DOCUMENTS = [
    (200, generate_text("copied", 900)),
    (201, generate_text("copied", 900)),
    (202, generate_text("copied", 900).replace(" ", "  ", 5)),
    (203, f"{generate_text(203, 90)}a{PASSAGE}a"),
    (204, f"{generate_text(204, 90)}b{PASSAGE}b"),
    (205, PASSAGE),
    (206, f"{generate_text(206, 90)} {ITEM}"),
]

# Edge-case document ids retained by each stage. None are labelled, so the quality filter keeps all.
RETAINED_EDGE_CASE_IDS = {
    "quality_classifier": [doc_id for doc_id, _ in edge_case_documents()],
    "simhash_near_dedup": [901, None, 904, 905, 905, -906, 907, 908],
    "suffix_array_dedup": [901, 902, 903, None, None, 905, 905, -906, 907, 908],
    "benchmark_decontamination": [doc_id for doc_id, _ in edge_case_documents()],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(grade > 1), int(grade == 3)) for doc_id, _, grade in EXAMPLES
    ]
    tables = {
        "documents": documents(
            spark, [example[:2] for example in EXAMPLES] + SYNTHETIC_DOCUMENTS
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_output_sequences_contain_only_clean_text(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(production.TOKENIZER)))
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {doc_id: text for doc_id, text, grade in EXAMPLES if grade == 5}
    expected |= {
        200: SYNTHETIC_DOCUMENTS[0][1],
        203: f"{generate_text(203, 90)}aa",
        204: f"{generate_text(204, 90)}bb",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_filters_edge_case_rows_without_modifying_them(
    spark, data_dir, name, stage
):
    docs = documents(spark, edge_case_documents()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(spark, docs, data_dir)
    retained_rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and set(retained_rows) <= set(docs.collect())
    assert sorted(str(row.doc_id) for row in retained_rows) == sorted(
        map(str, RETAINED_EDGE_CASE_IDS[name])
    )


def test_packs_every_edge_case_row(spark, data_dir):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_documents()), data_dir
    )
    first_pieces = pieces.filter("piece = 0 AND sequence_id IS NOT NULL").select(
        "doc_id"
    )
    assert has_same_rows(
        first_pieces, [(doc_id,) for doc_id, _ in edge_case_documents()]
    )


def test_substring_deduplication_updates_n_chars(spark, data_dir):
    docs = documents(spark, [(1, f"é{PASSAGE}"), (2, f"{PASSAGE}öü")])
    docs = docs.withColumn("n_chars", length("text"))
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    assert has_same_rows(deduped_df.select("text", "n_chars"), [("é", 1), ("öü", 2)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
