"""Test exact and fuzzy matching of license names and notices against hand-written expectations."""

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    has_same_rows,
    terms,
)
from windrow.llm.license_texts import NOTICES, Template
from windrow.llm.licenses import scan_licenses

MIT_TERMS = [word.decode() for word in terms(NOTICES[0].text)]


def matches(spark, texts, **options):
    matches_df = scan_licenses(
        documents(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [(m.start, m.end, m.name, m.score) for m in row.matches]
        for row in matches_df.collect()
    ]


def test_finds_all_name_occurrences_as_whole_consecutive_words(spark):
    texts = [
        "MIT_License mit\nlicense; Apache-LICENSE",
        "the Lesser General Public License",
        "submit license, mit licenses, general license, apache 2 license, mit",
        "license",
    ]
    assert matches(spark, texts) == [
        [(0, 2, "mit-name", 1), (2, 4, "mit-name", 1), (4, 6, "apache-name", 1)],
        [(1, 5, "lgpl-name", 1), (2, 5, "gpl-name", 1)],
        [],
        [],
    ]


def test_finds_each_notice_at_correct_offset(spark):
    matches_by_doc = matches(
        spark,
        [
            f"{generate_text(1, 40)}\n{notice.text}\n{generate_text(2, 40)}"
            for notice in NOTICES
        ],
    )
    for notice, doc_matches in zip(NOTICES, matches_by_doc):
        expected = (40, 40 + len(terms(notice.text)), notice.name, 1)
        assert [match for match in doc_matches if match[2].endswith("notice")] == [
            expected
        ]


def test_fuzzy_matching_merges_nearby_diagonals_but_rejects_reordered_text(spark):
    size, shuffled = len(MIT_TERMS), []
    for start in range(0, size, 16):
        shuffled += MIT_TERMS[start + 8 : start + 16] + MIT_TERMS[start : start + 8]
    edited = (
        MIT_TERMS[:20] + ["three", "added", "words"] + MIT_TERMS[20:50] + MIT_TERMS[55:]
    )
    assert matches(
        spark, map(" ".join, [edited, MIT_TERMS * 2, MIT_TERMS[: size // 2], shuffled])
    ) == [
        [(0, size - 2, "mit-notice", (size - 5) / size)],
        [(0, size, "mit-notice", 1), (size, 2 * size, "mit-notice", 1)],
        [],
        [],
    ]


def test_supports_custom_templates(spark):
    templates = [Template("word", "own", "Copyleft"), Template("none", "own", "?")]
    assert matches(spark, ["copyleft copyleft"], templates=templates) == [
        [(0, 1, "word", 1), (1, 2, "word", 1)]
    ]
    assert matches(spark, ["mit license"], templates=[]) == [[]]


def test_returns_one_result_per_edge_case_row(spark):
    records = [
        (doc_id, text and f"{text} MIT license")
        for doc_id, text in edge_case_documents()
    ]
    word_counts = [(doc_id, len(terms(text))) for doc_id, text in records]
    matches_df = scan_licenses(documents(spark, records)).select(
        "doc_id", "n_words", "matches.start"
    )
    assert has_same_rows(
        matches_df, [(doc_id, n, [n - 2] if n else []) for doc_id, n in word_counts]
    )
    assert scan_licenses(documents(spark, [])).collect() == []
