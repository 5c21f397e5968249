"""Find training documents that contain passages from benchmark test items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from windrow.llm.frames import SPANS_TYPE, key_by_document, scratch_store, store
from windrow.llm.phrase_index import PhraseIndex, build_index_entries, extract_terms


def extract_benchmark_ngrams(items: DataFrame, ngram_size: int = 10) -> DataFrame:
    """Extract every n-gram of `ngram_size` terms from each item's `text` as a search phrase.

    Shorter items yield one phrase, and items with no words yield none. `item_id` becomes `phrase_id`.
    """
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, not {ngram_size}")
    tokenized = items.select(
        col("item_id").alias("phrase_id"), extract_terms("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return tokenized.select("phrase_id", explode(ngrams).alias("terms")).filter(
        size("terms") > 0
    )


def find_contamination(
    index: PhraseIndex, items: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Report the n-gram overlap between each indexed document and the benchmark `items`.

    Each row has `doc_id`, `n_words`, `hits` (half-open word spans matching an item's n-gram, with
    up to `slop` inserted words), `n_hit` (the number of words covered by hits) and `item_ids`.

    Null and empty texts have no words in either input, texts are never truncated, and other
    columns are ignored. Every indexed row yields an output row, even with a null or duplicate id.
    Duplicate items count once, and items with a null id produce hits but are omitted from
    `item_ids`. An empty benchmark yields no hits, and an empty index yields no rows.
    """
    ngrams = store(_deduplicate_ngrams(extract_benchmark_ngrams(items, ngram_size)))
    spans = sort_array(collect_set(struct("start", "end"))).alias("hits")
    phrase_ids = collect_set("phrase_id").alias("names")
    matches = store(
        index.search(ngrams, slop).groupBy("document").agg(spans, phrase_ids)
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    matched_items = (
        matches.select("document", explode("names").alias("phrase_id"))
        .join(ngrams.select("phrase_id", "item_ids").distinct(), "phrase_id")
        .groupBy("document")
        .agg(item_ids.alias("item_ids"))
    )
    # Force a sort-merge join: spans compress so well that file size would trigger a broadcast.
    contaminated = matches.join(matched_items.hint("merge"), "document")
    hits = coalesce("hits", array().cast(SPANS_TYPE))
    return (
        index.documents()
        .join(contaminated, "document", "left")
        .select(
            col("document.id").alias("doc_id"),
            "n_words",
            hits.alias("hits"),
            _covered_length(hits).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_contamination` would report a hit, preserving all columns."""
    with scratch_store(docs.sparkSession) as store_temp:
        index = PhraseIndex(
            store_temp(build_index_entries(docs, id_column, text_column))
        )
        # Use a constant `phrase_id` so an n-gram shared by many items is searched only once.
        ngrams = extract_benchmark_ngrams(items, ngram_size).withColumn(
            "phrase_id", lit(0)
        )
        contaminated = store(index.search(ngrams, slop).select("document").distinct())
    keyed_docs = key_by_document(docs, id_column, text_column)
    return keyed_docs.join(contaminated, "document", "left_anti").select("row.*")


def _deduplicate_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return each distinct n-gram with its `item_ids` and a digest of those ids as `phrase_id`.

    A document quoting a passage then joins to the id list once, however many items share it.
    """
    item_ids = sort_array(collect_set("phrase_id")).alias("item_ids")
    distinct_ngrams = ngrams.repartition("terms").groupBy("terms").agg(item_ids)
    return distinct_ngrams.withColumn(
        "phrase_id", unhex(sha2(to_json("item_ids"), 256))
    )


def _covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by a sorted array of spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("reach")), add_span)[
        "total"
    ]
