"""Small synthetic corpora and reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

import pyarrow as pa
import xxhash
from pyspark.sql.functions import lit

# Column names used by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "block bucket count document end expected_grade fingerprint first hash id key lang_pred length "
    "n_bytes n_removed n_words offset others piece position rank removed row score selected "
    "sequence_id start term"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pé zü shi ñu".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate a text of `n_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    sizes = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join("".join(rng.choices(syllables, k=size)) for size in sizes)


def edge_case_documents():
    """Return records with null, empty and long texts, null and duplicate ids, and duplicate rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (None, generate_text("unnamed", 60)),
        (None, None),
        (904, generate_text("twice", 80)),
        (904, generate_text("twice", 80)),
        (905, generate_text("one id", 50)),
        (905, generate_text("two texts", 50)),
        (-906, "ÀB\x00c D 😀 \x1f İ <|endoftext|>"),
        (907, generate_text("long", 200_000)),
        (908, generate_text("one word", 3_000).replace(" ", "")),
    ]


def documents(spark, records, clashing=True):
    """Create a DataFrame from (doc_id, text) pairs.

    If `clashing` is true, add extra columns with conflicting names, which must not affect results.
    """
    ids = [doc_id for doc_id, _ in records]
    texts = [text for _, text in records]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table)
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "row.with a dot"]
    }
    return docs.withColumns(extra_columns) if clashing else docs


def has_same_rows(df, expected):
    """Return whether `df` has exactly the expected rows, counting duplicates and ignoring order."""
    actual = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return Counter(map(repr, actual)) == Counter(map(repr, map(tuple, expected)))


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_spans(pairs):
    return [{"start": start, "end": end} for start, end in pairs]


def reference_remove_repeats(sequences, width):
    """For each sequence, yield spans covered by duplicate `width`-grams and the remaining items."""
    windows = [
        [items[i : i + width] for i in range(len(items) - width + 1)]
        for items in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    for items, seq_windows in zip(sequences, windows):
        drop_mask = [False] * len(items)
        for start in (i for i, window in enumerate(seq_windows) if counts[window] > 1):
            drop_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(items)), drop_mask.__getitem__)
            if is_duplicate
        ]
        remaining = [
            item for item, is_duplicate in zip(items, drop_mask) if not is_duplicate
        ]
        yield make_spans((run[0], run[-1] + 1) for run in runs), remaining


def reference_simhash(text, width=3):
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    shingles = [b" ".join(words[i : i + width]) for i in range(n_shingles)]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join("01"[2 * bits[bit::64].count("1") > n_shingles] for bit in range(64)), 2
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)
