"""DuckDB reference queries that independently validate the corpus queries expressible in SQL."""

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS_SQL = rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BASE_LICENSE_MENTIONS_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
phrases(words, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
           (['general', 'public', 'license'], 'gpl')
),
places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
mentions AS (
    SELECT doc_id, place, label
    FROM places JOIN phrases ON word = phrases.words[1] JOIN texts USING (doc_id)
    WHERE texts.words[place + 1 : place + len(phrases.words)] = phrases.words
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, len(words)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, len(words) AS size, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i + 1 : i + 35], ' ') FOR i IN range(len(words))]) AS run
    FROM texts
),
starts AS (
    SELECT doc_id, place, word,
           place + 35 <= size AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM places
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS run
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(len(words))) AS place,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, len(words)
"""
