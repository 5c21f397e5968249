"""DuckDB reference SQL for the queries in `titles`."""

from windrow.plans.shared_sql import (
    POSTS_CTE,
    TITLE_COUNTS_CTE,
    TITLE_WORDS_CTE,
    ascii_words,
    format_timestamp,
    json_object,
    to_utc,
    window_start,
)

_RESPONSES_CTE = f"""responses AS (
    SELECT *, {json_object("body")} AS record, record ->> '$.query.random[0].title' AS title
    FROM title_responses)"""

WINDOW_WORD_COUNTS = f"""
WITH {TITLE_COUNTS_CTE}
SELECT word, count, window_start, window_start + INTERVAL 120 SECONDS AS window_end
FROM title_counts
"""

WINDOW_WORD_COUNTS_AS_TEXT = f"""
SELECT word, count, {format_timestamp("window_start")} AS window_start,
    {format_timestamp("window_end")} AS window_end
FROM ({WINDOW_WORD_COUNTS})
"""

ON_TIME_WORD_COUNTS = f"""
WITH {TITLE_WORDS_CTE},
batches AS (
    SELECT {window_start("delivered_at", 900)} AS batch, max({to_utc("publish_time")}) AS newest
    FROM title_messages GROUP BY ALL)
SELECT window_start, word, count(*) AS count
FROM title_words w
WHERE NOT EXISTS (
    FROM batches b WHERE b.batch < w.batch AND b.newest >= w.window_start + INTERVAL 120 SECONDS)
GROUP BY ALL
"""

CORRECTED_WORD_COUNTS = f"""
WITH {TITLE_WORDS_CTE}
SELECT window_start, word, count(*) AS count, count(DISTINCT batch) AS versions
FROM title_words GROUP BY ALL
"""

SLIDING_WORD_COUNTS = f"""
WITH {TITLE_WORDS_CTE},
spread AS (
    SELECT word, window_start - to_seconds(unnest(range(0, 600, 120))) AS start FROM title_words)
SELECT start AS window_start, start + INTERVAL 600 SECONDS AS window_end, word, count(*) AS count
FROM spread GROUP BY ALL
"""

WINDOW_TOP_WORDS = f"""
WITH {TITLE_COUNTS_CTE}
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INT AS position,
    word, count
FROM title_counts QUALIFY position <= 10
"""

NEW_WORDS = f"""
WITH {TITLE_WORDS_CTE}
SELECT lower(word) AS word, min({to_utc("publish_time")}) AS first_seen, count(*) AS count
FROM title_words
WHERE lower(word) NOT IN (SELECT lower(unnest({ascii_words("value")})) FROM text_lines)
GROUP BY ALL
"""

SHARED_WORDS = f"""
WITH {TITLE_COUNTS_CTE}, {POSTS_CTE},
feed_words AS (SELECT window_start, unnest({ascii_words("text")}) AS word FROM posts)
SELECT window_start, word, count AS title_count, count(*) AS feed_count
FROM title_counts JOIN feed_words USING (window_start, word) GROUP BY ALL
"""

WORD_PAIRS = f"""
WITH titles AS (
    SELECT publish_time, {ascii_words("try(decode(payload))")} AS words FROM title_messages),
places AS (SELECT *, unnest(range(1, len(words))) AS place FROM titles)
SELECT {window_start("publish_time", 120)} AS window_start,
    words[place] AS first_word, words[place + 1] AS second_word, count(*) AS count,
    min(epoch_us(publish_time) // 1000000 % 120)::INT AS earliest_second
FROM places GROUP BY ALL
"""

WINDOW_WORD_SUMMARIES = f"""
WITH {TITLE_WORDS_CTE}
SELECT window_start, count(*) AS words, sum(length(word))::BIGINT AS characters,
    first(word ORDER BY length(word) DESC, word) AS longest_word
FROM title_words GROUP BY window_start
"""

TRENDING_WORDS = f"""
WITH {TITLE_COUNTS_CTE},
paired AS (
    SELECT this.*, coalesce(previous.count, 0) AS previous_count
    FROM title_counts this LEFT JOIN title_counts previous
        ON previous.word = this.word
        AND previous.window_start = this.window_start - INTERVAL 120 SECONDS)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count - previous_count DESC, word))::INT
        AS position,
    word, count, previous_count
FROM paired WHERE count > previous_count QUALIFY position <= 10
"""

ROLLED_UP_COUNTS = f"""
WITH {TITLE_COUNTS_CTE},
periods AS (
    SELECT word, count, unnest(['hour', 'day', 'all']) AS level,
        unnest([strftime(window_start, '%Y-%m-%d %H'), strftime(window_start, '%Y-%m-%d'), 'all'])
            AS period
    FROM title_counts)
SELECT level, period, word, sum(count)::BIGINT AS count, count(*) AS windows, max(count) AS peak
FROM periods GROUP BY ALL
"""

WINDOW_HEALTH = f"""
WITH texts AS (
    SELECT *, {window_start("publish_time", 120)} AS window_start, try(decode(payload)) AS text
    FROM title_messages)
SELECT window_start, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(*) - count(payload) AS heartbeats, count(payload) - count(text) AS undecodable,
    count(*) FILTER (len({ascii_words("text")}) = 0) AS wordless,
    coalesce(date_diff('second', lag(window_start) OVER in_time, window_start) // 120 - 1, 0)
        AS empty_before
FROM texts GROUP BY window_start WINDOW in_time AS (ORDER BY window_start)
"""

RESPONSE_OUTCOMES = f"""
WITH {_RESPONSES_CTE}
SELECT coalesce(status_code, 0) AS status,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN record IS NULL THEN 'not_json'
        WHEN title IS NULL THEN 'no_title' ELSE 'title' END AS outcome,
    count(*) AS responses, count(DISTINCT title) AS distinct_titles
FROM responses GROUP BY ALL
"""

PUBLISHED_TITLES = f"""
WITH {_RESPONSES_CTE}
SELECT {to_utc("fetched_at")} AS publish_time, title, strlen(title) AS payload_bytes
FROM responses WHERE title IS NOT NULL
"""

RESPONSE_WORD_COUNTS = f"""
WITH {_RESPONSES_CTE},
words AS (
    SELECT {window_start("fetched_at", 120)} AS window_start, unnest({ascii_words("title")}) AS word
    FROM responses)
SELECT word, count(*) AS count, window_start, window_start + INTERVAL 120 SECONDS AS window_end
FROM words GROUP BY ALL
"""
