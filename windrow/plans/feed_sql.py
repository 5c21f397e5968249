"""DuckDB reference SQL for the queries in `feed`."""

from windrow.plans.feed import TRACKED_TERM
from windrow.plans.shared_sql import POSTS_CTE, unicode_words, to_utc, window_start

_MATCHES_CTE = f"""{POSTS_CTE},
matches AS (
    SELECT posts.*, subscriber, lower(term) AS term
    FROM posts JOIN track_terms ON term <> '' AND contains(lower(text), lower(term)))"""

TRACKED_POSTS = f"""
WITH {POSTS_CTE}
SELECT line_id, post_id, text FROM posts WHERE contains(text, '{TRACKED_TERM}')
"""

TRACKED_WORD_COUNTS = f"""
WITH {POSTS_CTE},
words AS (
    SELECT coalesce(created_at, {to_utc("received_at")}) AS written_at,
        unnest({unicode_words("text")}) AS word
    FROM posts WHERE contains(text, '{TRACKED_TERM}'))
SELECT {window_start("written_at", 120)} AS window_start, word, count(*) AS count
FROM words GROUP BY ALL
"""

TERM_MENTIONS = f"""
WITH {_MATCHES_CTE}
SELECT window_start, term, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors
FROM matches GROUP BY ALL
"""

SUBSCRIBER_MATCHES = f"""
WITH {_MATCHES_CTE}
SELECT line_id, subscriber, post_id, count(DISTINCT term) AS terms FROM matches GROUP BY ALL
"""

CURRENT_POSTS = f"""
WITH {POSTS_CTE}
SELECT post_id, text, user_id, {to_utc("received_at")} AS received_at
FROM posts WHERE post_id NOT IN (SELECT deleted_id FROM feed WHERE deleted_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
"""

CONNECTION_HEALTH = f"""
WITH {POSTS_CTE},
spaced AS (
    SELECT *, post_id IS NOT NULL AND text IS NOT NULL AS is_post,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
            PARTITION BY connection_id ORDER BY received_at) AS gap
    FROM feed)
SELECT connection_id, count(*) FILTER (value = '') AS keep_alives,
    count(*) FILTER (is_post) AS posts,
    count(*) FILTER (record IS NOT NULL AND NOT is_post) AS notices,
    count(*) FILTER (record IS NULL AND value <> '') AS malformed,
    count(*) FILTER (gap >= 90000000) AS stalls, max(gap) AS longest_gap_us
FROM spaced GROUP BY connection_id
"""

REPLY_THREADS = f"""
WITH RECURSIVE {POSTS_CTE},
latest AS (
    SELECT post_id, reply_to FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1),
threads AS (
    SELECT post_id, coalesce(reply_to, post_id) AS root_id, (reply_to IS NOT NULL)::BIGINT AS depth
    FROM latest WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM latest)
    UNION ALL
    SELECT latest.post_id, root_id, depth + 1
    FROM latest JOIN threads ON reply_to = threads.post_id)
SELECT post_id, root_id, depth FROM latest LEFT JOIN threads USING (post_id)
"""
