"""DuckDB reference SQL for the queries in `words`."""

from windrow.plans.shared_sql import (
    DAILY_WORDS_CTE,
    TEXT_WORDS_CTE,
    ascii_words,
    unicode_words,
)

DOCUMENT_WORD_COUNTS = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({unicode_words("text")}) AS word FROM documents)
GROUP BY word
"""

TOP_WORDS = f"""
WITH {TEXT_WORDS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS position, word,
    count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM text_words GROUP BY word QUALIFY position <= 100
"""

FREQUENCY_SPECTRUM = f"""
WITH {TEXT_WORDS_CTE},
counts AS (SELECT count(*) AS count FROM text_words GROUP BY word),
classes AS (SELECT count, count(*) AS words FROM counts GROUP BY count)
SELECT count, words, (sum(words) OVER downwards)::BIGINT AS words_at_least,
    sum(count * words) OVER downwards / sum(count * words) OVER () AS coverage
FROM classes WINDOW downwards AS (ORDER BY count DESC)
"""

TOKENIZER_DIFFERENCES = f"""
WITH {TEXT_WORDS_CTE},
both_rules AS (
    SELECT word, true AS by_unicode FROM text_words
    UNION ALL SELECT unnest({ascii_words("value")}), false FROM text_lines)
SELECT word, count(*) FILTER (by_unicode) AS unicode_count,
    count(*) FILTER (NOT by_unicode) AS ascii_count
FROM both_rules GROUP BY word HAVING unicode_count <> ascii_count
"""

DAILY_COUNT_CHANGES = f"""
WITH {DAILY_WORDS_CTE},
days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS day_before
    FROM (SELECT DISTINCT day FROM file_days) QUALIFY day_before IS NOT NULL),
daily AS (SELECT day, word, count(*) AS count FROM daily_words GROUP BY ALL),
earlier AS (SELECT days.day, word, count FROM days JOIN daily ON daily.day = day_before),
later AS (SELECT day, word, count FROM days JOIN daily USING (day)),
counts AS (
    SELECT day, word, coalesce(earlier.count, 0) AS count_before,
        coalesce(later.count, 0) AS count_after
    FROM earlier FULL JOIN later USING (day, word))
SELECT *, CASE WHEN count_before = 0 THEN 'new' WHEN count_after = 0 THEN 'gone'
    WHEN count_after > count_before THEN 'up' WHEN count_after < count_before THEN 'down'
    ELSE 'same' END AS status
FROM counts
"""

FILE_STATS = f"""
WITH {TEXT_WORDS_CTE},
by_line AS (
    SELECT file_id, count(*) AS lines, max(length(value)) AS longest_line,
        count(*) FILTER (len({unicode_words("value")}) = 0) AS wordless_lines
    FROM text_lines GROUP BY file_id),
by_word AS (
    SELECT file_id, count(*) AS words, count(DISTINCT word) AS distinct_words
    FROM text_words GROUP BY file_id)
SELECT file_id, coalesce(lines, 0) AS lines, coalesce(wordless_lines, 0) AS wordless_lines,
    coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words,
    coalesce(longest_line, 0) AS longest_line
FROM text_files LEFT JOIN by_line USING (file_id) LEFT JOIN by_word USING (file_id)
"""

WORD_INDEX = f"""
WITH {TEXT_WORDS_CTE}
SELECT word, file_id, count(*) AS count, count(DISTINCT line_no) AS lines,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM text_words GROUP BY word, file_id
"""

FILE_KEYWORDS = f"""
WITH {TEXT_WORDS_CTE},
scored AS (
    SELECT file_id, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS files,
        count(*) * ln((SELECT count(DISTINCT file_id) FROM text_words) / files) AS score
    FROM text_words GROUP BY file_id, word)
SELECT file_id,
    (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, word))::INT AS position,
    word, count, files, score
FROM scored QUALIFY position <= 5
"""
