"""DuckDB reference SQL for the queries in `votes`."""

from windrow.plans.shared_sql import (
    POSTS_CTE,
    VOTES_CTE,
    format_timestamp,
    to_utc,
    window_start,
)

TYPED_VOTES = f"""
WITH {VOTES_CTE}
SELECT Date, Number, Vote, {to_utc("publish_time")} AS DataflowTimestamp, window_start AS WindowStart
FROM valid_votes
"""

REJECTED_MESSAGES = f"""
WITH {VOTES_CTE}
SELECT message_id, {to_utc("delivered_at")} AS delivered_at, octet_length(payload) AS payload_bytes,
    CASE WHEN try(decode(payload)) IS NULL THEN 'bad_utf8'
        WHEN record IS NULL THEN 'not_object'
        WHEN date_text IS NULL OR number_text IS NULL OR Vote IS NULL THEN 'missing_field'
        WHEN Date IS NULL THEN 'bad_date'
        ELSE 'bad_number' END AS reason
FROM checked WHERE payload IS NOT NULL AND NOT valid
"""

ARCHIVED_RECORDS = f"""
WITH {VOTES_CTE}
SELECT date_text AS Date, number_text AS Number, Vote,
    {format_timestamp(to_utc("publish_time"))} AS DataflowTimestamp,
    {format_timestamp("window_start")} AS WindowStart,
    coalesce(array_to_string(list_sort(list_distinct([
        name FOR name IN json_keys(record)
        IF name NOT IN ('Date', 'Number', 'Vote', 'DataflowTimestamp', 'WindowStart')
    ])), ','), '') AS other_keys
FROM fields WHERE record IS NOT NULL
"""

ARCHIVED_HOURS = f"""
WITH {VOTES_CTE}
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS records,
    count(DISTINCT window_start) AS windows,
    min({to_utc("publish_time")}) AS first_published, max({to_utc("publish_time")}) AS last_published
FROM fields WHERE record IS NOT NULL GROUP BY ALL
"""

RECORD_GROUPS = f"""
WITH {VOTES_CTE}
SELECT window_start, ((message_id % 5 + 5) % 5)::INT AS shard, count(*) AS records,
    min({to_utc("publish_time")}) AS first_published, max({to_utc("publish_time")}) AS last_published
FROM fields WHERE record IS NOT NULL GROUP BY ALL
"""

REPLAYED_MESSAGES = f"""
WITH {VOTES_CTE}
SELECT {to_utc("publish_time")} AS publish_time,
    json_object(
        'Date', strftime(Date, '%Y-%m-%d %H:%M:%S.%g'), 'Number', Number::VARCHAR, 'Vote', Vote
    )::VARCHAR AS message
FROM valid_votes
"""

CURRENT_VOTES = f"""
WITH {VOTES_CTE}
SELECT run_id, Number, Date, Vote, {to_utc("publish_time")} AS publish_time, message_id
FROM valid_votes WHERE run_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, Number ORDER BY publish_time DESC, message_id DESC, delivered_at DESC)
"""

UNIQUE_VOTES = f"""
WITH {VOTES_CTE}
SELECT message_id, {to_utc("publish_time")} AS publish_time, Date, Number, Vote FROM distinct_votes
"""

WINDOW_TALLY = f"""
WITH {VOTES_CTE}
SELECT window_start, Vote AS name, count(*) AS votes,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM distinct_votes GROUP BY window_start, Vote
"""

FINAL_TALLY = f"""
WITH {VOTES_CTE},
counts AS (SELECT Vote AS candidate, count(*) AS counted FROM distinct_votes GROUP BY Vote)
SELECT candidate AS name, coalesce(counted, 0) AS votes,
    votes / sum(counted) OVER () AS share, weight
FROM counts FULL JOIN candidates USING (candidate)
"""

RUNNING_TOTALS = f"""
WITH {VOTES_CTE},
counted AS (SELECT window_start, candidate FROM distinct_votes JOIN candidates ON Vote = candidate),
listed AS (
    SELECT window_start, unnest((SELECT list(candidate) FROM candidates)) AS candidate
    FROM (SELECT DISTINCT window_start FROM counted)),
totals AS (
    SELECT window_start, candidate, count(counted.candidate) AS votes,
        (sum(votes) OVER (PARTITION BY candidate ORDER BY window_start))::BIGINT AS total
    FROM listed LEFT JOIN counted USING (window_start, candidate) GROUP BY window_start, candidate)
SELECT *, total = max(total) OVER (PARTITION BY window_start) AS "leading" FROM totals
"""

PUBLISHER_CHI_SQUARES = f"""
WITH {VOTES_CTE},
ballot AS (
    SELECT candidate, weight / sum(weight) OVER () AS share FROM candidates WHERE weight > 0),
counted AS (
    SELECT publisher_id, candidate, count(*) AS actual
    FROM distinct_votes JOIN ballot ON Vote = candidate
    WHERE publisher_id IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT publisher_id, votes, unnest((SELECT list(candidate) FROM ballot)) AS candidate
    FROM (SELECT publisher_id, sum(actual)::BIGINT AS votes FROM counted GROUP BY ALL)),
sums AS (
    SELECT publisher_id, votes,
        sum((coalesce(actual, 0) - votes * share) ** 2 / (votes * share)) AS deviation
    FROM listed JOIN ballot USING (candidate) LEFT JOIN counted USING (publisher_id, candidate)
    GROUP BY ALL)
SELECT publisher_id, votes, if(deviation < 1e-9, 0, deviation) AS chi_square,
    deviation > 16.27 AS flagged
FROM sums
"""

SEQUENCE_GAPS = f"""
WITH {VOTES_CTE}
SELECT run_id, lag(Number, 1, 0) OVER (PARTITION BY run_id ORDER BY Number) + 1 AS first_missing,
    Number - 1 AS last_missing, Number - first_missing AS missing
FROM (SELECT DISTINCT run_id, Number FROM valid_votes WHERE run_id IS NOT NULL AND Number >= 1)
QUALIFY missing > 0
"""

CLOCK_OFFSETS = f"""
WITH {VOTES_CTE},
medians AS (
    SELECT run_id, count(*) AS votes,
        list_sort(list(epoch_us(Date) - epoch_us(publish_time)))[(count(*) + 1) // 2]
            AS median_offset_us
    FROM distinct_votes WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT *, 15 * floor((median_offset_us + 450000000) / 900000000)::BIGINT AS zone_minutes,
    median_offset_us - zone_minutes * 60000000 AS error_us
FROM medians
"""

FIELD_PROFILE = f"""
WITH {VOTES_CTE},
members AS (
    SELECT publish_time, list_reverse(json_keys(record)) AS names,
        list_reverse(record ->> '$.*') AS texts, unnest(list_distinct(json_keys(record))) AS field
    FROM payloads)
SELECT field, count(*) AS records,
    count(*) FILTER (texts[list_position(names, field)] IS NULL) AS nulls,
    min({to_utc("publish_time")}) AS first_seen, max({to_utc("publish_time")}) AS last_seen,
    field IN ('Date', 'Number', 'Vote') AS declared
FROM members GROUP BY field
"""

VOTES_AND_MENTIONS = f"""
WITH {VOTES_CTE}, {POSTS_CTE},
voted AS (
    SELECT {window_start("publish_time", 120)} AS start, candidate, count(*) AS votes
    FROM distinct_votes JOIN candidates ON Vote = candidate GROUP BY ALL),
mentioned AS (
    SELECT window_start AS start, candidate, count(DISTINCT post_id) AS mentions
    FROM posts JOIN candidates ON contains(lower(text), lower(candidate)) GROUP BY ALL)
SELECT start AS window_start, candidate, coalesce(votes, 0) AS votes,
    coalesce(mentions, 0) AS mentions
FROM voted FULL JOIN mentioned USING (start, candidate)
"""

LATE_RECORDS = f"""
WITH {VOTES_CTE},
marked AS (
    SELECT *,
        coalesce(
            window_start + INTERVAL 150 SECONDS <= max({to_utc("publish_time")}) OVER (
                ORDER BY epoch_us(delivered_at) // 900000000
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            false) AS is_late
    FROM fields)
SELECT window_start, count(*) FILTER (NOT is_late) AS archived, count(*) FILTER (is_late) AS late,
    coalesce(sum(octet_length(payload)) FILTER (is_late), 0)::BIGINT AS late_bytes,
    max({to_utc("delivered_at")}) FILTER (is_late) AS last_late_at
FROM marked WHERE record IS NOT NULL GROUP BY window_start
"""
