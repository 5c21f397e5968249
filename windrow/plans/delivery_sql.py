"""DuckDB reference SQL for the queries in `delivery`."""

from windrow.plans.shared_sql import (
    VOTES_CTE,
    format_timestamp,
    payload_object,
    to_utc,
    window_start,
)

_ALLOWED_LATENESS_SECONDS = [0, 30, 120, 600, 1800]

WINDOW_SIZES = f"""
WITH settings AS (
    SELECT *, unnest([30, 122, 420]) AS window_seconds, unnest([0, 0, 45]) AS shift
    FROM vote_messages WHERE payload IS NOT NULL),
placed AS (
    SELECT *, {window_start("publish_time", "window_seconds", "shift")} AS window_start
    FROM settings)
SELECT window_seconds, window_start, window_start + to_seconds(window_seconds) AS window_end,
    count(*) AS messages, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM placed GROUP BY ALL
"""

WINDOW_LABELS = f"""
WITH windows AS (
    SELECT {window_start("publish_time", 30)} AS window_start, count(*) AS messages
    FROM vote_messages WHERE payload IS NOT NULL GROUP BY ALL)
SELECT window_start,
    strftime(window_start, 'output-%H:%M-') || strftime(window_start + INTERVAL 30 SECONDS, '%H:%M')
        AS label,
    {format_timestamp("window_start")} AS start_text, messages,
    window_start < max(window_start) OVER (PARTITION BY label) AS overwritten
FROM windows
"""

ARCHIVE_DIFFERENCES = f"""
WITH {VOTES_CTE},
marked AS (
    SELECT window_start, valid,
        record IS NOT NULL AND coalesce(
            window_start + INTERVAL 30 SECONDS > max({to_utc("publish_time")}) OVER (
                ORDER BY epoch_us(delivered_at) // 900000000
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            true) AS archived
    FROM checked)
SELECT window_start, count(*) FILTER (valid) AS table_rows,
    count(*) FILTER (archived) AS archive_rows,
    count(*) FILTER (valid AND NOT archived) AS only_table,
    count(*) FILTER (archived AND NOT valid) AS only_archive
FROM marked WHERE valid OR archived GROUP BY window_start
"""

LATENESS_LOSSES = f"""
WITH marked AS (
    SELECT {window_start("publish_time", 30)} AS window_start,
        max({to_utc("publish_time")}) OVER (
            ORDER BY epoch_us(delivered_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM vote_messages),
tried AS (SELECT *, unnest({_ALLOWED_LATENESS_SECONDS}) AS lateness_seconds FROM marked),
outcomes AS (SELECT *, window_start + to_seconds(30 + lateness_seconds) <= mark AS late FROM tried)
SELECT lateness_seconds, count(*) FILTER (late) AS dropped,
    dropped / nullif(count(window_start), 0) AS dropped_share,
    count(DISTINCT window_start) FILTER (late) AS windows_hit
FROM (SELECT unnest({_ALLOWED_LATENESS_SECONDS}) AS lateness_seconds) LEFT JOIN outcomes USING (lateness_seconds)
GROUP BY lateness_seconds
"""

PUBLISHER_SESSIONS = f"""
WITH moments AS (
    SELECT publisher_id, {to_utc("publish_time")} AS moment, count(*) AS deliveries
    FROM vote_messages WHERE publisher_id IS NOT NULL GROUP BY ALL),
paused AS (
    SELECT *, moment - lag(moment, 1, moment) OVER (PARTITION BY publisher_id ORDER BY moment)
        > INTERVAL 60 SECONDS AS starts
    FROM moments),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY publisher_id ORDER BY moment) AS spell
    FROM paused)
SELECT publisher_id, min(moment) AS first_published, max(moment) AS last_published,
    sum(deliveries)::BIGINT AS deliveries
FROM numbered GROUP BY publisher_id, spell
"""

ROUTE_VOLUMES = f"""
WITH shared AS (
    SELECT payload, publish_time FROM title_messages
    UNION ALL SELECT payload, publish_time FROM vote_messages)
SELECT CASE WHEN coalesce(try(decode(payload)), '') = '' THEN 'dead'
        WHEN {payload_object()} IS NOT NULL THEN 'votes' ELSE 'titles' END AS route,
    {window_start("publish_time", 120)} AS window_start,
    count(*) AS messages, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM shared WHERE payload IS NOT NULL GROUP BY ALL
"""
