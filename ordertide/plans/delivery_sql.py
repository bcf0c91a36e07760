"""DuckDB SQL for the message delivery audits."""

from ordertide.plans.events_sql import DECODED, DETAIL_COLUMNS, LOG_ORDER, select_as_utc

DUPLICATE_REPORT = f"""
WITH {DECODED},
classed AS (
    SELECT *, CASE WHEN event_time IS NULL THEN 'untimed'
        WHEN row_number() OVER copies = 1 THEN 'first'
        WHEN ({DETAIL_COLUMNS}) IS NOT DISTINCT FROM first_value(({DETAIL_COLUMNS})) OVER copies THEN 'resent'
        ELSE 'conflicting' END AS kind
    FROM decoded WINDOW copies AS (PARTITION BY order_id, event_time ORDER BY {LOG_ORDER}))
SELECT date_trunc('hour', msg_timestamp) AS hour_start, msg_partition, count(*) AS message_count,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    count(*) FILTER (kind = 'untimed') AS untimed_count,
    count(*) FILTER (kind = 'first') AS first_count,
    count(*) FILTER (kind = 'resent') AS resent_count,
    count(*) FILTER (kind = 'conflicting') AS conflicting_count
FROM classed GROUP BY ALL"""

OFFSET_GAPS = f"""
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
    lag(msg_timestamp) OVER log AS time_before, msg_timestamp AS time_after
FROM (SELECT msg_partition, msg_offset, {select_as_utc("msg_timestamp")} FROM order_messages)
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""

RECONCILE_ACKS = f"""
WITH {DECODED},
acks AS (
    SELECT * FROM send_acks
    WHERE log_level = 'INFO' AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL),
compared AS (
    SELECT coalesce(a.msg_partition, d.msg_partition) AS msg_partition,
        coalesce(a.msg_offset, d.msg_offset) AS msg_offset,
        CASE WHEN count(d.msg_offset) = 0 THEN 'lost'
            WHEN count(a.msg_offset) = 0 THEN 'unacknowledged'
            WHEN bool_or(a.order_id <> d.order_id OR a.event_type <> d.event_type) THEN 'mismatch'
            END AS problem,
        min(a.order_id) AS acked_order_id, min(d.order_id) AS stored_order_id
    FROM acks AS a FULL JOIN decoded AS d
        ON a.msg_partition = d.msg_partition AND a.msg_offset = d.msg_offset
    GROUP BY 1, 2)
SELECT * FROM compared WHERE problem IS NOT NULL"""

SEND_FAILURES = f"""
WITH entries AS (
    SELECT publisher, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start,
        log_level = 'ERROR' AS failed, string_split(error_text, chr(10))[1] AS cause
    FROM (SELECT DISTINCT * REPLACE ({select_as_utc("logged_at")}) FROM send_acks)),
top_causes AS (
    SELECT publisher, window_start, cause AS top_cause FROM entries
    WHERE failed AND cause IS NOT NULL GROUP BY publisher, window_start, cause
    QUALIFY row_number() OVER (
        PARTITION BY publisher, window_start ORDER BY count(*) DESC, cause) = 1)
SELECT publisher, window_start, count(*) AS attempt_count,
    count(*) FILTER (failed) AS failure_count, count(*) FILTER (failed) / count(*) AS failure_rate,
    top_cause
FROM entries LEFT JOIN top_causes USING (publisher, window_start)
GROUP BY ALL HAVING failure_count > 0"""
