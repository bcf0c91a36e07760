"""DuckDB SQL for consumer group lag and unread messages."""

from ordertide.plans.events_sql import DECODED, select_as_utc

CONSUMER_LAG = f"""
WITH ends AS (
    SELECT msg_partition, msg_timestamp,
        1 + max(max(msg_offset)) OVER (PARTITION BY msg_partition ORDER BY msg_timestamp)
            AS end_offset
    FROM order_messages GROUP BY msg_partition, msg_timestamp)
SELECT DISTINCT group_id, c.msg_partition, {select_as_utc("committed_at")}, next_offset, end_offset,
    CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag
FROM consumer_commits AS c ASOF LEFT JOIN ends AS e
    ON c.msg_partition = e.msg_partition AND c.committed_at >= e.msg_timestamp"""

RESUME_FROM_COMMITS = f"""
WITH {DECODED},
positions AS (
    SELECT group_id, msg_partition, next_offset FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1),
offered AS (
    SELECT unnest((SELECT list(DISTINCT group_id) FROM positions)) AS group_id, * FROM decoded)
SELECT group_id, msg_partition, msg_offset, order_id, event_type
FROM offered LEFT JOIN positions USING (group_id, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset"""
