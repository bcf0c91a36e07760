"""DuckDB SQL for the streaming audit trail and deduplicated events."""

from ordertide.plans.events_sql import DECODED, DETAIL_COLUMNS
from ordertide.streaming.events_sql import HOURLY, ON_TIME_EVENTS

STREAM_MESSAGE_AUDIT = f"""
WITH {DECODED} SELECT topic, msg_partition, msg_offset, order_id, event_type FROM decoded"""

STREAM_DEDUP_EVENTS = f"""
WITH {HOURLY} SELECT order_id, event_time, {DETAIL_COLUMNS}, delivery AS delivery_hour FROM {ON_TIME_EVENTS}"""

# The distinct events table contains one of these candidate rows per (order_id, event_time).
DISTINCT_EVENT_CANDIDATES = f"""
WITH {HOURLY}
SELECT DISTINCT order_id, event_time, {DETAIL_COLUMNS}, delivery AS delivery_hour
FROM delivered WHERE NOT late
QUALIFY delivery = min(delivery) OVER (PARTITION BY order_id, event_time)"""
