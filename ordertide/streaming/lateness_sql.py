"""DuckDB SQL for late messages, validated customer value and stream-batch reconciliation."""

from ordertide.plans.events_sql import (
    DECODED,
    IS_VALID,
    LIVE_VALUE,
    build_customer_value_sql,
)
from ordertide.streaming.events_sql import (
    HOURLY,
    ON_TIME_EVENTS,
    WATERMARK,
    build_closed_events_sql,
    build_delivery_ctes,
)

STREAM_LATE_EVENTS = f"""
WITH {HOURLY}
SELECT msg_partition, msg_offset, order_id, event_time, cutoff FROM delivered WHERE late"""

STREAM_GUARDED_CUSTOMER_VALUE = f"""
WITH {DECODED},
admitted AS (FROM decoded WHERE {IS_VALID} AND event_time <= msg_timestamp + INTERVAL 60 SECOND),
{build_delivery_ctes("admitted")}
{build_customer_value_sql(build_closed_events_sql(ON_TIME_EVENTS, "admitted"))}"""

RECONCILE_STREAM_WITH_BATCH = f"""
WITH {HOURLY},
compared AS (
    SELECT window_start, count(*) AS event_count, count(*) FILTER (late) AS late_count,
        coalesce({LIVE_VALUE}, 0) AS batch_value,
        coalesce(sum(price * quantity) FILTER (event_type <> 'CANCELLED' AND NOT late), 0) AS kept,
        window_start + INTERVAL 5 MINUTE <= {WATERMARK} AS closed
    FROM firsts GROUP BY window_start)
SELECT window_start, event_count, late_count, batch_value,
    CASE WHEN closed THEN kept END AS streamed_value,
    CASE WHEN NOT closed THEN 'open' WHEN late_count > 0 THEN 'short' ELSE 'complete' END AS status
FROM compared"""
