"""DuckDB SQL for the finalized streaming aggregations."""

from ordertide.plans.events_sql import (
    CANCELLATIONS,
    LIVE_VALUE,
    LOGGED,
    build_customer_value_sql,
)
from ordertide.streaming.events_sql import CLOSED, WATERMARK, build_closed_events_sql

STREAM_HOURLY_ROLLUP = f"""
WITH {LOGGED}
SELECT date_trunc('hour', window_start) AS hour_start, customer_id, count(*) AS active_windows,
    sum(total_order_value) AS total_order_value, max(total_order_value) AS peak_window_value
FROM ({build_customer_value_sql("logged")})
WHERE hour_start + INTERVAL 1 HOUR <= {WATERMARK} GROUP BY hour_start, customer_id"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {LOGGED},
pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
        + INTERVAL 10 MINUTE AS paused
    FROM logged WHERE customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM pauses)
SELECT customer_id, min(event_time) AS session_start,
    max(event_time) + INTERVAL 10 MINUTE AS session_end, count(*) AS event_count,
    {CANCELLATIONS} AS cancelled_count, {LIVE_VALUE} AS total_order_value
FROM numbered GROUP BY customer_id, visit HAVING session_end <= {WATERMARK}"""

STREAM_TOP_PRODUCTS = f"""
WITH {LOGGED},
ordered AS (
    SELECT window_start, product_id, sum(quantity)::BIGINT AS units, count(*) AS event_count
    FROM {CLOSED} WHERE event_type = 'CREATED' AND product_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL)
SELECT window_start,
    CAST(row_number() OVER (
        PARTITION BY window_start ORDER BY units DESC, product_id) AS INT) AS place,
    product_id, units, event_count
FROM ordered QUALIFY place <= 3"""

EXACT_ACTIVE_COUNTS = f"""
WITH {LOGGED}
SELECT window_start, count(*) AS message_count, count(DISTINCT order_id) AS active_orders,
    count(DISTINCT customer_id) AS active_customers
FROM {build_closed_events_sql("decoded", "logged")} GROUP BY window_start"""
