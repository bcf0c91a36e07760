"""DuckDB SQL for the outcomes of streamed order creations."""

from ordertide.plans.events_sql import LOGGED
from ordertide.streaming.events_sql import WATERMARK

STREAM_ORDER_OUTCOMES = f"""
WITH {LOGGED},
creations AS (
    FROM logged WHERE event_type = 'CREATED' AND order_id IS NOT NULL
        AND event_time + INTERVAL 30 MINUTE < {WATERMARK})
SELECT c.order_id, c.event_time AS created_at, c.customer_id,
    CASE WHEN x.event_time <= c.event_time + INTERVAL 30 MINUTE THEN x.event_time END
        AS cancelled_at,
    CASE WHEN cancelled_at IS NULL THEN 'confirmed' ELSE 'cancelled' END AS outcome
FROM creations AS c ASOF LEFT JOIN (FROM logged WHERE event_type = 'CANCELLED') AS x
    ON c.order_id = x.order_id AND c.event_time < x.event_time"""
