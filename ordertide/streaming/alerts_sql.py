"""DuckDB SQL for the streaming alerts."""

from ordertide.plans.events_sql import ARCHIVED, CANCELLATIONS, DECODED, LOGGED
from ordertide.streaming.events_sql import WATERMARK

STREAM_SLIDING_CANCEL_ALERTS = f"""
WITH {LOGGED},
spread AS (
    SELECT window_start - to_minutes(5 * unnest(range(6))) AS span_start, customer_id, event_type
    FROM logged WHERE customer_id IS NOT NULL)
SELECT span_start AS window_start, span_start + INTERVAL 30 MINUTE AS window_end, customer_id,
    {CANCELLATIONS} AS cancelled_count, count(*) AS event_count
FROM spread WHERE window_end <= {WATERMARK}
GROUP BY span_start, customer_id HAVING cancelled_count >= 3"""

STREAM_PRICE_ALERTS = f"""
WITH {ARCHIVED}, {DECODED},
usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM archived WHERE price > 0 GROUP BY product_id)
SELECT msg_partition, msg_offset, order_id, product_id, price, usual_price
FROM decoded JOIN usual USING (product_id)
WHERE price > 2 * usual_price OR price < usual_price / 2"""
