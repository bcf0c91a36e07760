"""DuckDB SQL for the order lifecycle reports."""

from ordertide.plans.events_sql import DETAIL_COLUMNS, TRACKED

_ORDER_WINDOW = "WINDOW course AS (PARTITION BY order_id ORDER BY event_time)"

ORDER_STATE_HISTORY = f"""
WITH {TRACKED},
changes AS (
    SELECT * FROM tracked {_ORDER_WINDOW}
    QUALIFY ({DETAIL_COLUMNS}) IS DISTINCT FROM lag(({DETAIL_COLUMNS})) OVER course)
SELECT order_id, row_number() OVER course AS version, {DETAIL_COLUMNS}, event_time AS valid_from,
    lead(event_time) OVER course AS valid_to, lead(event_time) OVER course IS NULL AS is_current
FROM changes {_ORDER_WINDOW}"""

ORDER_AMENDMENTS = f"""
WITH {TRACKED}
SELECT order_id, event_time, lag(event_time) OVER course AS previous_time,
    quantity::BIGINT - lag(quantity) OVER course AS quantity_change,
    price - lag(price) OVER course AS price_change,
    product_id IS DISTINCT FROM lag(product_id) OVER course AS product_changed,
    customer_id IS DISTINCT FROM lag(customer_id) OVER course AS customer_changed
FROM tracked {_ORDER_WINDOW}
QUALIFY event_type = 'UPDATED' AND previous_time IS NOT NULL"""

LIFECYCLE_VIOLATIONS = f"""
WITH {TRACKED},
steps AS (
    SELECT *, lag(event_type) OVER course AS previous_type,
        lag(customer_id) OVER course AS previous_customer,
        count(*) FILTER (event_type = 'CREATED') OVER (
            course ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS was_created
    FROM tracked WHERE event_type IN ('CREATED', 'UPDATED', 'CANCELLED') {_ORDER_WINDOW}),
checked AS (
    SELECT order_id, event_time, unnest([
        CASE WHEN event_type <> 'CREATED' AND NOT was_created THEN 'not_created' END,
        CASE WHEN event_type = 'CREATED' AND was_created THEN 'created_again' END,
        CASE WHEN previous_type = 'CANCELLED' AND event_type = 'CANCELLED'
            THEN 'cancelled_again' END,
        CASE WHEN previous_type = 'CANCELLED' AND event_type <> 'CANCELLED' THEN 'revived' END,
        CASE WHEN customer_id <> previous_customer THEN 'customer_changed' END]) AS violation,
        event_type
    FROM steps)
SELECT * FROM checked WHERE violation IS NOT NULL"""

EVENT_TYPE_TRANSITIONS = f"""
WITH {TRACKED},
kinds AS (
    SELECT order_id, event_time, CASE WHEN event_type IN ('CREATED', 'UPDATED', 'CANCELLED')
        THEN event_type ELSE 'OTHER' END AS kind
    FROM tracked),
moves AS (
    SELECT coalesce(lag(kind) OVER course, 'START') AS from_type, kind AS to_type,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER course)) / 1e6 AS seconds
    FROM kinds {_ORDER_WINDOW}
    UNION ALL SELECT arg_max(kind, event_time), 'END', NULL FROM kinds GROUP BY order_id)
SELECT from_type, to_type, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(seconds) AS mean_seconds
FROM moves GROUP BY from_type, to_type"""

ORDER_FUNNEL = f"""
WITH {TRACKED},
creations AS (
    SELECT order_id, min(event_time) AS created_at FROM tracked
    WHERE event_type = 'CREATED' GROUP BY order_id),
fates AS (
    SELECT created_at::DATE AS date, bool_or(event_type = 'UPDATED') AS updated,
        epoch_us(min(event_time) FILTER (event_type = 'CANCELLED')) - epoch_us(created_at) AS wait
    FROM creations AS c LEFT JOIN tracked AS t
        ON c.order_id = t.order_id AND t.event_time > c.created_at
    GROUP BY c.order_id, created_at)
SELECT date, count(*) AS created_orders, count(*) FILTER (updated) AS updated_orders,
    count(wait) AS cancelled_orders, count(*) FILTER (wait <= 600000000) AS quick_cancels,
    median(wait) / 1e6 AS median_wait_seconds
FROM fates GROUP BY date"""
