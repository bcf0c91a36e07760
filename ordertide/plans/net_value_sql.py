"""DuckDB SQL for net value based on order state."""

from ordertide.plans.events_sql import (
    CANCELLATIONS,
    CENTS,
    LIVE_VALUE,
    TRACKED,
    build_order_states_sql,
)

NET_CUSTOMER_VALUE = f"""
WITH {TRACKED}
SELECT customer_id, count(*) FILTER (event_type <> 'CANCELLED') AS live_orders,
    {CANCELLATIONS} AS cancelled_orders, coalesce({LIVE_VALUE}, 0) AS net_value
FROM ({build_order_states_sql("tracked")}) GROUP BY customer_id"""

NET_VALUE_CHANGES = f"""
WITH {TRACKED},
valued AS (
    SELECT *, coalesce(CASE WHEN event_type <> 'CANCELLED' THEN {CENTS} END, 0) AS worth,
        lead(window_start) OVER (PARTITION BY order_id ORDER BY event_time) AS replaced_in
    FROM tracked),
entries AS (
    SELECT window_start, customer_id, worth AS booked, 0 AS reversed FROM valued
    UNION ALL SELECT replaced_in, customer_id, 0, worth FROM valued WHERE replaced_in IS NOT NULL)
SELECT window_start, customer_id, sum(booked)::BIGINT AS booked_cents,
    sum(reversed)::BIGINT AS reversed_cents, sum(booked - reversed)::BIGINT AS net_cents
FROM entries GROUP BY ALL"""

ORDER_BOOK_BY_DATE = f"""
WITH {TRACKED},
states AS (
    SELECT * FROM (SELECT DISTINCT event_time::DATE AS date FROM tracked)
    JOIN tracked ON event_time::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY date, order_id ORDER BY event_time DESC) = 1)
SELECT date, count(*) FILTER (event_type <> 'CANCELLED') AS live_orders,
    {CANCELLATIONS} AS cancelled_orders, coalesce({LIVE_VALUE}, 0) AS live_value
FROM states GROUP BY date"""
