"""DuckDB reference queries for the cancellation reports."""

from ordertide.plans.events_sql import ARCHIVED, CANCELLATIONS, TRACKED

DISTINCT_CANCELLED_ORDERS = f"""
WITH {TRACKED},
cancels AS (
    SELECT *, event_time = min(event_time) OVER (PARTITION BY order_id) AS is_first
    FROM tracked WHERE event_type = 'CANCELLED')
SELECT window_start, count(*) AS cancel_events, count(DISTINCT order_id) AS cancelled_orders,
    count(*) FILTER (is_first) AS newly_cancelled
FROM cancels GROUP BY window_start"""

CANCELLATION_RATE_SERIES = f"""
WITH {ARCHIVED},
grid AS (
    SELECT day + to_minutes(5 * unnest(range(288))) AS window_start
    FROM (SELECT DISTINCT event_time::DATE::TIMESTAMP AS day FROM archived)),
counts AS (
    SELECT window_start, count(event_time) AS event_count, {CANCELLATIONS} AS cancelled_count
    FROM grid LEFT JOIN archived USING (window_start) GROUP BY window_start)
SELECT *, cancelled_count / nullif(event_count, 0) AS cancel_rate,
    sum(cancelled_count) OVER past_hour / nullif(sum(event_count) OVER past_hour, 0) AS hour_rate
FROM counts
WINDOW past_hour AS (ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING)"""

CANCELLATION_SPIKES = f"""
WITH {ARCHIVED},
cancels AS (SELECT * FROM archived WHERE event_type = 'CANCELLED'),
spikes AS (
    SELECT window_start, count(*) AS own FROM cancels GROUP BY window_start
    QUALIFY own >= 3 AND own * 12 > 3 * coalesce(sum(count(*)) OVER (ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING), 0)),
episodes AS (
    SELECT *, window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS episode
    FROM spikes)
SELECT min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS cancelled_count, max(own) AS peak_count,
    count(DISTINCT customer_id) AS customer_count
FROM episodes JOIN cancels USING (window_start) GROUP BY episode"""
