"""DuckDB SQL for the customer reports."""

from ordertide.plans.events_sql import ARCHIVED, CENTS

_AMOUNTS = f"""{ARCHIVED},
amounts AS (
    SELECT *, {CENTS} AS cents FROM archived
    WHERE event_type <> 'CANCELLED' AND customer_id IS NOT NULL AND cents IS NOT NULL)"""

CUSTOMER_VALUE_ROLLUP = f"""
WITH {ARCHIVED}
SELECT ['date_customer', 'date', 'customer', 'all'][grouping(date, customer_id) + 1] AS grain,
    date, customer_id, count(*) AS event_count, count(DISTINCT order_id) AS order_count,
    sum(price * quantity) AS total_order_value
FROM (SELECT *, event_time::DATE AS date FROM archived WHERE event_type <> 'CANCELLED')
GROUP BY CUBE (date, customer_id) HAVING count(*) > 0"""

TOP_CUSTOMERS_PER_HOUR = f"""
WITH {_AMOUNTS},
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, customer_id,
        sum(cents)::BIGINT AS value_cents, count(*) AS event_count
    FROM amounts GROUP BY ALL)
SELECT hour_start,
    CAST(row_number() OVER (
        PARTITION BY hour_start ORDER BY value_cents DESC, customer_id) AS INT) AS place,
    customer_id, value_cents, event_count
FROM hourly QUALIFY place <= 10"""

RUNNING_CUSTOMER_VALUE = f"""
WITH {_AMOUNTS}
SELECT customer_id, window_start, sum(cents)::BIGINT AS window_cents,
    CAST(sum(sum(cents)) OVER (by_time RANGE INTERVAL 55 MINUTE PRECEDING) AS BIGINT)
        AS trailing_hour_cents,
    CAST(sum(sum(cents)) OVER by_time AS BIGINT) AS running_cents
FROM amounts GROUP BY customer_id, window_start
WINDOW by_time AS (PARTITION BY customer_id ORDER BY window_start)"""

CUSTOMER_VALUE_RANKING = f"""
WITH {_AMOUNTS},
totals AS (SELECT customer_id, sum(cents)::BIGINT AS value_cents FROM amounts GROUP BY ALL)
SELECT *, row_number() OVER ranking AS place,
    CAST(sum(value_cents) OVER ranking AS BIGINT) AS cumulative_cents,
    sum(value_cents) OVER ranking / nullif(sum(value_cents) OVER (), 0) AS cumulative_share
FROM totals WINDOW ranking AS (ORDER BY value_cents DESC, customer_id)"""

CUSTOMER_COHORTS = f"""
WITH {ARCHIVED},
active AS (
    SELECT DISTINCT customer_id, event_time::DATE AS date FROM archived
    WHERE event_type = 'CREATED' AND customer_id IS NOT NULL),
members AS (
    SELECT customer_id, min(date) AS cohort_date,
        count(*) OVER (PARTITION BY min(date)) AS cohort_size
    FROM active GROUP BY customer_id)
SELECT cohort_date, CAST(date - cohort_date AS INT) AS day_offset, count(*) AS active_customers,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_id) GROUP BY cohort_date, day_offset, cohort_size"""

LINKED_CUSTOMERS = """
WITH RECURSIVE
holdings AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY order_id) AS partner
    FROM order_archive WHERE order_id <> '' AND customer_id <> ''),
links(here, there) AS (FROM holdings UNION SELECT partner, customer_id FROM holdings),
reached(customer_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION SELECT there, origin FROM reached JOIN links ON customer_id = here WHERE there > origin)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id"""
