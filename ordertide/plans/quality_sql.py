"""DuckDB SQL for the data quality reports on archived events."""

from ordertide.model import EVENT_DETAILS
from ordertide.plans.events_sql import ARCHIVED, DETAIL_COLUMNS, build_order_states_sql

_VARYING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in EVENT_DETAILS
)

CONFLICTING_DUPLICATES = f"""
WITH {ARCHIVED}
SELECT order_id, event_time, count(DISTINCT ({DETAIL_COLUMNS})) AS version_count,
    count(DISTINCT arrival_id) AS arrival_count, min(arrival_id) AS kept_arrival_id,
    concat_ws(',', {_VARYING_FIELDS}) AS differing_fields
FROM archive WHERE event_time IS NOT NULL GROUP BY order_id, event_time HAVING version_count > 1"""

_ANOMALY_PREDICATES = {
    **{
        name: f"{name} = '' OR {name} LIKE ' %' OR {name} LIKE '% '"
        for name in ("order_id", "customer_id", "product_id")
    },
    "event_type": "event_type NOT IN ('CREATED', 'UPDATED', 'CANCELLED')",
    "quantity": "quantity < 1 OR quantity > 5",
    "price": "price < 10 OR price > 200",
    "event_time": """event_time < received_at - INTERVAL 120 SECOND
        OR event_time > received_at + INTERVAL 30 SECOND""",
}

ARCHIVE_QUALITY_BY_DATE = f"WITH {ARCHIVED} " + " UNION ALL ".join(f"""
    SELECT received_at::DATE AS date, '{name}' AS field_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        count(*) FILTER ({predicate}) AS odd_count
    FROM archive GROUP BY 1""" for name, predicate in _ANOMALY_PREDICATES.items())

EVENT_DELAY_PROFILE = f"""
WITH {ARCHIVED},
delays AS (
    SELECT received_at::DATE AS date, epoch_us(received_at) - epoch_us(event_time) AS delay
    FROM archived)
SELECT date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 600000000) AS slow_count, min(delay) AS min_us,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us,
    max(delay) AS max_us
FROM delays GROUP BY date"""

WATERMARK_DELAY_TRADEOFF = f"""
WITH {ARCHIVED},
traced AS (
    SELECT *, max(event_time) OVER (
        ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM archived),
judged AS (
    SELECT *, event_time <= newest - to_minutes(delay_minutes) AS late
    FROM (VALUES (1), (2), (5), (10), (30), (60)) AS delays(delay_minutes)
    LEFT JOIN traced ON true)
SELECT delay_minutes, count(event_time) AS event_count, count(*) FILTER (late) AS late_count,
    coalesce(sum(price * quantity) FILTER (late AND event_type <> 'CANCELLED'), 0) AS late_value,
    count(*) FILTER (late AND event_type = 'CANCELLED') AS late_cancellations
FROM judged GROUP BY delay_minutes"""

OUT_OF_ORDER_STATES = f"""
WITH {ARCHIVED},
last_arrivals AS (
    SELECT order_id, event_time AS stale_time, event_type AS stale_type
    FROM archive WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_id DESC) = 1)
SELECT order_id, event_time, event_type, stale_time, stale_type
FROM ({build_order_states_sql("archived")}) JOIN last_arrivals USING (order_id)
WHERE stale_time < event_time"""
