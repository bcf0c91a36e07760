"""DuckDB SQL for the expected table contents after each incremental load."""

from ordertide.plans.events_sql import (
    ARCHIVED,
    DETAIL_COLUMNS,
    LOGGED,
    SPOOLED,
    build_customer_value_sql,
    build_order_states_sql,
)

_NOT_ARCHIVED = """NOT EXISTS (
    SELECT 1 FROM archive
    WHERE archive.order_id IS NOT DISTINCT FROM fresh.order_id
        AND archive.event_time = fresh.event_time)"""

MERGE_ORDER_STATE = f"""
WITH {ARCHIVED}, {LOGGED},
sides AS (
    SELECT *, false AS is_change FROM ({build_order_states_sql("archived")})
    UNION ALL SELECT *, true FROM ({build_order_states_sql("logged")}))
SELECT order_id, event_time, {DETAIL_COLUMNS}, CASE
    WHEN NOT is_change THEN 'unchanged'
    WHEN count(*) OVER (PARTITION BY order_id) = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM sides
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, is_change) = 1"""

APPEND_NEW_EVENTS = f"""
WITH {ARCHIVED}, {LOGGED}
SELECT order_id, {DETAIL_COLUMNS}, event_time, msg_partition, msg_offset, event_time::DATE AS date
FROM logged AS fresh WHERE {_NOT_ARCHIVED}"""

BACKFILL_CUSTOMER_VALUE = f"""
WITH {ARCHIVED}, {SPOOLED},
added AS (
    SELECT * FROM spooled AS fresh WHERE event_time IS NOT NULL AND {_NOT_ARCHIVED}
    QUALIFY row_number() OVER (
        PARTITION BY order_id, event_time ORDER BY landed_at, file_name, line_no) = 1),
united AS (
    SELECT window_start, {DETAIL_COLUMNS} FROM archived
    UNION ALL SELECT window_start, {DETAIL_COLUMNS} FROM added)
SELECT *, date IN (SELECT event_time::DATE FROM added) AS rewritten
FROM ({build_customer_value_sql("united")})"""
