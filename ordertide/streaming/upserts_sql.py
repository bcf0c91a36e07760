"""DuckDB SQL for the tables maintained by streaming upserts."""

from ordertide.plans.events_sql import (
    CANCELLATIONS,
    CENTS,
    LOGGED,
    build_customer_value_sql,
    build_order_states_sql,
)
from ordertide.streaming.events_sql import HOURLY, ON_TIME_EVENTS

STREAM_CURRENT_ORDER_STATE = f"WITH {LOGGED} {build_order_states_sql('logged')}"

STREAM_LIVE_CUSTOMER_VALUE = f"WITH {HOURLY} {build_customer_value_sql(ON_TIME_EVENTS)}"

STREAM_NET_CUSTOMER_VALUE = f"""
WITH {LOGGED},
typed AS (FROM logged WHERE order_id IS NOT NULL AND event_type IS NOT NULL)
SELECT customer_id, count(*) FILTER (event_type <> 'CANCELLED') AS live_orders,
    {CANCELLATIONS} AS cancelled_orders,
    coalesce(sum({CENTS}) FILTER (event_type <> 'CANCELLED'), 0)::BIGINT AS net_cents
FROM ({build_order_states_sql("typed")}) GROUP BY customer_id"""
