"""DuckDB SQL for the batch queries over the archive."""

from ordertide.plans.events_sql import (
    ARCHIVED,
    DETAIL_COLUMNS,
    build_cancelled_orders_sql,
    build_customer_value_sql,
    build_latest_orders_sql,
    build_order_states_sql,
)

DEDUP_EVENTS = f"WITH {ARCHIVED} SELECT arrival_id, order_id, {DETAIL_COLUMNS}, event_time FROM archived"

LATEST_ORDERS_PER_WINDOW = f"WITH {ARCHIVED} {build_latest_orders_sql('archived')}"

CUSTOMER_VALUE_PER_WINDOW = f"WITH {ARCHIVED} {build_customer_value_sql('archived')}"

CANCELLED_ORDERS_PER_WINDOW = (
    f"WITH {ARCHIVED} {build_cancelled_orders_sql('archived')}"
)

CURRENT_ORDER_STATE = f"WITH {ARCHIVED} {build_order_states_sql('archived')}"
