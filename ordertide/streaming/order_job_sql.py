"""DuckDB SQL for the expected output of the order streaming job."""

from ordertide.plans.events_sql import (
    LOGGED,
    build_cancelled_orders_sql,
    build_customer_value_sql,
    build_latest_orders_sql,
    build_window_summary_sql,
)
from ordertide.streaming.events_sql import (
    CLOSED,
    HOURLY,
    ON_TIME_EVENTS,
    build_closed_events_sql,
    build_delivery_ctes,
)

ORDER_STREAM_JOB = f"WITH {LOGGED} {build_window_summary_sql(CLOSED)}"

ORDER_STREAM_RESTART = f"""
WITH {LOGGED}, {build_delivery_ctes("decoded", "msg_timestamp >= TIMESTAMP '2025-03-11'")}
{build_window_summary_sql(build_closed_events_sql(ON_TIME_EVENTS, "logged"))}"""

HOURLY_WINDOW_SUMMARY = f"WITH {HOURLY} {build_window_summary_sql(build_closed_events_sql(ON_TIME_EVENTS, 'logged'))}"

STREAM_LATEST_ORDERS = f"WITH {LOGGED} {build_latest_orders_sql(CLOSED)}"

STREAM_CUSTOMER_VALUE = f"WITH {LOGGED} {build_customer_value_sql(CLOSED)}"

STREAM_CANCELLED_ORDERS = f"WITH {LOGGED} {build_cancelled_orders_sql(CLOSED)}"
