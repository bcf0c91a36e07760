"""Shared DuckDB SQL fragments for streaming queries: closed windows and late messages."""

from ordertide.plans.events_sql import LOG_ORDER, LOGGED


def build_watermark_sql(events: str) -> str:
    """Build a subquery for the watermark after all `events` have been processed."""
    return f"(SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 MINUTE FROM {events})"


def build_closed_events_sql(events: str, processed_events: str) -> str:
    """Build a subquery for the `events` in 5-minute windows closed after `processed_events`."""
    return f"(FROM {events} WHERE window_start + INTERVAL 5 MINUTE <= {build_watermark_sql(processed_events)})"


def build_delivery_ctes(
    messages: str, batch_expr: str = "date_trunc('hour', msg_timestamp)"
) -> str:
    """Build CTEs that flag late messages and deduplicate events.

    `delivered` holds the messages with a non-null event time, along with their batch's cutoff.
    `firsts` holds the first message for each event.
    """
    return f"""
cutoffs AS (
    SELECT {batch_expr} AS delivery,
        date_trunc('millisecond', max(max(event_time)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        - INTERVAL 10 MINUTE AS cutoff
    FROM {messages} GROUP BY delivery),
delivered AS (
    SELECT *, coalesce(event_time <= cutoff, false) AS late
    FROM {messages} JOIN cutoffs ON ({batch_expr}) = delivery WHERE event_time IS NOT NULL),
firsts AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY {LOG_ORDER}) = 1)"""


WATERMARK = build_watermark_sql("logged")
CLOSED = build_closed_events_sql("logged", "logged")
HOURLY = f"{LOGGED}, {build_delivery_ctes('decoded')}"
ON_TIME_EVENTS = "(FROM firsts WHERE NOT late)"
