"""DuckDB SQL for the expected progress metrics of the order job."""

from ordertide.plans.health_sql import build_output_rows_sql
from ordertide.streaming.events_sql import HOURLY, ON_TIME_EVENTS

# Instead of the state size, this returns its upper bound: the number of events in open windows.
PROGRESS_PER_DELIVERY = f"""
WITH {HOURLY},
hours AS (
    SELECT date_trunc('hour', msg_timestamp) AS delivery_hour, count(*) AS message_count,
        date_trunc('millisecond', max(max(event_time)) OVER (ORDER BY delivery_hour))
        - INTERVAL 10 MINUTE AS watermark
    FROM decoded GROUP BY delivery_hour),
written AS (
    SELECT table_name, (
        SELECT min(delivery_hour) FROM hours WHERE window_start + INTERVAL 5 MINUTE <= watermark
    ) AS delivery_hour, date
    FROM ({build_output_rows_sql(ON_TIME_EVENTS)})),
grid AS (
    SELECT *, unnest(['latest_orders', 'customer_value', 'cancelled_orders']) AS table_name, (
        SELECT count(*) FROM {ON_TIME_EVENTS}
        WHERE delivery <= delivery_hour AND window_start + INTERVAL 5 MINUTE > watermark
    ) AS open_events
    FROM hours)
SELECT delivery_hour, table_name, message_count, watermark, count(date) AS written_rows, open_events
FROM grid LEFT JOIN written USING (delivery_hour, table_name) GROUP BY ALL"""
