"""DuckDB SQL for the export summaries."""

from ordertide.plans.events_sql import build_customer_value_sql, build_order_states_sql
from ordertide.streaming.events_sql import HOURLY, ON_TIME_EVENTS


def _build_export_sql(export_no: int, predicate: str) -> str:
    return f"""
    SELECT {export_no} AS export_no, 'current_orders' AS table_name, event_time::DATE AS date,
        price * quantity AS amount
    FROM ({build_order_states_sql(f"(FROM logged WHERE {predicate})")})
    UNION ALL SELECT {export_no}, 'live_customer_value', date, total_order_value
    FROM ({build_customer_value_sql(f"(FROM {ON_TIME_EVENTS} WHERE {predicate})")})"""


_BEFORE_MIDNIGHT = "msg_timestamp < TIMESTAMP '2025-03-11'"

EXPORT_PLAIN_TABLES = f"""
WITH {HOURLY}
SELECT export_no, table_name, date, count(*) AS row_count, sum(amount) AS total_value
FROM ({_build_export_sql(1, _BEFORE_MIDNIGHT)} UNION ALL {_build_export_sql(2, "true")}) GROUP BY ALL"""
