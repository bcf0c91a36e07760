"""DuckDB SQL for the expected results of the output table health checks."""

from ordertide.plans.events_sql import (
    ARCHIVED,
    build_cancelled_orders_sql,
    build_customer_value_sql,
    build_latest_orders_sql,
)


def build_output_rows_sql(events: str) -> str:
    """Build SQL that unions the rows of all three output tables from deduplicated `events`."""
    return f"""
    SELECT 'latest_orders' AS table_name, date, window_start, order_id AS row_id, price AS measure
    FROM ({build_latest_orders_sql(events)})
    UNION ALL SELECT 'customer_value', date, window_start, customer_id, total_order_value
    FROM ({build_customer_value_sql(events)})
    UNION ALL SELECT 'cancelled_orders', date, window_start, NULL, cancelled_count
    FROM ({build_cancelled_orders_sql(events)})"""


# `output_rows` holds the rows of all three tables as built from the archive.
OUTPUT_ROWS = f"{ARCHIVED}, output_rows AS ({build_output_rows_sql('archived')})"

OUTPUT_ROWS_PER_DATE = f"""
WITH {OUTPUT_ROWS}
SELECT table_name, date, count(*) AS row_count FROM output_rows GROUP BY ALL"""

PREVIEW_OUTPUTS = f"""
WITH {OUTPUT_ROWS}
SELECT table_name,
    CAST(row_number() OVER (
        PARTITION BY table_name ORDER BY window_start DESC, row_id NULLS FIRST) AS INT) AS row_no,
    window_start, row_id, measure, count(*) OVER (PARTITION BY table_name) AS table_rows
FROM output_rows QUALIFY row_no <= 5"""
