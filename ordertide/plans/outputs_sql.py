"""DuckDB SQL equivalents of the batch jobs that build the output tables."""

from ordertide.plans.events_sql import (
    ARCHIVED,
    LOGGED,
    build_latest_orders_sql,
    build_window_summary_sql,
)

REBUILD_OUTPUTS = f"WITH {LOGGED} {build_window_summary_sql('logged')}"

READ_DATE_RANGE = f"""
WITH {ARCHIVED}
SELECT * FROM ({build_latest_orders_sql("archived")})
WHERE date BETWEEN DATE '2025-03-03' AND DATE '2025-03-05'"""
