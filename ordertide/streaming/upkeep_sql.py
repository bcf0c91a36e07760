"""DuckDB SQL for the expected table contents after each maintenance operation."""

from ordertide.plans.events_sql import LOGGED, build_window_summary_sql
from ordertide.plans.health_sql import build_output_rows_sql
from ordertide.streaming.events_sql import (
    CLOSED,
    ON_TIME_EVENTS,
    build_closed_events_sql,
    build_delivery_ctes,
)

_AFTER_CUTOFF_PREDICATE = "msg_timestamp >= TIMESTAMP '2025-03-11'"

ORDER_STREAM_FRESH_START = f"""
WITH {LOGGED}, earlier AS (FROM logged WHERE NOT {_AFTER_CUTOFF_PREDICATE})
SELECT 'first' AS phase, * FROM ({build_window_summary_sql(build_closed_events_sql("earlier", "earlier"))})
UNION ALL SELECT 'rebuilt', * FROM ({build_window_summary_sql("earlier")})
UNION ALL SELECT 'again', * FROM ({build_window_summary_sql(CLOSED)})"""

ROWS_AFTER_RESUMING = f"""
WITH {LOGGED}, {build_delivery_ctes("decoded", _AFTER_CUTOFF_PREDICATE)}
SELECT table_name, date, count(*) AS row_count
FROM ({build_output_rows_sql(build_closed_events_sql(ON_TIME_EVENTS, "logged"))}) GROUP BY ALL"""

ROWS_AROUND_EXPIRY = f"""
WITH {LOGGED}
SELECT table_name, date, count(*) AS rows_before,
    count(*) FILTER (date >= DATE '2025-03-05') AS rows_after
FROM ({build_output_rows_sql(CLOSED)}) GROUP BY table_name, date"""
