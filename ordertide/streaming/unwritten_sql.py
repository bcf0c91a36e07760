"""DuckDB SQL for customer value in open windows."""

from ordertide.plans.events_sql import LOGGED, build_customer_value_sql
from ordertide.streaming.events_sql import WATERMARK

STREAM_OPEN_WINDOWS = f"""
WITH {LOGGED}, withheld AS (FROM logged WHERE window_start + INTERVAL 5 MINUTE > {WATERMARK})
{build_customer_value_sql("withheld")}"""
