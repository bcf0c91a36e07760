"""The order application's three windowed aggregations, for both batch and streaming."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordertide.functions.events import is_cancellation, is_active, order_value
from ordertide.functions.times import to_interval_string, utc_date
from ordertide.model import WINDOW
from ordertide.operators.dedup import latest_per_key


def event_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return an epoch-aligned, end-exclusive `event_time` window, sliding if `slide` is given."""
    return F.window(
        "event_time",
        to_interval_string(duration),
        to_interval_string(slide or duration),
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading `window_start` and `window_end` columns."""
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return df.select(*bounds, "*").drop("window")


def with_date(df: DataFrame, time_col: str) -> DataFrame:
    """Add the `date` partition column, the UTC date of `time_col`."""
    return df.withColumn("date", utc_date(time_col))


def aggregate_windows(
    events: DataFrame, window: timedelta, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate `measures` per tumbling window and key, and add the `date` partition column."""
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    grouped = events.groupBy(event_window(window), *keys).agg(*agg_exprs)
    return with_date(with_window_bounds(grouped), "window_start")


def latest_orders(
    events: DataFrame, window: timedelta = WINDOW, arrival: Sequence[str] = ()
) -> DataFrame:
    """Return each order's latest event per window. Deduplicate first unless `arrival` is given."""
    latest = latest_per_key(events, [event_window(window), "order_id"], arrival)
    return with_date(with_window_bounds(latest), "event_time")


def customer_value(events: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Sum order value per window and customer. Expects deduplicated events.

    Every active event contributes its full amount; cancellations are not subtracted.
    """
    active = events.filter(is_active())
    return aggregate_windows(
        active, window, ["customer_id"], total_order_value=F.sum(order_value())
    )


def cancelled_orders(events: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Count cancellations per window. Expects deduplicated events.

    An order cancelled twice counts twice.
    """
    cancellations = events.filter(is_cancellation())
    return aggregate_windows(cancellations, window, [], cancelled_count=count("*"))
