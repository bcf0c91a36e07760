"""Skew-aware processing of each order's events, sorted by event time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from ordertide.functions.events import all_not_null
from ordertide.model import EVENT_KEY
from ordertide.operators.dedup import deduplicate_events, first_per_key
from ordertide.operators.skew import find_hot_keys
from ordertide.operators.timeline import Timeline, slice_by_range


def transform_order_events(
    events: DataFrame,
    arrival: Sequence[str],
    detail_cols: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    descending: bool = False,
) -> DataFrame:
    """Call `transform` with the deduplicated events and a `Timeline` partitioned by order.

    Events with a null order ID or event time are dropped. Non-skewed orders share one shuffle
    for deduplication and windowing. Hot orders are deduplicated first and then processed in
    slices. `transform` is called once for each of the two groups, and the results are unioned.
    """
    valid_events = events.filter(all_not_null(*EVENT_KEY)).select(
        *EVENT_KEY, *arrival, *detail_cols
    )
    order_by = [-unix_micros("event_time") if descending else "event_time"]

    def transform_unsliced(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("order_id")
        deduplicated = first_per_key(
            partitioned, ["order_id", "event_time"], arrival, detail_cols
        )
        return transform(deduplicated, Timeline(["order_id"], order_by))

    is_hot = find_hot_keys(valid_events, ["order_id"])
    if is_hot is None:
        return transform_unsliced(valid_events)
    hot_events = deduplicate_events(valid_events.filter(is_hot), arrival, detail_cols)
    hot_result = transform(*slice_by_range(hot_events, ["order_id"], order_by)).drop(
        "_range"
    )
    return transform_unsliced(valid_events.filter(~is_hot)).unionByName(hot_result)
