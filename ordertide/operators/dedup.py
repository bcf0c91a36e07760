"""Deduplication to one row per key: an event's first arrival, or an order's latest event.

Deduplication uses aggregations, so duplicates are combined map-side and each input task
shuffles at most one row per key. Arrival columns break ties, which keeps the result
deterministic across runs and retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    struct,
    unix_date,
    unix_micros,
)

from ordertide.functions.events import all_not_null
from ordertide.functions.times import is_on_epoch_days
from ordertide.model import EVENT_DETAILS, EVENT_KEY

# A broadcast hash table with this many timestamps takes about 30 MB.
_MAX_BROADCAST_TIMESTAMPS = 500_000


def first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    keep: Sequence[Column | str],
) -> DataFrame:
    """Return the `keep` columns of the first row per key, sorted ascending by `order_by`."""
    grouped = df.groupBy(*keys).agg(
        min_by(struct(*keep), struct(*order_by)).alias("_first")
    )
    return grouped.select("*", "_first.*").drop("_first")


def deduplicate_events(
    events: DataFrame,
    arrival: Sequence[str],
    keep: Sequence[Column | str] = EVENT_DETAILS,
) -> DataFrame:
    """Deduplicate events by order and event time, keeping the first arrival.

    Events with a null event time are dropped. On a watermarked stream, an event is emitted and
    evicted from state when the watermark reaches it, since no more duplicates can arrive.
    """
    return first_per_key(
        events.filter(all_not_null("event_time")), EVENT_KEY, arrival, keep
    )


def latest_per_key(
    events: DataFrame,
    keys: Sequence[Column | str],
    arrival: Sequence[str] = (),
    keep: Sequence[Column | str] = EVENT_DETAILS,
) -> DataFrame:
    """Return the latest event per key, with all columns taken from the same row.

    If `arrival` is given, the input may contain duplicates: ties go to the first arrival, which
    avoids a separate shuffle to deduplicate.
    """
    latest_first = [-unix_micros("event_time"), *arrival]
    timestamped_events = events.filter(all_not_null("event_time"))
    return first_per_key(timestamped_events, keys, latest_first, ["event_time", *keep])


def find_duplicate_candidates(
    existing: DataFrame,
    incoming: DataFrame,
    broadcast_limit: int = _MAX_BROADCAST_TIMESTAMPS,
) -> DataFrame:
    """Filter `existing`, without shuffling it, to rows that `incoming` events might duplicate.

    Both inputs need the event's `date` column. Only dates present in `incoming` are read. Most
    have just a few late events, whose timestamps are broadcast as a filter. The largest dates,
    which would push the broadcast past `broadcast_limit` timestamps, are kept in full instead.
    """
    epoch_day = unix_date("date")
    counts = dict(incoming.groupBy(epoch_day).count().collect())
    days = sorted(counts, key=counts.get)
    cum_counts = accumulate(map(counts.get, days))
    is_sparse_day = epoch_day.isin(
        [day for day, n in zip(days, cum_counts) if n <= broadcast_limit]
    )
    event_micros = unix_micros("event_time")
    late_times = (
        incoming.filter(is_sparse_day)
        .select(event_micros.alias("_straggler"))
        .distinct()
    )
    return (
        existing.filter(is_on_epoch_days("event_time", days) & epoch_day.isin(days))
        .join(broadcast(late_times), event_micros == col("_straggler"), "left")
        .filter(~is_sparse_day | all_not_null("_straggler"))
        .drop("_straggler")
    )


def filter_new_events(
    incoming: DataFrame,
    existing: DataFrame,
    arrival: Sequence[str],
    keep: Sequence[str] = EVENT_DETAILS,
) -> DataFrame:
    """Return the first arrival of each `incoming` event whose order and time aren't in `existing`.

    Existing keys are unioned in and sort ahead of incoming rows, so a single shuffle
    deduplicates both sides and performs the anti join.
    """
    existing_keys = existing.select(*EVENT_KEY, lit(False).alias("_new"))
    combined = incoming.withColumn("_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        deduplicate_events(combined, ["_new", *arrival], ["_new", *keep])
        .filter("_new")
        .drop("_new")
    )
