"""Decode and deduplicate the message stream into events, with state bounded by the watermark.

An event at or before the watermark is dropped as late, even if its window is still open.
Spark filters late events using the watermark of the previous micro-batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct

from ordertide.functions.events import all_not_null
from ordertide.functions.times import to_interval_string
from ordertide.model import EVENT_DETAILS, EVENT_KEY, LOG_ORDER
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events


def with_watermark(events: DataFrame, delay: timedelta) -> DataFrame:
    """Drop events with a null `event_time` and apply a watermark with the given `delay`."""
    return events.filter(all_not_null("event_time")).withWatermark(
        "event_time", to_interval_string(delay)
    )


def decode_watermarked_events(
    messages: DataFrame, delay: timedelta, detail_columns: Sequence[str] = EVENT_DETAILS
) -> DataFrame:
    """Decode the event key and `detail_columns` and apply a watermark, keeping duplicates."""
    return with_watermark(decode(messages, (*EVENT_KEY, *detail_columns)), delay)


def deduplicate_append_mode(
    messages: DataFrame, delay: timedelta, detail_columns: Sequence[str] = EVENT_DETAILS
) -> DataFrame:
    """Deduplicate events, emitting the first occurrence once no earlier duplicate can arrive.

    `dropDuplicates` keeps an arbitrary duplicate within a batch, so results could differ between
    queries or retries. Waiting for the watermark adds no latency to windowed aggregations, which
    wait for it anyway.
    """
    return deduplicate_events(
        decode_watermarked_events(messages, delay, detail_columns),
        LOG_ORDER,
        detail_columns,
    )


def deduplicate_update_mode(
    messages: DataFrame, delay: timedelta, detail_columns: Sequence[str] = EVENT_DETAILS
) -> DataFrame:
    """Deduplicate events, emitting each in its first batch with its earliest message timestamp.

    Intended for update mode. Uses an aggregation because `dropDuplicates` would shuffle all
    duplicates of an event to one task. Update mode re-emits an event for every later duplicate,
    so an event is kept only when its first and last batch timestamps match.
    """
    events = decode_watermarked_events(messages, delay, detail_columns).withColumn(
        "_batch", current_timestamp()
    )
    deduplicated = events.groupBy(*EVENT_KEY).agg(
        min_by(struct(*detail_columns), struct(*LOG_ORDER)).alias("_first"),
        F.min("msg_timestamp").alias("msg_timestamp"),
        (F.min("_batch") == F.max("_batch")).alias("_fresh"),
    )
    return deduplicated.filter("_fresh").select(*EVENT_KEY, "_first.*", "msg_timestamp")
