"""Match streamed order creations to cancellations using Spark's keyed state.

A stream-stream join would pair every creation of an order with every nearby cancellation.
Instead, each order's pending events are buffered in state and matched in a single reverse scan.
An event-time timeout fires when a key's next outcome is final, so a micro-batch processes only
the keys that have new events or have timed out.

The per-key Python call costs as much as processing hundreds of events, so orders are hashed into
buckets. Keys also include a time period, which spreads the backlog of a hot order across tasks.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordertide.functions.events import is_cancellation, is_creation, all_not_null
from ordertide.functions.times import to_micros, shift_time, slot
from ordertide.model import POSITION_COLUMNS
from ordertide.operators.windows import with_date
from ordertide.streaming.events import decode_watermarked_events
from ordertide.streaming.replay import replay_backlog
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import append_by_date, read_appended_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOMES_TABLE = "order_outcomes"
OUTCOMES_SCHEMA = (
    "order_id string, created_at timestamp, customer_id string, cancelled_at timestamp, "
    "outcome string"
)
GRACE = timedelta(minutes=30)

_GRACES_PER_PERIOD = 8

# Times are in microseconds. The field order sorts an event's first occurrence ahead of its
# duplicates. Other event types are also kept in state, so that later duplicates are dropped.
_EVENT_FIELDS = ("order_id", "time", "sent", *POSITION_COLUMNS, "kind", "customer_id")
_HELD = (
    "events array<struct<order_id: string, time: bigint, sent: bigint, msg_partition: bigint, "
    "msg_offset: bigint, kind: int, customer_id: string>>"
)
_DECIDED = "order_id string, time bigint, customer_id string, wait bigint"
_OTHER, _CREATION, _CANCELLATION = range(3)


def _compute_cancel_delays(events: list[tuple], grace_micros: int) -> Iterator[tuple]:
    """Yield an order's creations with their cancellation delay, or 0 if not cancelled in time."""
    next_cancel_time = float("inf")
    for order_id, event_time, *_, event_type, customer_id in reversed(events):
        if event_type == _CANCELLATION:
            next_cancel_time = event_time
        elif event_type == _CREATION:
            delay = next_cancel_time - event_time
            yield order_id, event_time, customer_id, (
                delay if delay <= grace_micros else 0
            )


def _get_events_to_retain(
    events: list[tuple], watermark: int, grace_micros: int, period_end: int
) -> Iterator[tuple[tuple, int]]:
    """Yield the events of one order to retain in state, each with its timeout timestamp.

    These are pending creations, their cancellations, and events that may still get duplicates.
    """
    has_pending_creation = False
    for event in events:
        _, event_time, *_, event_type, _ = event
        is_pending = (
            event_type == _CREATION
            and watermark - grace_micros <= event_time < period_end
        )
        affects_outcome = (
            is_pending or event_type == _CANCELLATION and has_pending_creation
        )
        if affects_outcome or event_time > watermark:
            has_pending_creation = is_pending
            yield event, event_time + grace_micros * affects_outcome


def _update_outcome_state(
    pdfs: Iterable[pd.DataFrame], state: GroupState, grace_micros: int, period_end: int
) -> Iterator[pd.DataFrame]:
    """Merge a key's new events into its state and emit the finalized outcomes."""
    all_events = list(map(tuple, state.get[0])) if state.exists else []
    for pdf in pdfs:
        all_events += zip(*(pdf[name].tolist() for name in _EVENT_FIELDS))
    all_events.sort(key=lambda event: event[:-1])

    watermark = 1000 * state.getCurrentWatermarkMs()
    outcomes = []
    retained_timeouts = {}
    cutoff = min(watermark - grace_micros, period_end)
    for _, order_events in groupby(all_events, key=itemgetter(0)):
        events = [
            next(duplicates)
            for _, duplicates in groupby(order_events, key=itemgetter(1))
        ]
        outcomes += (
            row
            for row in _compute_cancel_delays(events, grace_micros)
            if row[1] < cutoff
        )
        retained_timeouts.update(
            _get_events_to_retain(events, watermark, grace_micros, period_end)
        )
    if retained_timeouts:
        state.update((list(retained_timeouts),))
        state.setTimeoutTimestamp(max(min(retained_timeouts.values()) // 1000, 1))
    else:
        state.remove()
    if outcomes:
        yield pd.DataFrame(
            outcomes, columns=["order_id", "time", "customer_id", "wait"], dtype=object
        )


def order_outcomes(
    messages: DataFrame,
    settings: StreamSettings,
    grace: timedelta = GRACE,
    num_buckets: int = 1024,
) -> list[DataStreamWriter]:
    """Emit each creation as cancelled or confirmed once the watermark passes its `grace` period.

    Orders are hashed into `num_buckets` keys per period. Like `grace`, this cannot change after
    the first start; aim for about a thousand events per bucket within one `grace` period.
    """
    period = grace * _GRACES_PER_PERIOD
    grace_micros = to_micros(grace)
    period_micros = to_micros(period)

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        return _update_outcome_state(
            pdfs, state, grace_micros, (int(key[1]) + 1) * period_micros
        )

    event_type = (
        when(is_creation(), _CREATION)
        .when(is_cancellation(), _CANCELLATION)
        .otherwise(_OTHER)
    )
    # Replicate events early in a period to the previous one, whose creations they may cancel.
    periods = sequence(
        slot(shift_time("event_time", -grace), period), slot("event_time", period)
    )
    events = decode_watermarked_events(
        messages, settings.delay, ("customer_id", "event_type")
    ).select(
        "order_id",
        unix_micros("event_time").alias("time"),
        unix_micros("msg_timestamp").alias("sent"),
        *POSITION_COLUMNS,
        event_type.alias("kind"),
        "customer_id",
        "event_time",
        pmod(xxhash64("order_id"), num_buckets).alias("group"),
        explode(when(all_not_null("order_id"), periods)).alias("period"),
    )
    finalized = events.groupBy("group", "period").applyInPandasWithState(
        update_state, _DECIDED, _HELD, "append", GroupStateTimeout.EventTimeTimeout
    )
    is_cancelled = col("wait") > 0
    outcomes = finalized.select(
        "order_id",
        timestamp_micros("time").alias("created_at"),
        "customer_id",
        when(is_cancelled, timestamp_micros(col("time") + col("wait"))).alias(
            "cancelled_at"
        ),
        when(is_cancelled, "cancelled").otherwise("confirmed").alias("outcome"),
    )
    return [append_by_date(with_date(outcomes, "created_at"), settings, OUTCOMES_TABLE)]


def run_stream_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return whether each creation was cancelled within 30 minutes."""
    output_root = replay_backlog(spark, data_dir, order_outcomes)
    return read_appended_table(spark, output_root, OUTCOMES_TABLE, OUTCOMES_SCHEMA)
