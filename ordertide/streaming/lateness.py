"""Late data handling: capturing late messages, guarding against clock skew, and reconciling
streaming output with a batch recomputation."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import live_value, all_not_null
from ordertide.functions.times import (
    HOUR,
    floor_time,
    watermark_cutoff,
    shift_time,
    slot,
)
from ordertide.model import (
    ALLOWED_DELAY,
    EVENT_KEY,
    LOG_ORDER,
    MAX_LEAD,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    VALUE_DETAILS,
    WINDOW,
)
from ordertide.operators.decoding import decode, decode_and_validate
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.windows import customer_value, with_date
from ordertide.plans.intake import get_rejected_messages
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.inputs import read_messages
from ordertide.sources.workspace import cached, frees_its_steps, materialize
from ordertide.streaming.clock import EventClock
from ordertide.streaming.events import with_watermark
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.replay import replay_hourly
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import append_batch, append_by_date, for_each_batch

LATE_TABLE = "late_messages"
LATE_SCHEMA = (
    f"{POSITION_SCHEMA}, order_id string, event_time timestamp, cutoff timestamp, "
    "msg_timestamp timestamp, msg_value binary, date date"
)
QUARANTINE_TABLE = "quarantine"


def late_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the late message table, partitioned by send date, with raw payloads for backfills."""
    return DatePartitionedTable(spark, f"{root}/{LATE_TABLE}", LATE_SCHEMA)


def late_messages(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Capture every message whose event time is at or before its batch's cutoff.

    When batches run back to back, Spark's own cutoff lags this one by a batch, so other jobs may
    already have counted some of these messages. Backfills are safe if they skip existing events.
    """
    clock = EventClock(
        messages.sparkSession, f"{settings.checkpoint(LATE_TABLE)}/clock"
    )
    late_table(messages.sparkSession, settings.output_root).path.make_folder()

    def write_late_messages(batch_df: DataFrame, batch_id: int) -> None:
        batch_with_cutoff = batch_df.withColumn(
            "cutoff", clock.cutoff(batch_id, settings.delay)
        )
        is_late = col("event_time") <= col("cutoff")
        with cached(
            batch_with_cutoff.withColumn("msg_value", when(is_late, col("msg_value")))
        ) as df:
            append_batch(
                with_date(df.filter(is_late), "msg_timestamp"),
                batch_id,
                settings,
                LATE_TABLE,
            )
            clock.advance(batch_id, df)

    events = decode(messages, EVENT_KEY).select(*LOG_ORDER, *EVENT_KEY, "msg_value")
    return [for_each_batch(events, settings, LATE_TABLE, write_late_messages)]


def run_stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches, with one restart, and return the late messages."""
    root = replay_hourly(spark, data_dir, late_messages, restart=True)
    return (
        late_table(spark, root)
        .read()
        .select(*POSITION_COLUMNS, "order_id", "event_time", "cutoff")
    )


def guarded_customer_value(
    messages: DataFrame, settings: StreamSettings, max_clock_skew: timedelta = MAX_LEAD
) -> list[DataStreamWriter]:
    """Aggregate customer value from valid messages and quarantine the rest with a reason.

    An event more than `max_clock_skew` ahead of its message timestamp is rejected as
    "future_time" before it can advance the watermark and cause other events to be dropped as late.
    """
    is_future_event = col("event_time") > shift_time("msg_timestamp", max_clock_skew)
    reason = coalesce("reason", when(is_future_event, "future_time"))
    validated = decode_and_validate(messages).withColumn("reason", reason)
    valid_events = with_watermark(
        validated.filter(col("reason").isNull()), settings.delay
    )
    totals = customer_value(
        deduplicate_events(valid_events, LOG_ORDER, VALUE_DETAILS), settings.window
    )
    return [
        append_by_date(get_rejected_messages(validated), settings, QUARANTINE_TABLE),
        append_by_date(totals, settings, CUSTOMER_VALUE.folder),
    ]


def run_stream_guarded_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches with strict validation and return customer value."""
    root = replay_hourly(spark, data_dir, guarded_customer_value)
    return CUSTOMER_VALUE.under(spark, root).read()


@frees_its_steps
def reconcile_with_batch(
    stream_output: DataFrame,
    messages: DataFrame,
    batch_interval: timedelta = HOUR,
    window: timedelta = WINDOW,
    delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Compare streamed customer value per window with a batch recomputation from `messages`.

    A window is "open" until the watermark passes it, then "short" if any of its events arrived
    late and "complete" otherwise. `batch_interval` is the send-time range of one micro-batch.
    """
    detail_columns = [
        slot("msg_timestamp", batch_interval).alias("delivery"),
        live_value().alias("value"),
    ]
    decoded = decode(messages, (*EVENT_KEY, "event_type", "quantity", "price"))
    events = materialize(
        deduplicate_events(decoded, LOG_ORDER, detail_columns).drop("order_id")
    )

    # This unpartitioned window only processes one row per micro-batch.
    prior_batches = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = watermark_cutoff(F.max(F.max("event_time")).over(prior_batches), delay)
    cutoffs = events.groupBy("delivery").agg(cutoff.alias("cutoff"))
    batch_totals = (
        skew_aware_join(events, cutoffs, ["delivery"])
        .groupBy(floor_time("event_time", window).alias("window_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("event_time") <= col("cutoff")).alias("late_count"),
            coalesce(F.sum("value"), lit(0.0)).alias("batch_value"),
        )
    )
    stream_totals = stream_output.groupBy("window_start").agg(
        F.sum("total_order_value").alias("written")
    )
    watermark = events.agg(watermark_cutoff(F.max("event_time"), delay)).scalar()
    is_closed = shift_time("window_start", window) <= watermark
    status = when(col("late_count") > 0, "short").otherwise("complete")
    return (
        batch_totals.join(stream_totals, "window_start", "left")
        .withColumn("streamed_value", when(is_closed, coalesce("written", lit(0.0))))
        .withColumn(
            "status", when(all_not_null("streamed_value"), status).otherwise("open")
        )
        .drop("written")
    )


def run_reconcile_stream_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customer value in hourly batches and report late-data losses and open windows."""
    root = replay_hourly(
        spark, data_dir, partial(order_tables, outputs=[CUSTOMER_VALUE])
    )
    stream_output = CUSTOMER_VALUE.under(spark, root).read()
    return reconcile_with_batch(stream_output, read_messages(spark, data_dir))
