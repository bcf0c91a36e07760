"""Detect stream incidents: broker outages and publisher clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ordertide.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    floor_time,
    to_micros,
    micros_between,
    slot,
    window_start_from_index,
)
from ordertide.model import (
    ACKNOWLEDGED,
    FAILED,
    LOG_ORDER,
    MAX_LEAD,
    POSITION_COLUMNS,
    WINDOW,
)
from ordertide.operators.decoding import decode
from ordertide.operators.timeline import Timeline, lag_struct, running_sum
from ordertide.sources.inputs import read_acks, read_messages
from ordertide.sources.workspace import materialize


def log_silences(
    messages: DataFrame, acks: DataFrame, min_gap_minutes: int = 5
) -> DataFrame:
    """Find gaps of consecutive clock minutes in which no partition stored a message.

    `failed_sends` distinguishes an outage from an idle period. The message counts for the minutes
    before and after a gap show the burst the stream has to absorb when publishers catch up.
    """
    sent = messages.select(
        slot("msg_timestamp", MINUTE).alias("minute"), lit(True).alias("ok")
    )
    errors = acks.filter(col("log_level") == FAILED).distinct()
    minute_counts = materialize(
        sent.union(errors.select(slot("logged_at", MINUTE), lit(False)))
        .groupBy("minute")
        .agg(count_if("ok").alias("stored"), count_if(~col("ok")).alias("failed"))
    )
    timeline = Timeline([], ["minute"], floor_div(col("minute"), DAY // MINUTE))
    is_gap = col("stored") == 0
    cumulative = timeline.annotate(
        minute_counts, lost=running_sum(when(is_gap, minute_counts.failed).otherwise(0))
    )
    active_minutes = timeline.annotate(
        cumulative.filter(~is_gap), before=lag_struct("minute", "stored", "lost")
    )
    return active_minutes.filter(
        col("minute") - col("before.minute") > min_gap_minutes
    ).select(
        window_start_from_index(col("before.minute") + 1, MINUTE).alias(
            "silence_start"
        ),
        window_start_from_index(col("minute"), MINUTE).alias("silence_end"),
        (col("lost") - col("before.lost")).alias("failed_sends"),
        col("before.stored").alias("messages_before"),
        col("stored").alias("messages_after"),
    )


def run_log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message log gaps of at least five minutes and count the failed sends in each."""
    return log_silences(read_messages(spark, data_dir), read_acks(spark, data_dir))


def detect_clock_skew(
    messages: DataFrame,
    acks: DataFrame,
    max_lead: timedelta = MAX_LEAD,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Summarize events more than `max_lead` ahead of their send time, per publisher and window.

    A single future-dated event advances the watermark for all publishers. Messages carry no
    publisher, so it is joined from the acknowledgements and is null if there is no match.
    """
    lead = micros_between("msg_timestamp", "event_time").alias("lead")
    leads = decode(messages, ["event_time"]).select(*LOG_ORDER, lead)
    publishers = (
        acks.filter(col("log_level") == ACKNOWLEDGED)
        .groupBy("msg_offset", "msg_partition")
        .agg(F.min("publisher").alias("publisher"))
    )
    return (
        leads.filter(col("lead") > to_micros(max_lead))
        .join(publishers, list(POSITION_COLUMNS), "left")
        .groupBy("publisher", floor_time("msg_timestamp", window).alias("window_start"))
        .agg(
            count("*").alias("message_count"),
            F.min("lead").alias("min_lead_us"),
            F.max("lead").alias("max_lead_us"),
        )
    )


def run_fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify publishers whose clocks ran ahead and made other publishers' events late."""
    return detect_clock_skew(read_messages(spark, data_dir), read_acks(spark, data_dir))
