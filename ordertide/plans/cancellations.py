"""Cancellation reports over time: distinct cancelled orders, rates and spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from ordertide.functions.events import is_cancellation
from ordertide.functions.times import (
    DAY,
    HOUR,
    floor_div,
    floor_time,
    slot,
    window_start_from_index,
)
from ordertide.model import ARCHIVE_ORDER, WINDOW
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.orders import transform_order_events
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.timeline import Timeline, lag_struct, running_sum
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialize


def distinct_cancelled_orders(
    archive: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Count cancel events, distinct cancelled orders and first-time cancellations per window."""

    def with_previous_cancellation(events: DataFrame, timeline: Timeline) -> DataFrame:
        window_start = floor_time("event_time", window)
        cancellations = events.filter(is_cancellation()).withColumn(
            "window_start", window_start
        )
        return timeline.annotate(cancellations, before=lag_struct("window_start"))

    is_first_in_window = ~col("window_start").eqNullSafe(col("before.window_start"))
    return (
        transform_order_events(
            archive, ARCHIVE_ORDER, ["event_type"], with_previous_cancellation
        )
        .groupBy("window_start")
        .agg(
            count("*").alias("cancel_events"),
            count_if(is_first_in_window).alias("cancelled_orders"),
            count_if(col("before").isNull()).alias("newly_cancelled"),
        )
    )


def run_distinct_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's cancelled orders per 5-minute window."""
    return distinct_cancelled_orders(read_archive(spark, data_dir))


def _explode_trailing_slots(counts: DataFrame, num_slots: int) -> DataFrame:
    """Replicate each row into the next `num_slots` slots for rolling sums; `age` is the offset."""
    exploded = counts.withColumn("age", explode(sequence(lit(0), lit(num_slots))))
    return exploded.withColumn("slot", col("slot") + col("age"))


def cancellation_rate_series(
    archive: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return event count, cancellation count and rate for every window of each day with events.

    `hour_rate` is the rolling rate over the hour ending with the window, which may span midnight.
    """
    if HOUR % window:
        raise ValueError("an hour must consist of whole windows")
    slots_per_day = DAY // window
    counts = materialize(
        deduplicate_events(archive, ARCHIVE_ORDER, [is_cancellation().alias("cancels")])
        .groupBy(slot("event_time", window).alias("slot"))
        .agg(
            count("*").alias("event_count"),
            count_if("cancels").alias("cancelled_count"),
        )
    )
    days = counts.select(
        (floor_div(col("slot"), slots_per_day) * slots_per_day).alias("first")
    ).distinct()
    grid = days.select(
        explode(sequence("first", col("first") + slots_per_day - 1)).alias("slot")
    )
    hourly_rates = (
        _explode_trailing_slots(counts, HOUR // window - 1)
        .groupBy("slot")
        .agg((F.sum("cancelled_count") / F.sum("event_count")).alias("hour_rate"))
    )
    series = (
        grid.join(counts, "slot", "left").fillna(0).join(hourly_rates, "slot", "left")
    )
    return series.select(
        window_start_from_index(col("slot"), window).alias("window_start"),
        "event_count",
        "cancelled_count",
        try_divide("cancelled_count", "event_count").alias("cancel_rate"),
        "hour_rate",
    )


def run_cancellation_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's gap-filled 5-minute series of cancellation rates."""
    return cancellation_rate_series(read_archive(spark, data_dir))


def cancellation_spikes(
    archive: DataFrame,
    window: timedelta = WINDOW,
    lookback: int = 12,
    factor: float = 3,
    min_count: int = 3,
) -> DataFrame:
    """Detect cancellation spikes and merge consecutive spike windows into episodes.

    A window is a spike if it has at least `min_count` cancellations and more than `factor` times
    the mean of the previous `lookback` windows, including empty ones.
    """
    customer_counts = materialize(
        deduplicate_events(archive, ARCHIVE_ORDER, ["event_type", "customer_id"])
        .filter(is_cancellation())
        .groupBy(slot("event_time", window).alias("slot"), "customer_id")
        .count()
    )
    counts = customer_counts.groupBy("slot").agg(F.sum("count").alias("count"))
    current_count = F.sum(when(col("age") == 0, col("count")))
    rolling_counts = (
        _explode_trailing_slots(counts, lookback)
        .groupBy("slot")
        .agg(
            current_count.alias("own"),
            (F.sum("count") - current_count).alias("earlier"),
        )
    )
    is_spike = (col("own") >= min_count) & (
        col("own") * lookback > col("earlier") * factor
    )
    # Gaps and islands: slot minus the running spike count is constant across consecutive spikes.
    timeline = Timeline(
        [], ["slot"], slot(window_start_from_index(col("slot"), window), DAY)
    )
    spikes = timeline.annotate(
        rolling_counts.filter(is_spike), number=running_sum(lit(1))
    )
    episodes = spikes.select(
        "slot", "own", (col("slot") - col("number")).alias("episode")
    )
    return (
        skew_aware_join(customer_counts, episodes, ["slot"])
        .groupBy("episode")
        .agg(
            window_start_from_index(F.min("slot"), window).alias("episode_start"),
            window_start_from_index(F.max("slot") + 1, window).alias("episode_end"),
            F.sum("count").alias("cancelled_count"),
            F.max("own").alias("peak_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .drop("episode")
    )


def run_cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cancellation spikes in the archive."""
    return cancellation_spikes(read_archive(spark, data_dir))
