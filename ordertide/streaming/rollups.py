"""Streaming aggregations emitted once final: hourly rollups, sessions, rankings and counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    session_window,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import (
    is_cancellation,
    is_creation,
    is_active,
    live_value,
    order_value,
    all_not_null,
)
from ordertide.functions.sketches import hll_sketch
from ordertide.functions.times import HOUR, to_interval_string
from ordertide.model import VALUE_DETAILS
from ordertide.operators.ranking import top_n_per_group
from ordertide.operators.windows import aggregate_windows, event_window, with_date
from ordertide.streaming.events import (
    deduplicate_append_mode,
    decode_watermarked_events,
)
from ordertide.streaming.replay import replay_backlog
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import (
    append_by_date,
    append_without_metadata_log,
    read_appended_table,
)

HOURLY_TABLE = "hourly_customer_value"
HOURLY_SCHEMA = (
    "hour_start timestamp, customer_id string, active_windows bigint, "
    "total_order_value double, peak_window_value double"
)
SESSIONS_TABLE = "customer_sessions"
SESSIONS_SCHEMA = (
    "customer_id string, session_start timestamp, session_end timestamp, event_count bigint, "
    "cancelled_count bigint, total_order_value double"
)
TOP_PRODUCTS_TABLE = "top_products"
TOP_PRODUCTS_SCHEMA = "window_start timestamp, place int, product_id string, units bigint, event_count bigint"
ACTIVE_TABLE = "active_counts"
ACTIVE_SCHEMA = "window_start timestamp, message_count bigint, active_orders bigint, active_customers bigint"

SESSION_GAP = timedelta(minutes=10)


def hourly_rollup(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Roll up each customer's closed windows into one row per closed hour."""
    window_totals = (
        deduplicate_append_mode(messages, settings.delay, VALUE_DETAILS)
        .filter(is_active())
        .groupBy(event_window(settings.window), "customer_id")
        .agg(F.sum(order_value()).alias("value"))
    )
    hourly_totals = (
        window_totals.groupBy(window("window", to_interval_string(HOUR)), "customer_id")
        .agg(
            count("*").alias("active_windows"),
            F.sum("value").alias("total_order_value"),
            F.max("value").alias("peak_window_value"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    return [
        append_by_date(with_date(hourly_totals, "hour_start"), settings, HOURLY_TABLE)
    ]


def run_stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return hourly totals per customer."""
    output_root = replay_backlog(spark, data_dir, hourly_rollup)
    return read_appended_table(spark, output_root, HOURLY_TABLE, HOURLY_SCHEMA)


def customer_sessions(
    messages: DataFrame, settings: StreamSettings, gap: timedelta = SESSION_GAP
) -> list[DataStreamWriter]:
    """Sessionize each customer's events, at most `gap` apart, and write sessions as they close."""
    # The customer_id filter cannot be pushed below the watermark: deduplication outputs the column.
    events = deduplicate_append_mode(messages, settings.delay, VALUE_DETAILS).filter(
        all_not_null("customer_id")
    )
    sessions = (
        events.groupBy(
            "customer_id", session_window("event_time", to_interval_string(gap))
        )
        .agg(
            count("*").alias("event_count"),
            count_if(is_cancellation()).alias("cancelled_count"),
            F.sum(live_value()).alias("total_order_value"),
        )
        .withColumns(
            {
                f"session_{bound}": col("session_window")[bound]
                for bound in ("start", "end")
            }
        )
        .drop("session_window")
    )
    return [
        append_by_date(with_date(sessions, "session_start"), settings, SESSIONS_TABLE)
    ]


def run_stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return the closed customer sessions."""
    output_root = replay_backlog(spark, data_dir, customer_sessions)
    return read_appended_table(spark, output_root, SESSIONS_TABLE, SESSIONS_SCHEMA)


def top_products(
    messages: DataFrame, settings: StreamSettings, places: int = 3
) -> list[DataStreamWriter]:
    """Rank products by units ordered in each closed window, breaking ties by product ID.

    All products in a window are finalized in the same batch, so batches are ranked independently.
    """

    def rank_products(batch_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            batch_df, ["window_start"], [desc("units"), "product_id"], places
        )

    events = deduplicate_append_mode(
        messages, settings.delay, ("product_id", "event_type", "quantity")
    )
    creations = events.filter(is_creation() & all_not_null("product_id", "quantity"))
    product_units = aggregate_windows(
        creations,
        settings.window,
        ["product_id"],
        units=F.sum("quantity"),
        event_count=count("*"),
    )
    return [
        append_without_metadata_log(
            product_units.drop("window_end"),
            settings,
            TOP_PRODUCTS_TABLE,
            finish=rank_products,
        )
    ]


def run_stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return the three most ordered products per closed window."""
    output_root = replay_backlog(spark, data_dir, top_products)
    return read_appended_table(
        spark, output_root, TOP_PRODUCTS_TABLE, TOP_PRODUCTS_SCHEMA
    )


def active_counts(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Estimate the distinct order and customer counts for each closed window.

    The state of an open window is one counter and two HLL sketches, regardless of message volume.
    """
    counts = aggregate_windows(
        decode_watermarked_events(messages, settings.delay, ["customer_id"]),
        settings.window,
        [],
        message_count=count("*"),
        active_orders=hll_sketch_estimate(hll_sketch("order_id")),
        active_customers=hll_sketch_estimate(hll_sketch("customer_id")),
    )
    return [append_by_date(counts.drop("window_end"), settings, ACTIVE_TABLE)]


def run_stream_approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return estimated active orders and customers per closed window."""
    output_root = replay_backlog(spark, data_dir, active_counts)
    return read_appended_table(spark, output_root, ACTIVE_TABLE, ACTIVE_SCHEMA)
