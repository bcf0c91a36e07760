"""Streaming alerts for repeated customer cancellations and price outliers."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import is_cancellation, all_not_null
from ordertide.functions.times import utc_date
from ordertide.model import ARCHIVE_ORDER, POSITION_COLUMNS, POSITION_SCHEMA
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.windows import event_window, with_window_bounds, with_date
from ordertide.plans.products import is_price_outlier, compute_median_prices
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialized
from ordertide.streaming.events import deduplicate_append_mode
from ordertide.streaming.replay import replay_backlog
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import (
    append_by_date,
    append_without_metadata_log,
    read_appended_table,
)

CANCEL_ALERTS_TABLE = "cancel_alerts"
CANCEL_ALERTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, customer_id string, "
    "cancelled_count bigint, event_count bigint"
)
PRICE_ALERTS_TABLE = "price_alerts"
PRICE_ALERTS_SCHEMA = f"{POSITION_SCHEMA}, order_id string, product_id string, price double, usual_price double"

CANCEL_SPAN = timedelta(minutes=30)


def cancel_alerts(
    messages: DataFrame,
    settings: StreamSettings,
    span: timedelta = CANCEL_SPAN,
    least: int = 3,
) -> list[DataStreamWriter]:
    """Alert once per customer and sliding `span` window with `least` or more cancellations."""
    alerts = (
        deduplicate_append_mode(messages, settings.delay, ("customer_id", "event_type"))
        .filter(all_not_null("customer_id"))
        .groupBy(event_window(span, slide=settings.window), "customer_id")
        .agg(
            count_if(is_cancellation()).alias("cancelled_count"),
            count("*").alias("event_count"),
        )
        .filter(col("cancelled_count") >= least)
    )
    alerts_with_date = with_date(with_window_bounds(alerts), "window_start")
    return [append_by_date(alerts_with_date, settings, CANCEL_ALERTS_TABLE)]


def run_stream_sliding_cancel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return alerts for three or more cancellations within 30 minutes."""
    root = replay_backlog(spark, data_dir, cancel_alerts)
    return read_appended_table(spark, root, CANCEL_ALERTS_TABLE, CANCEL_ALERTS_SCHEMA)


def price_alerts(
    messages: DataFrame, settings: StreamSettings, usual: DataFrame, factor: float = 2
) -> list[DataStreamWriter]:
    """Alert on each message whose price deviates from its baseline by more than `factor`.

    `usual` holds the baseline price per product. Each micro-batch's join spreads hot product keys
    across all tasks to mitigate skew.
    """

    def find_price_outliers(batch_df: DataFrame) -> DataFrame:
        return skew_aware_join(batch_df, usual, ["product_id"]).filter(
            is_price_outlier(factor)
        )

    fields = ("order_id", "product_id", "price")
    message_date = utc_date("msg_timestamp").alias("date")
    prices = decode(messages, fields).select(*POSITION_COLUMNS, *fields, message_date)
    return [
        append_without_metadata_log(
            prices, settings, PRICE_ALERTS_TABLE, finish=find_price_outliers
        )
    ]


def run_stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the archive's median prices, then replay the log and return price alerts."""
    events = deduplicate_events(
        read_archive(spark, data_dir), ARCHIVE_ORDER, ["product_id", "price"]
    )
    with materialized(compute_median_prices(events)) as median_prices:
        root = replay_backlog(
            spark, data_dir, partial(price_alerts, usual=median_prices)
        )
    return read_appended_table(spark, root, PRICE_ALERTS_TABLE, PRICE_ALERTS_SCHEMA)
