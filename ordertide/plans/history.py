"""Batch versions of the order queries over the archive, with no late or withheld events."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.model import ARCHIVE_ORDER, EVENT_DETAILS, EVENT_FIELDS, VALUE_DETAILS
from ordertide.operators.dedup import deduplicate_events, latest_per_key
from ordertide.operators.windows import cancelled_orders, customer_value, latest_orders
from ordertide.sources.inputs import read_archive


def run_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the first arrival of each timestamped event."""
    archive = read_archive(spark, data_dir)
    events = deduplicate_events(archive, ARCHIVE_ORDER, ["arrival_id", *EVENT_DETAILS])
    return events.select("arrival_id", *EVENT_FIELDS)


def run_latest_orders_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived event per order and 5-minute window."""
    return latest_orders(read_archive(spark, data_dir), arrival=ARCHIVE_ORDER)


def run_customer_value_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived order value per customer and 5-minute window."""
    archive = read_archive(spark, data_dir)
    return customer_value(deduplicate_events(archive, ARCHIVE_ORDER, VALUE_DETAILS))


def run_cancelled_orders_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived cancellations per 5-minute window."""
    archive = read_archive(spark, data_dir)
    return cancelled_orders(deduplicate_events(archive, ARCHIVE_ORDER, ["event_type"]))


def run_current_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived event per order across all windows, regardless of event type."""
    return latest_per_key(read_archive(spark, data_dir), ["order_id"], ARCHIVE_ORDER)
