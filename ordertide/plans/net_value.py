"""Net value based on order state: an update replaces the amount and a cancellation reverses it.

Windowed customer value sums individual events instead. Events with a null order ID or event
type carry no state information and are ignored here.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    lit,
    stack,
    struct,
    zeroifnull,
)

from ordertide.functions.events import (
    has_amount_overflow,
    is_cancellation,
    is_active,
    live_value,
    all_not_null,
    cents_to_bigint,
    effective_cents,
)
from ordertide.functions.times import floor_time, utc_date
from ordertide.model import ARCHIVE_ORDER, EVENT_KEY, VALUE_DETAILS, WINDOW
from ordertide.operators.dedup import first_per_key, latest_per_key
from ordertide.operators.orders import transform_order_events
from ordertide.operators.skew import aggregate_by_key
from ordertide.operators.timeline import Timeline, lead_struct, lag_struct
from ordertide.sources.inputs import read_archive


def net_customer_value(archive: DataFrame) -> DataFrame:
    """Return current active and cancelled order counts and active order value per customer."""

    def get_latest_states(df: DataFrame) -> DataFrame:
        events = first_per_key(
            df, ["order_id", "event_time"], ARCHIVE_ORDER, VALUE_DETAILS
        )
        return latest_per_key(
            events.filter(all_not_null("event_type")), ["order_id"], keep=VALUE_DETAILS
        )

    orders = aggregate_by_key(
        archive.filter(all_not_null(*EVENT_KEY)), ["order_id"], get_latest_states
    )
    return orders.groupBy("customer_id").agg(
        count_if(is_active()).alias("live_orders"),
        count_if(is_cancellation()).alias("cancelled_orders"),
        coalesce(F.sum(live_value()), lit(0.0)).alias("net_value"),
    )


def run_net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net value per customer from the current state of archived orders."""
    return net_customer_value(read_archive(spark, data_dir))


def net_value_changes(archive: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Build a ledger of booked, reversed and net cents per window and customer.

    Each event books its amount and reverses the amount of the order's previous event against
    that previous event's customer. Sums that overflow 64 bits are returned as null.
    """

    def build_ledger_entries(events: DataFrame, timeline: Timeline) -> DataFrame:
        amount = struct(
            effective_cents().alias("cents"), has_amount_overflow().alias("vast")
        )
        with_amounts = events.filter(all_not_null("event_type")).withColumn(
            "worth", amount
        )
        annotated = timeline.annotate(
            with_amounts, before=lag_struct("customer_id", "worth")
        )
        booking = [col("customer_id"), col("worth"), lit(1)]
        reversal = [col("before.customer_id"), col("before.worth"), lit(-1)]
        entries = stack(lit(2), *booking, *reversal).alias(
            "customer_id", "worth", "sign"
        )
        return annotated.select("event_time", entries).filter(all_not_null("worth"))

    def sum_cents(factor: Column) -> Column:
        has_overflow = bool_or(col("worth.vast") & (factor != 0))
        return cents_to_bigint(F.sum(col("worth.cents") * factor), has_overflow)

    sign = col("sign")
    return (
        transform_order_events(
            archive, ARCHIVE_ORDER, VALUE_DETAILS, build_ledger_entries
        )
        .groupBy(floor_time("event_time", window).alias("window_start"), "customer_id")
        .agg(
            sum_cents((sign > 0).cast("int")).alias("booked_cents"),
            sum_cents((sign < 0).cast("int")).alias("reversed_cents"),
            sum_cents(sign).alias("net_cents"),
        )
    )


def run_net_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of booked and reversed value from the archive."""
    return net_value_changes(read_archive(spark, data_dir))


def order_book_by_date(archive: DataFrame) -> DataFrame:
    """Return end-of-day active and cancelled order counts and active value per event date.

    A state is valid from its own date until the date of the order's next event (exclusive).
    States are pre-aggregated by validity interval to avoid one row per order per day. Each date
    then sums the intervals that cover it. Nothing is subtracted, so a very large value leaves no
    floating-point error after its interval ends.
    """

    def build_intervals(events: DataFrame, timeline: Timeline) -> DataFrame:
        dated_events = events.filter(all_not_null("event_type")).withColumn(
            "date", utc_date("event_time")
        )
        return timeline.annotate(dated_events, after=lead_struct("date"))

    metrics = ("live_orders", "cancelled_orders", "live_value")
    intervals = (
        transform_order_events(
            archive, ARCHIVE_ORDER, ["event_type", "quantity", "price"], build_intervals
        )
        .groupBy("date", col("after.date").alias("until"))
        .agg(
            count_if(is_active()).alias("live_orders"),
            count_if(is_cancellation()).alias("cancelled_orders"),
            F.sum(live_value()).alias("live_value"),
        )
    )
    # These windows run over one or two rows per calendar day.
    forward_window = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    dates = (
        intervals.select("date")
        .distinct()
        .withColumn("days", collect_list("date").over(forward_window))
    )
    snapshot_markers = dates.select(
        "date", explode("days").alias("until"), lit(True).alias("closing")
    )
    validity_window = Window.partitionBy("date").orderBy(
        desc_nulls_first("until"), desc("closing")
    )
    return (
        intervals.unionByName(snapshot_markers, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(validity_window) for name in metrics})
        .filter("closing")
        .groupBy(col("until").alias("date"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def run_order_book_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day order book snapshots from the archive."""
    return order_book_by_date(read_archive(spark, data_dir))
