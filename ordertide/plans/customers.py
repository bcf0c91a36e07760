"""Customer reports: order value rollups, rankings, cohorts and linked accounts.

Sums in cents are exact and include every customer. Totals that overflow 64 bits are null.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    try_divide,
    zeroifnull,
)

from ordertide.functions.events import (
    overflow_cents,
    is_creation,
    is_active,
    order_cents,
    order_value,
    all_not_null,
    cents_to_bigint,
)
from ordertide.functions.times import (
    HOUR,
    floor_time,
    slot,
    window_start_from_index,
    utc_date,
)
from ordertide.model import ARCHIVE_ORDER, VALUE_DETAILS, WINDOW
from ordertide.operators.components import connected_components
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.ranking import top_n_per_group
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.timeline import slice_by_range, running_max, running_sum, total
from ordertide.operators.windows import with_date
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import frees_its_steps, materialize

# Grouping columns for each rollup grain.
_GRAINS = {
    "date_customer": ("date", "customer_id"),
    "date": ("date",),
    "customer": ("customer_id",),
    "all": (),
}


def customer_value_rollup(archive: DataFrame) -> DataFrame:
    """Aggregate events, distinct orders and value by date and customer, by each alone and overall.

    The grains share one shuffle of per-order subtotals, and each is aggregated in separate tasks.
    With `cube`, a task would hold every order four times for the distinct count.
    """
    active_events = deduplicate_events(archive, ARCHIVE_ORDER, VALUE_DETAILS).filter(
        is_active()
    )
    subtotals = (
        with_date(active_events, "event_time")
        .groupBy("date", "customer_id", "order_id")
        .agg(count("*").alias("events"), F.sum(order_value()).alias("value"))
    )

    def aggregate_grain(grain: str) -> DataFrame:
        count_orders = count if grain == "date_customer" else count_distinct
        return subtotals.groupBy(lit(grain).alias("grain"), *_GRAINS[grain]).agg(
            F.sum("events").alias("event_count"),
            count_orders("order_id").alias("order_count"),
            F.sum("value").alias("total_order_value"),
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(aggregate_grain, _GRAINS),
    )


def run_customer_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived order value at four grains."""
    return customer_value_rollup(read_archive(spark, data_dir))


def _sum_order_value(archive: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `cents` and `excess` by key over non-cancelled events with a customer and an amount."""
    events = deduplicate_events(archive, ARCHIVE_ORDER, VALUE_DETAILS)
    return (
        events.filter(is_active() & all_not_null("customer_id", "price", "quantity"))
        .groupBy(*keys)
        .agg(
            F.sum(order_cents()).alias("cents"),
            F.sum(overflow_cents()).alias("excess"),
            count("*").alias("event_count"),
        )
    )


def _value_desc_order() -> list[Column | str]:
    return [-zeroifnull("excess") - col("cents"), -col("cents"), "customer_id"]


def top_customers_per_hour(archive: DataFrame, places: int = 10) -> DataFrame:
    """Return the top customers by order value per hour, breaking ties lexicographically by ID."""
    hourly_totals = _sum_order_value(
        archive, floor_time("event_time", HOUR).alias("hour_start"), "customer_id"
    )
    top_customers = top_n_per_group(
        hourly_totals, ["hour_start"], _value_desc_order(), places
    )
    value_cents = cents_to_bigint("cents", all_not_null("excess")).alias("value_cents")
    return top_customers.select(
        "hour_start", "place", "customer_id", value_cents, "event_count"
    )


def run_top_customers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers per hour in the archive."""
    return top_customers_per_hour(read_archive(spark, data_dir))


def running_customer_value(archive: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Compute each customer's per-window, trailing-hour and running totals in cents.

    Amounts are pre-aggregated by window, so even a hot customer key has one row per window.
    """
    window_totals = _sum_order_value(
        archive, "customer_id", slot("event_time", window).alias("slot")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")

    def sum_cents_over(frame: WindowSpec) -> Column:
        return cents_to_bigint(
            F.sum("cents").over(frame), count("excess").over(frame) > 0
        )

    return window_totals.select(
        "customer_id",
        window_start_from_index(col("slot"), window).alias("window_start"),
        cents_to_bigint("cents", all_not_null("excess")).alias("window_cents"),
        sum_cents_over(
            customer_window.rangeBetween(min(0, 1 - HOUR // window), 0)
        ).alias("trailing_hour_cents"),
        sum_cents_over(customer_window).alias("running_cents"),
    )


def run_running_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running totals of archived order value per customer and window."""
    return running_customer_value(read_archive(spark, data_dir))


def customer_value_ranking(archive: DataFrame) -> DataFrame:
    """Rank all customers by descending order value, with the cumulative share at each rank."""
    customer_totals, ranking = slice_by_range(
        _sum_order_value(archive, "customer_id"), [], _value_desc_order()
    )
    ranked = ranking.annotate(
        customer_totals,
        place=running_sum(lit(1)),
        cents_so_far=running_sum("cents"),
        excess_so_far=running_sum(zeroifnull("excess")),
        vast_so_far=running_max(all_not_null("excess")),
        all_cents=total("cents"),
        all_excess=total(zeroifnull("excess")),
    )
    cumulative_value = col("cents_so_far") + col("excess_so_far")
    return ranked.select(
        "customer_id",
        cents_to_bigint("cents", all_not_null("excess")).alias("value_cents"),
        "place",
        cents_to_bigint("cents_so_far", col("vast_so_far")).alias("cumulative_cents"),
        try_divide(cumulative_value, col("all_cents") + col("all_excess")).alias(
            "cumulative_share"
        ),
    )


def run_customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by archived order value."""
    return customer_value_ranking(read_archive(spark, data_dir))


def customer_cohorts(archive: DataFrame) -> DataFrame:
    """Compute daily retention for customer cohorts defined by first order date."""
    daily_activity = (
        deduplicate_events(archive, ARCHIVE_ORDER, ["customer_id", "event_type"])
        .filter(is_creation() & all_not_null("customer_id"))
        .select("customer_id", utc_date("event_time").alias("date"))
        .distinct()
    )
    # In both windows, a partition has at most one row per calendar day.
    cohort_activity = daily_activity.withColumn(
        "cohort_date", F.min("date").over(Window.partitionBy("customer_id"))
    )
    cohort_size = F.max(count("*")).over(Window.partitionBy("cohort_date"))
    return (
        cohort_activity.groupBy(
            "cohort_date", datediff("date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_customers"), cohort_size.alias("cohort_size"))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort retention for the customers in the archive."""
    return customer_cohorts(read_archive(spark, data_dir))


@frees_its_steps
def linked_customers(archive: DataFrame) -> DataFrame:
    """Group customers into connected components of accounts linked by shared orders.

    Each customer on an order is linked to that order's minimum customer ID rather than pairwise,
    so the edge count never exceeds the row count.
    """
    order_customers = archive.select("order_id", "customer_id").filter(
        (col("order_id") != "") & (col("customer_id") != "")
    )
    shared_orders = materialize(
        order_customers.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(col("least") != col("greatest"))
        .drop("greatest")
    )
    edges = skew_aware_join(order_customers, shared_orders, ["order_id"])
    components = connected_components(edges, "customer_id", "least")
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    node_groups = skew_aware_join(components, groups, ["component"])
    customers = order_customers.select("customer_id").distinct()
    return customers.join(
        node_groups, col("customer_id") == col("node"), "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def run_linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's customer accounts by the orders they share."""
    return linked_customers(read_archive(spark, data_dir))
