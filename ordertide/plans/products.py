"""Product reports: daily metrics, median prices and frequent itemsets."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from ordertide.functions.events import (
    is_cancellation,
    is_creation,
    is_active,
    live_value,
    all_not_null,
)
from ordertide.functions.times import HOUR, slot, utc_date
from ordertide.model import ARCHIVE_ORDER
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.itemsets import frequent_sets
from ordertide.operators.quantiles import Distribution
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import frees_its_steps, materialize


def product_daily_summary(archive: DataFrame) -> DataFrame:
    """Aggregate units, value, cancellations and first/low/high/last price by date and product."""
    columns = ["product_id", "event_type", "quantity", "price", "arrival_id"]
    events = deduplicate_events(archive, ARCHIVE_ORDER, columns).filter(
        all_not_null("product_id")
    )
    price = when(is_active(), col("price"))
    sort_key = when(price.isNotNull(), struct("event_time", "arrival_id"))
    return events.groupBy(utc_date("event_time").alias("date"), "product_id").agg(
        F.sum(when(is_active(), col("quantity"))).alias("units"),
        F.sum(live_value()).alias("total_order_value"),
        count_if(is_cancellation()).alias("cancelled_count"),
        min_by(price, sort_key).alias("first_price"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        max_by(price, sort_key).alias("last_price"),
    )


def run_product_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily product summary from the archive."""
    return product_daily_summary(read_archive(spark, data_dir))


def compute_median_prices(events: DataFrame) -> DataFrame:
    """Return the lower median of each product's positive prices as `usual_price`.

    Expects deduplicated events.
    """
    priced_df = events.filter(all_not_null("product_id") & (col("price") > 0))
    distribution = Distribution(["product_id"], "price", "count", bucket_width=100)
    ranked_df = distribution.rank(priced_df.groupBy("product_id", "price").count())
    return ranked_df.groupBy("product_id").agg(
        distribution.percentile(50).alias("usual_price")
    )


def is_price_outlier(factor: float = 2) -> Column:
    """Check whether `price` is outside [`usual_price` / `factor`, `usual_price` * `factor`]."""
    return ~col("price").between(
        col("usual_price") / factor, col("usual_price") * factor
    )


def purchases(archive: DataFrame) -> DataFrame:
    """Return deduplicated CREATED events with non-null customer and product IDs."""
    events = deduplicate_events(
        archive, ARCHIVE_ORDER, ["customer_id", "product_id", "event_type"]
    )
    return events.filter(is_creation() & all_not_null("customer_id", "product_id"))


@frees_its_steps
def frequent_product_sets(
    archive: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets, with their basket counts and support.

    A basket contains all products that one customer ordered in one clock hour, with no size limit.
    """
    basket_key = struct(slot("event_time", HOUR).alias("hour"), "customer_id").alias(
        "basket"
    )
    items_df = materialize(
        purchases(archive)
        .select(basket_key, col("product_id").alias("item"))
        .distinct()
    )
    num_baskets = items_df.select("basket.*").distinct().count()
    itemsets = frequent_sets(
        items_df, max(min_baskets, ceil(min_support * num_baskets)), max_size
    )
    return itemsets.select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(num_baskets)).alias("support"),
    )


def run_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products in the archive."""
    return frequent_product_sets(read_archive(spark, data_dir))
