"""Sketch-based approximations with bounded error, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ordertide.functions.events import live_value, all_not_null
from ordertide.functions.sketches import hll_sketch
from ordertide.functions.times import utc_date
from ordertide.model import ARCHIVE_ORDER, EVENT_KEY, POSITION_COLUMNS
from ordertide.operators.bloom import BloomTable
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events
from ordertide.sources.inputs import read_archive, read_messages
from ordertide.sources.workspace import (
    frees_its_steps,
    materialize,
    new_workspace,
    write_and_reload,
)

_RANK_ACCURACY = 10_000


def build_daily_customer_sketches(archive: DataFrame) -> DataFrame:
    """Build a customer HLL `sketch` per date. Duplicates do not affect it, so they are kept."""
    customer_events = archive.filter(all_not_null("event_time", "customer_id"))
    by_date = customer_events.groupBy(utc_date("event_time").alias("date"))
    return by_date.agg(hll_sketch("customer_id").alias("sketch"))


def estimate_rolling_customers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct customers per date and over the trailing `days` from daily sketches."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        exploded.groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.max(daily_estimate).alias("day_customers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_customers"),
        )
        .filter(all_not_null("day_customers"))
    )


def run_approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's daily customer sketches and estimate daily and weekly distinct counts."""
    sketches = build_daily_customer_sketches(read_archive(spark, data_dir))
    return estimate_rolling_customers(
        write_and_reload(sketches, new_workspace(spark, "customer-sketches"))
    )


def approx_value_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of order value, within a rank error of 0.01%."""
    values = deduplicate_events(archive, ARCHIVE_ORDER, [live_value().alias("value")])
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        values.filter(all_not_null("value"))
        .groupBy(utc_date("event_time").alias("date"))
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def run_approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's daily quantiles of order value."""
    return approx_value_quantiles(read_archive(spark, data_dir))


def approx_hot_keys(
    df: DataFrame,
    fields: Sequence[str] = ("order_id", "customer_id", "product_id"),
    min_share: float = 0.003,
) -> DataFrame:
    """Find each field's values that occur in at least `min_share` of rows, without shuffling IDs.

    A frequent-items pass yields at most 2 / `min_share` candidates per field, with no false
    negatives. The candidates are broadcast and counted in a second pass.
    """
    frequent_items = df.freqItems(list(fields), min_share / 2).toDF(*fields)
    candidates = frequent_items.unpivot(
        [], list(fields), "field_name", "key_values"
    ).select("field_name", explode("key_values").alias("key_value"))
    return (
        df.unpivot([], list(fields), "field_name", "key_value")
        .join(broadcast(candidates), ["field_name", "key_value"], "left_semi")
        .groupBy("field_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(df.count()).cast("bigint"))
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


def run_approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot order, customer and product keys in the archive."""
    return approx_hot_keys(read_archive(spark, data_dir))


@frees_its_steps
def screen_replays(bloom_filter: BloomTable, messages: DataFrame) -> DataFrame:
    """Flag messages that may replay an event in the Bloom filter, with no false negatives."""
    keyed_events = decode(messages, EVENT_KEY).filter(all_not_null(*EVENT_KEY))
    event_keys = materialize(
        keyed_events.select(*POSITION_COLUMNS, "order_id", "event_time")
    )
    return bloom_filter.screen(event_keys, "maybe_archived")


def run_approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter of archived event keys and check the message log against it."""
    archived_events = read_archive(spark, data_dir).filter(all_not_null(*EVENT_KEY))
    bloom_filter = BloomTable.build(
        archived_events, EVENT_KEY, new_workspace(spark, "archive-summary")
    )
    return screen_replays(bloom_filter, read_messages(spark, data_dir))


def is_sampled(fraction: float, seed: int) -> Column:
    """Return whether an order is sampled. A larger fraction selects a superset of a smaller one."""
    order_hash = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "order_id"), 11)
    return all_not_null("order_id") & (order_hash < lit(int(fraction * 2**53)))


def sample_orders(
    archive: DataFrame, path: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all rows of a deterministic order sample; return every order with a `sampled` flag."""
    in_sample = is_sampled(fraction, seed)
    archive.filter(in_sample).write.parquet(path)
    orders = archive.filter(all_not_null("order_id")).groupBy("order_id")
    return orders.agg(count("*").alias("row_count")).withColumn("sampled", in_sample)


def run_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the archived orders."""
    return sample_orders(read_archive(spark, data_dir), new_workspace(spark, "sample"))
