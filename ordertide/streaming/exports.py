"""Export streaming upsert tables as plain Parquet, partitioned by date."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import order_value
from ordertide.functions.times import HOUR
from ordertide.operators.windows import with_date
from ordertide.plans.loads import ORDER_STATE_SCHEMA, order_state_table
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.session import run_concurrently
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.workspace import materialize, new_managed_dir
from ordertide.streaming import upserts
from ordertide.streaming.replay import delivery_by_hour, deliveries_of
from ordertide.streaming.settings import StreamSettings

CURRENT_ORDERS = "current_orders"
LIVE_VALUE = "live_customer_value"

_SCHEMAS = {
    CURRENT_ORDERS: f"{ORDER_STATE_SCHEMA}, date date",
    LIVE_VALUE: CUSTOMER_VALUE.schema,
}


def current_tables(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Return the writers that maintain the order state and live customer value tables."""
    jobs = (upserts.current_order_state, upserts.live_customer_value)
    return [writer for job in jobs for writer in job(messages, settings)]


def exported_table(
    spark: SparkSession, export_dir: str, name: str
) -> DatePartitionedTable:
    """Return an export table. Files that are not current are kept in a sibling directory."""
    return DatePartitionedTable(
        spark, f"{export_dir}/{name}", _SCHEMAS[name], aside=f"{export_dir}/_{name}"
    )


def export_tables(spark: SparkSession, root: str, export_dir: str) -> None:
    """Overwrite the exports in `export_dir` with current snapshots of the tables under `root`."""
    order_states = order_state_table(
        spark, f"{root}/{upserts.ORDER_STATE_TABLE}"
    ).read()
    snapshots = {
        CURRENT_ORDERS: with_date(order_states, "event_time"),
        LIVE_VALUE: upserts.get_live_value_table(spark, root).read(),
    }
    exports = {name: exported_table(spark, export_dir, name) for name in snapshots}
    run_concurrently(
        spark,
        (partial(exports[name].replace_all, snapshots[name]) for name in snapshots),
    )


def summarize_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the row count and total value per exported table and date."""

    def read_values(name: str, value: Column) -> DataFrame:
        df = exported_table(spark, export_dir, name).read()
        return df.select(lit(name).alias("table_name"), "date", value.alias("value"))

    combined = read_values(CURRENT_ORDERS, order_value()).union(
        read_values(LIVE_VALUE, col("total_order_value"))
    )
    return combined.groupBy("table_name", "date").agg(
        count("*").alias("row_count"), F.sum("value").alias("total_value")
    )


def run_export_plain_tables(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 11)
) -> DataFrame:
    """Replay the log in hourly batches, export twice and summarize each export.

    The first export runs at the start of `cutoff_date` and the second at the end of the log.
    """
    root = new_managed_dir(spark, "stream")
    export_dir = str(root / "exports")
    cutoff_hour = (cutoff_date - date(1970, 1, 1)) // HOUR
    summaries = []
    with deliveries_of(spark, data_dir, delivery_by_hour()) as log:
        hours_before_cutoff = [hour for hour in log.numbers if hour < cutoff_hour]
        for export_no, hours in enumerate(
            (hours_before_cutoff, log.numbers[len(hours_before_cutoff) :]), start=1
        ):
            log.feed(current_tables, StreamSettings(str(root)), hours)
            export_tables(spark, str(root), export_dir)
            summary = summarize_exports(spark, export_dir).select(
                lit(export_no).alias("export_no"), "*"
            )
            summaries.append(materialize(summary))
    root.discard_retired()
    return reduce(DataFrame.union, summaries)
