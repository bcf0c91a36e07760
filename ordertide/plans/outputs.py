"""Definitions, batch builds and readers for the three output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from ordertide.model import (
    ARCHIVE_ORDER,
    DETAILS_SCHEMA,
    EVENT_DETAILS,
    LOG_ORDER,
    VALUE_DETAILS,
    WINDOW,
)
from ordertide.operators import windows
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events
from ordertide.session import run_concurrently
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.inputs import read_archive, read_messages
from ordertide.sources.workspace import materialized, new_workspace

_WINDOW_BOUNDS_SCHEMA = "window_start timestamp, window_end timestamp"


@dataclass(frozen=True)
class OutputTable:
    """An output table definition shared by the streaming and batch jobs."""

    folder: str
    schema: str
    details: Sequence[str]
    compute: Callable[[DataFrame, timedelta], DataFrame]
    row_id: str | None
    measure: str

    @property
    def name(self) -> str:
        """The table name used in reports."""
        return self.folder.rpartition("/")[2]

    def under(self, spark: SparkSession, root: str) -> DatePartitionedTable:
        """Return the date-partitioned table under the given output root."""
        return DatePartitionedTable(spark, f"{root}/{self.folder}", self.schema)


LATEST_ORDERS = OutputTable(
    folder="latest_orders",
    schema=f"{_WINDOW_BOUNDS_SCHEMA}, order_id string, event_time timestamp, {DETAILS_SCHEMA}, date date",
    details=EVENT_DETAILS,
    compute=windows.latest_orders,
    row_id="order_id",
    measure="price",
)
CUSTOMER_VALUE = OutputTable(
    folder="aggregations/customer_value",
    schema=f"{_WINDOW_BOUNDS_SCHEMA}, customer_id string, total_order_value double, date date",
    details=VALUE_DETAILS,
    compute=windows.customer_value,
    row_id="customer_id",
    measure="total_order_value",
)
CANCELLED_ORDERS = OutputTable(
    folder="aggregations/cancelled_orders",
    schema=f"{_WINDOW_BOUNDS_SCHEMA}, cancelled_count bigint, date date",
    details=("event_type",),
    compute=windows.cancelled_orders,
    row_id=None,
    measure="cancelled_count",
)
OUTPUTS = (LATEST_ORDERS, CUSTOMER_VALUE, CANCELLED_ORDERS)


def rebuild_outputs(
    events: DataFrame,
    arrival_cols: Sequence[str],
    root: str,
    window: timedelta = WINDOW,
) -> None:
    """Deduplicate the events once, then overwrite all three tables under `root`."""
    spark = events.sparkSession

    def rebuild_table(output: OutputTable, deduped_df: DataFrame) -> None:
        output.under(spark, root).replace_all(output.compute(deduped_df, window))

    with materialized(deduplicate_events(events, arrival_cols)) as deduped_df:
        run_concurrently(
            spark, (partial(rebuild_table, output, deduped_df) for output in OUTPUTS)
        )


def build_outputs_from_archive(spark: SparkSession, data_dir: str) -> str:
    """Build the three tables from the archive under a new root, and return that root."""
    root = new_workspace(spark, "outputs")
    rebuild_outputs(read_archive(spark, data_dir), ARCHIVE_ORDER, root)
    return root


def summarize_windows(spark: SparkSession, root: str) -> DataFrame:
    """Return row counts, order value and cancellations per window from the output tables."""
    orders, customer_values, cancellations = (
        output.under(spark, root).read().withColumn("table", lit(output.name))
        for output in OUTPUTS
    )
    combined_df = orders.unionByName(customer_values, allowMissingColumns=True)
    combined_df = combined_df.unionByName(cancellations, allowMissingColumns=True)
    return combined_df.groupBy("window_start").agg(
        count_if(col("table") == LATEST_ORDERS.name).alias("order_rows"),
        count_if(col("table") == CUSTOMER_VALUE.name).alias("customer_rows"),
        F.sum("total_order_value").alias("total_order_value"),
        coalesce(F.sum("cancelled_count"), lit(0)).alias("cancelled_count"),
    )


def run_rebuild_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three tables from the full message log, and summarize them per window."""
    root = new_workspace(spark, "outputs")
    rebuild_outputs(decode(read_messages(spark, data_dir)), LOG_ORDER, root)
    return summarize_windows(spark, root)


def run_read_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 3),
    end_date: date = date(2025, 3, 5),
) -> DataFrame:
    """Write the archive's latest orders by date, then read a date range with partition pruning."""
    table = LATEST_ORDERS.under(spark, new_workspace(spark, "outputs"))
    table.append(
        windows.latest_orders(read_archive(spark, data_dir), arrival=ARCHIVE_ORDER)
    )
    return table.read_range(start_date, end_date)
