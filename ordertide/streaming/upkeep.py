"""Table maintenance to run while the application is stopped: reset, compaction and retention.

These operations never delete data under the given root. Removed data is moved to a `_retired`
directory for the caller to delete. The reports create their own roots, so they also purge it.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from ordertide.model import LOG_ORDER
from ordertide.operators.decoding import decode
from ordertide.plans.compaction import TARGET_FILE_BYTES, compact
from ordertide.plans.outputs import (
    OUTPUTS,
    OutputTable,
    rebuild_outputs,
    summarize_windows,
)
from ordertide.session import run_concurrently
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.paths import RETIRED, StoragePath
from ordertide.sources.workspace import materialize, materialized, new_managed_dir
from ordertide.streaming.order_job import order_tables, start_order_job
from ordertide.streaming.replay import deliveries_of, delivery_by_cutoff, get_log_topic
from ordertide.streaming.settings import StreamSettings


def _for_each_table(
    spark: SparkSession,
    root: str,
    operation: Callable[[DatePartitionedTable], DataFrame],
) -> DataFrame:
    def process_table(output: OutputTable) -> DataFrame:
        return operation(output.under(spark, root)).select(
            lit(output.name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(process_table, o) for o in OUTPUTS)),
    )


def reset_outputs_and_checkpoints(
    spark: SparkSession, settings: StreamSettings
) -> None:
    """Move the three tables and their checkpoints to `_retired` to reset to the earliest offsets.

    Checkpoints are moved first so that, if the reset is interrupted, the job fails to start until
    the reset is rerun instead of resuming into empty tables. Missing paths are skipped.
    """
    retired_dir = f"{RETIRED}/start-{uuid4().hex}"
    for resolve_path in (settings.checkpoint, settings.table):
        for output in OUTPUTS:
            if (path := StoragePath(spark, resolve_path(output.folder))).exists():
                path.move_to(
                    StoragePath(spark, resolve_path(f"{retired_dir}/{output.folder}"))
                )


def run_order_stream_fresh_start(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 11)
) -> DataFrame:
    """Stream up to `cutoff_date`, rebuild in batch, then reset and replay the log in one root."""
    root = new_managed_dir(spark, "stream")
    settings = StreamSettings(str(root), trigger=None)

    def summarize_phase(phase: str) -> DataFrame:
        return materialize(
            summarize_windows(spark, str(root)).select(lit(phase).alias("phase"), "*")
        )

    with deliveries_of(spark, data_dir, delivery_by_cutoff(cutoff_date)) as log:
        log.feed(order_tables, settings, [0])
        initial_summary = summarize_phase("first")
        rebuild_outputs(decode(log.topic.read(spark)), LOG_ORDER, str(root))
        rebuilt_summary = summarize_phase("rebuilt")
    reset_outputs_and_checkpoints(spark, settings)
    root.discard_retired()
    start_order_job(spark, get_log_topic(data_dir), settings).wait()
    return initial_summary.union(rebuilt_summary).union(summarize_phase("again"))


def compact_outputs(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the three tables in place and report row and file counts per table and date."""
    report = _for_each_table(spark, root, partial(compact, target_bytes=target_bytes))
    return report.select(
        "table_name", "date", "row_count", "files_before", "files_after"
    )


def run_compact_streamed_outputs(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 11)
) -> DataFrame:
    """Stream up to `cutoff_date` in small micro-batches, compact, resume, and compact again."""
    root = new_managed_dir(spark, "stream")
    settings = StreamSettings(str(root), files_per_batch=4)
    with deliveries_of(spark, data_dir, delivery_by_cutoff(cutoff_date)) as log:
        for delivery in (0, 1):
            log.feed(order_tables, settings, [delivery])
            report = compact_outputs(spark, str(root))
            root.discard_retired()
    return report


def expire_date_partitions(
    spark: SparkSession, root: str, retain_from: date
) -> DataFrame:
    """Expire partitions before `retain_from`; report rows and freed bytes per table and date."""

    def expire(table: DatePartitionedTable) -> DataFrame:
        with materialized(table.inventory()) as stats_before:
            table.drop_before(retain_from)
            counts_after = table.read().groupBy("date").count()
            freed_bytes = when(isnull("count"), col("total_bytes")).otherwise(0)
            return materialize(
                stats_before.join(counts_after, "date", "left").select(
                    "date",
                    col("row_count").alias("rows_before"),
                    zeroifnull("count").alias("rows_after"),
                    freed_bytes.alias("freed_bytes"),
                )
            )

    return _for_each_table(spark, root, expire)


def run_expire_old_dates(
    spark: SparkSession, data_dir: str, retain_from: date = date(2025, 3, 5)
) -> DataFrame:
    """Stream the full log, then delete the date partitions outside the retention period."""
    root = new_managed_dir(spark, "stream")
    start_order_job(
        spark, get_log_topic(data_dir), StreamSettings(str(root), trigger=None)
    ).wait()
    report = expire_date_partitions(spark, str(root), retain_from)
    root.discard_retired()
    return report
