"""The order streaming job: writes messages to three checkpointed, date-partitioned tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordertide.plans.outputs import (
    CANCELLED_ORDERS,
    CUSTOMER_VALUE,
    LATEST_ORDERS,
    OUTPUTS,
    OutputTable,
    summarize_windows,
)
from ordertide.sources.topics import Topic
from ordertide.streaming.events import deduplicate_append_mode
from ordertide.streaming.replay import (
    replay_backlog,
    replay_deliveries,
    delivery_by_cutoff,
)
from ordertide.streaming.runner import RunningJob, start_job
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import append_without_metadata_log


def order_tables(
    messages: DataFrame,
    settings: StreamSettings,
    outputs: Sequence[OutputTable] = OUTPUTS,
) -> list[DataStreamWriter]:
    """Append each closed window exactly once to latest orders, customer value and cancellations.

    Each table has its own query and checkpoint, and keeps only the fields it needs in state.
    """

    def build_writer(output: OutputTable) -> DataStreamWriter:
        events = deduplicate_append_mode(messages, settings.delay, output.details)
        return append_without_metadata_log(
            output.compute(events, settings.window), settings, output.folder
        )

    return [build_writer(output) for output in outputs]


def start_order_job(
    spark: SparkSession, topic: Topic, settings: StreamSettings
) -> RunningJob:
    """Start the order job on a broker or file topic. It runs until it is stopped or fails."""
    return start_job(order_tables, topic.read_stream(spark), settings)


def run_order_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job on the message log as a single backlog and summarize its output tables."""
    return summarize_windows(spark, replay_backlog(spark, data_dir, order_tables))


def run_order_stream_restart(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 11)
) -> DataFrame:
    """Stop the job before `cutoff_date`, restart it on later messages and summarize its output."""
    output_root = replay_deliveries(
        spark, data_dir, order_tables, delivery_by_cutoff(cutoff_date), restart=True
    )
    return summarize_windows(spark, output_root)


def _run_single_output(
    spark: SparkSession, data_dir: str, output: OutputTable
) -> DataFrame:
    output_root = replay_backlog(
        spark, data_dir, partial(order_tables, outputs=[output])
    )
    return output.under(spark, output_root).read()


def run_stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return the latest event per order and closed window."""
    return _run_single_output(spark, data_dir, LATEST_ORDERS)


def run_stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return the order value per customer and closed window."""
    return _run_single_output(spark, data_dir, CUSTOMER_VALUE)


def run_stream_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log and return the cancellations per closed window."""
    return _run_single_output(spark, data_dir, CANCELLED_ORDERS)
