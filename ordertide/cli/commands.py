"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import signal
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from ordertide.catalog import STREAM_JOBS, discover_reports
from ordertide.cli.options import settings_from_args, topic_from_args
from ordertide.model import EVENT_SCHEMA, LOG_ORDER
from ordertide.operators.decoding import decode
from ordertide.plans import health, intake, loads
from ordertide.plans.outputs import CUSTOMER_VALUE, OUTPUTS, rebuild_outputs
from ordertide.sources.inputs import read_archive, read_spool
from ordertide.streaming import exports, upkeep
from ordertide.streaming.runner import start_job
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.spool import ingest_spool_files
from ordertide.streaming.unwritten import read_pending_rows


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it is stopped, resuming from its checkpoints."""
    messages = topic_from_args(args).read_stream(spark)
    with _shutdown_event() as stop_event:
        start_job(STREAM_JOBS[args.job], messages, settings_from_args(args)).wait(
            stop_event
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of order events to the topic."""
    intake.publish_events(
        spark.read.schema(EVENT_SCHEMA).parquet(args.events), topic_from_args(args)
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the three output tables with a batch run over the entire topic."""
    rebuild_outputs(
        decode(topic_from_args(args).read(spark)), LOG_ORDER, args.root, args.window
    )


def verify(spark: SparkSession, args: Namespace) -> int:
    """Check and preview the three output tables; exit with 1 if any is unreadable."""
    statuses = health.verify_outputs(spark, args.root)
    _show(statuses, args)
    if statuses.first().verdict != "all":
        return 1
    _show(
        health.output_file_inventory(spark, args.root).orderBy("table_name", "date"),
        args,
    )
    _show(
        health.preview_outputs(spark, args.root).orderBy("table_name", "row_no"), args
    )
    return 0


def unwritten(spark: SparkSession, args: Namespace) -> None:
    """Show open windows in the checkpointed state that have not been emitted yet."""
    settings = StreamSettings(args.root, args.window, checkpoint_root=args.checkpoints)
    for output in OUTPUTS:
        _show(read_pending_rows(spark, settings, output).orderBy("window_start"), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the three output tables' small files in place. The job must be stopped."""
    files = upkeep.compact_outputs(spark, args.root, args.file_megabytes << 20)
    _show(files.orderBy("table_name", "date"), args)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old date partitions of the three output tables. The job must be stopped."""
    partitions = upkeep.expire_date_partitions(spark, args.root, args.first_kept)
    _show(partitions.orderBy("table_name", "date"), args)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the three output tables and their checkpoints so the job starts from scratch."""
    upkeep.reset_outputs_and_checkpoints(
        spark, StreamSettings(args.root, checkpoint_root=args.checkpoints)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export order states and live customer value as plain Parquet, partitioned by date."""
    exports.export_tables(spark, args.root, args.target)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the topic's messages, quarantine invalid ones and repair them where possible."""
    validated = intake.validate_messages(
        topic_from_args(args).read(spark), f"{args.root}/validated"
    )
    repaired = intake.repair_rejected_messages(
        validated.quarantine.read(), f"{args.root}/repaired"
    )
    for tables in (validated, repaired):
        _show(tables.outcomes().groupBy("outcome").count(), args)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's events into the current order state table."""
    state_table = loads.order_state_table(spark, f"{args.root}/merged_order_state")
    merged = loads.merge_order_state(state_table, topic_from_args(args).read(spark))
    _show(merged.groupBy("action").count(), args)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's events to the history table, skipping those already present."""
    history = loads.history_table(spark, f"{args.root}/event_history")
    history.path.make_folder()
    loads.append_new_events(history, topic_from_args(args).read(spark))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new JSON Lines files from a landing directory."""
    _show(ingest_spool_files(spark, args.landing, args.root), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute customer value from the archive and uploads, for dates the uploads add data to."""
    archive = read_archive(spark, args.data)
    spool = read_spool(spark, args.data)
    table = CUSTOMER_VALUE.under(spark, args.root)
    for day in loads.backfill_customer_value(table, archive, spool, args.window):
        print(f"rewrote {day}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on the tables in a data directory."""
    report_df = discover_reports()[args.name](spark, args.data, **dict(args.date))
    if args.output:
        report_df.write.parquet(args.output)
    else:
        _show(report_df, args)
