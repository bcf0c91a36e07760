"""A progress table that tracks the running job's input, output and state row counts.

Metrics come from Spark's progress reports, except state rows, which are counted in the checkpoints.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming.listener import StreamingQueryProgress

from ordertide.functions.times import HOUR, window_start_from_index
from ordertide.operators.windows import with_date
from ordertide.session import run_concurrently
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.inputs import create_literal_df
from ordertide.sources.workspace import new_workspace
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.replay import delivery_by_hour, deliveries_of
from ordertide.streaming.runner import RunningJob
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import WRITTEN, read_appended_table

PROGRESS_TABLE = "progress"

_METRICS_SCHEMA = (
    "table_name string, message_count bigint, watermark timestamp, written_rows bigint, "
    "state_rows bigint"
)
PROGRESS_SCHEMA = f"delivery_hour timestamp, {_METRICS_SCHEMA}"


def _parse_watermark(progress: StreamingQueryProgress) -> datetime | None:
    """Parse the watermark. Spark reports the epoch until it sees an event, so map that to None."""
    raw_watermark = progress.eventTime.get("watermark")
    watermark = raw_watermark and datetime.fromisoformat(raw_watermark)
    return None if watermark == datetime.fromtimestamp(0, UTC) else watermark


class ProgressLog:
    """Appends one row of metrics per query for each delivery hour that a job has processed."""

    def __init__(
        self, spark: SparkSession, root: str, checkpoint_root: str | None = None
    ):
        self._settings = StreamSettings(root, checkpoint_root=checkpoint_root)
        self._table = DatePartitionedTable(
            spark, f"{root}/{PROGRESS_TABLE}", f"{PROGRESS_SCHEMA}, date date"
        )
        self._recorded_batch: dict[str, int] = {}

    def _state_rows(self, progress: StreamingQueryProgress) -> int:
        """Count the state rows left after a batch, which is cheaper than tracking every update."""
        checkpoint = self._settings.checkpoint(
            progress.name.removeprefix(self._settings.table(""))
        )
        reader = self._table.spark.read.format("statestore").option(
            "batchId", progress.batchId
        )
        operator_ids = range(len(progress.stateOperators))
        return sum(
            reader.load(checkpoint, operatorId=op_id).count() for op_id in operator_ids
        )

    def _figures(self, query_name: str, reports: list[StreamingQueryProgress]) -> tuple:
        batches = [report for report in reports if "addBatch" in report.durationMs]
        new_batches = [
            batch
            for batch in batches
            if batch.batchId > self._recorded_batch.get(query_name, -1)
        ]
        self._recorded_batch[query_name] = batches[-1].batchId
        return (
            query_name.rpartition("/")[2],
            sum(batch.numInputRows for batch in new_batches),
            _parse_watermark(batches[-1]),
            sum(batch.observedMetrics[WRITTEN]["rows"] for batch in new_batches),
            self._state_rows(batches[-1]),
        )

    def record(self, epoch_hour: int, running_job: RunningJob) -> None:
        """Record metrics since the last call under `epoch_hour`, unless it is already recorded.

        Call this before the job stops, since Spark keeps its progress reports in memory.
        """
        spark = self._table.spark
        queries = running_job.queries
        tasks = [
            partial(self._figures, query.name, query.recentProgress)
            for query in queries
        ]
        metrics = create_literal_df(
            spark, run_concurrently(spark, tasks), _METRICS_SCHEMA
        )
        hourly_metrics = metrics.select(
            window_start_from_index(lit(epoch_hour), HOUR).alias("delivery_hour"), "*"
        )
        self._table.append_batch(epoch_hour, with_date(hourly_metrics, "delivery_hour"))


def run_stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job on hourly deliveries, with one restart, and return its progress table."""
    settings = StreamSettings(new_workspace(spark, "stream"))
    with deliveries_of(spark, data_dir, delivery_by_hour()) as deliveries:
        for epoch_hours in deliveries.halves():
            progress_log = ProgressLog(spark, settings.output_root)
            for epoch_hour, running_job in deliveries.steps(
                order_tables, settings, epoch_hours
            ):
                progress_log.record(epoch_hour, running_job)
    return read_appended_table(
        spark, settings.output_root, PROGRESS_TABLE, PROGRESS_SCHEMA
    )
