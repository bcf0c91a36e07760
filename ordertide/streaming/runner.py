"""Start, await and stop a job's streaming queries as a group."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.functions.times import to_interval_string
from ordertide.session import temporary_options
from ordertide.streaming.settings import StreamSettings

Job = Callable[[DataFrame, StreamSettings], list[DataStreamWriter]]

_LOG = logging.getLogger(__name__)

_POLL_SECONDS = 0.2

# Serialize job startup so that no job picks up another job's session options.
_START_LOCK = Lock()


class RunningJob:
    """A handle to a job's running queries. Exiting its `with` block stops them all."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries
        self._logged_batches: dict[str, int] = {}

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self, stop_event: Event | None = None) -> None:
        """Block until all queries end or `stop_event` is set. If one fails, stop all and raise."""
        with self:
            active_queries = self.queries
            while active_queries and not (stop_event and stop_event.is_set()):
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                if _LOG.isEnabledFor(logging.INFO):
                    self.log_progress()

    def log_progress(self) -> None:
        """Log each query's latest batch once. Spark otherwise drops late events silently."""
        for progress in filter(None, (query.lastProgress for query in self.queries)):
            is_idle = "addBatch" not in progress.durationMs
            if is_idle or self._logged_batches.get(progress.name) == progress.batchId:
                continue
            self._logged_batches[progress.name] = progress.batchId
            _LOG.info(
                "%s: batch %d read %d rows and dropped %d as late; watermark %s",
                progress.name,
                progress.batchId,
                progress.numInputRows,
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
                progress.eventTime.get("watermark"),
            )

    def catch_up(self) -> None:
        """Block until all available input is processed and closed windows are written."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Open windows remain in the checkpoints and are not emitted."""
        with ExitStack() as stack:
            for query in self.queries:
                stack.callback(query.stop)


def start_job(job: Job, source: DataFrame, settings: StreamSettings) -> RunningJob:
    """Start all queries of `job`, resuming existing checkpoints. Stop all if any fails to start."""
    if settings.trigger is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": to_interval_string(settings.trigger)}
    spark = source.sparkSession
    writers = job(source, settings)
    with _START_LOCK, ExitStack() as cleanup, temporary_options(
        spark, settings.session_options(spark)
    ):
        running_job = cleanup.enter_context(RunningJob([]))
        for writer in writers:
            running_job.queries.append(writer.trigger(**trigger).start())
        cleanup.pop_all()
    return running_job
