"""Settings shared by all streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from ordertide.model import ALLOWED_DELAY, TRIGGER, WINDOW
from ordertide.session import backlog_partitions, state_partitions

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSettings:
    """Runtime and output configuration for a streaming job.

    output_root: the root directory of the job's output tables.
    window: the tumbling window duration.
    delay: the watermark delay, or how far an event may lag the latest one before it is late.
    trigger: the micro-batch interval; None processes all available data and then stops.
    checkpoint_root: defaults to `checkpoint` under the output root. A table and its checkpoint
        are coupled, so neither can be replaced independently.
    state_partitions: defaults to the session's partition count, reduced for jobs that process
        backlogs. Cannot change after the first start.
    state_on_disk: keep state in RocksDB rather than on the executor heap.
    files_per_batch: the maximum files a batch appends per table and date, regardless of the
        state partition count. By default each task writes its own files, which avoids a shuffle.
    """

    output_root: str
    window: timedelta = WINDOW
    delay: timedelta = ALLOWED_DELAY
    trigger: timedelta | None = TRIGGER
    checkpoint_root: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or self.delay < timedelta(0):
            raise ValueError(
                "the window must be positive, and the delay must not be negative"
            )

    def table(self, table_name: str) -> str:
        """Return the output path of a table."""
        return f"{self.output_root}/{table_name}"

    def checkpoint(self, table_name: str) -> str:
        """Return the checkpoint location of the query that writes a table."""
        return f"{self.checkpoint_root or self.table('checkpoint')}/{table_name}"

    def session_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark configuration to apply when starting the queries."""
        get_num_partitions = state_partitions if self.trigger else backlog_partitions
        return {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_num_partitions(spark)
            ),
            # Without this, all of a hot customer's events go to one task before sessions merge.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            **(self._disk_options() if self.state_on_disk else {}),
        }

    def _disk_options(self) -> dict[str, str]:
        """Return RocksDB options: changelogs for processing-time triggers, snapshots for backlogs.

        A backlog inserts and deletes far more entries than it keeps. A restart would replay them
        all from a changelog, and without compaction every later batch would scan past them.
        Backlogs also skip tracking `numRowsTotal`, which costs a lookup per insert and delete.
        """
        is_periodic = bool(self.trigger)
        return {
            f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
                is_periodic
            ).lower(),
            f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": str(
                is_periodic
            ).lower(),
            f"{_STATE_STORE_PREFIX}.rocksdb.compactOnCommit": str(
                not is_periodic
            ).lower(),
        }
