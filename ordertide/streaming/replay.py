"""Replay a stored message log through a job, as one backlog or as deliveries in arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.functions.times import HOUR, midnight, slot
from ordertide.sources.inputs import input_path, read_messages
from ordertide.sources.paths import StoragePath
from ordertide.sources.topics import FileTopic
from ordertide.sources.workspace import new_workspace, scratch_folder
from ordertide.streaming.runner import Job, RunningJob, start_job
from ordertide.streaming.settings import StreamSettings

# File systems that support atomic directory renames.
_ATOMIC_RENAME = {"file", "hdfs", "viewfs"}

# A row group is read by one task. At Parquet's default 128 MB, that would be millions of payloads.
_ROW_GROUP_BYTES = 1 << 20


def get_log_topic(data_dir: str) -> FileTopic:
    """Return the message log in `data_dir` as a file topic."""
    return FileTopic(input_path(data_dir, "order_messages"))


def replay_backlog(spark: SparkSession, data_dir: str, job: Job) -> str:
    """Run `job` on the whole log in one batch, so no event is late. Return its output root."""
    settings = StreamSettings(new_workspace(spark, "stream"), trigger=None)
    start_job(job, get_log_topic(data_dir).read_stream(spark), settings).wait()
    return settings.output_root


def delivery_by_hour() -> Column:
    """Return each message's delivery ID as its send time in whole hours since the epoch."""
    return slot("msg_timestamp", HOUR)


def delivery_by_cutoff(cutoff_date: date) -> Column:
    """Assign messages sent before `cutoff_date` to delivery 0 and the rest to delivery 1."""
    return (col("msg_timestamp") >= midnight(cutoff_date)).cast("int")


class Deliveries:
    """Stages messages in `folder`, partitioned by delivery ID, and publishes them to `topic`."""

    def __init__(self, messages: DataFrame, folder: StoragePath):
        self._spark = messages.sparkSession
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        writer = messages.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(str(self._waiting))
        self._inbox.make_folder()
        self.numbers = sorted(
            int(p.name.split("=")[1]) for p in self._waiting.glob("delivery=*")
        )
        self.topic = FileTopic(str(self._inbox))

    def halves(self) -> tuple[list[int], list[int]]:
        """Split the sorted delivery IDs into a first and second half."""
        midpoint = len(self.numbers) // 2
        return self.numbers[:midpoint], self.numbers[midpoint:]

    def _deliver(self, delivery_id: int) -> None:
        if (staged_path := self._waiting / f"delivery={delivery_id}").exists():
            staged_path.move_to(self._inbox / staged_path.name)

    def steps(
        self, job: Job, settings: StreamSettings, delivery_ids: Sequence[int]
    ) -> Iterator[tuple[int, RunningJob]]:
        """Start `job` and yield `(delivery_id, running_job)` once each delivery is fully processed.

        Object stores lack atomic directory renames, so there the job is stopped between deliveries.
        """
        runs = (
            [delivery_ids]
            if self._inbox.scheme in _ATOMIC_RENAME
            else [[i] for i in delivery_ids]
        )
        eager_settings = replace(settings, trigger=timedelta(0))
        for run in runs or [[]]:
            for first_id in run[:1]:
                self._deliver(first_id)
            with start_job(
                job, self.topic.read_stream(self._spark), eager_settings
            ) as running_job:
                for delivery_id in run:
                    self._deliver(delivery_id)
                    running_job.catch_up()
                    yield delivery_id, running_job

    def feed(
        self, job: Job, settings: StreamSettings, delivery_ids: Sequence[int]
    ) -> None:
        """Start `job`, process the given deliveries sequentially, and stop it."""
        for _ in self.steps(job, settings, delivery_ids):
            pass


@contextmanager
def deliveries_of(
    spark: SparkSession, data_dir: str, delivery_col: Column
) -> Iterator[Deliveries]:
    """Yield a temporary copy of the message log, partitioned into deliveries by `delivery_col`."""
    with scratch_folder(spark, "deliveries") as folder:
        yield Deliveries(
            read_messages(spark, data_dir).withColumn("delivery", delivery_col), folder
        )


def replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    delivery_col: Column,
    restart: bool = False,
) -> str:
    """Replay the log through `job` by ascending `delivery_col`, one full delivery at a time.

    With `restart`, the job is stopped halfway and resumed from its checkpoints. Returns
    the job's output root.
    """
    settings = StreamSettings(new_workspace(spark, "stream"))
    with deliveries_of(spark, data_dir, delivery_col) as deliveries:
        for delivery_ids in deliveries.halves() if restart else [deliveries.numbers]:
            deliveries.feed(job, settings, delivery_ids)
    return settings.output_root


def replay_hourly(
    spark: SparkSession, data_dir: str, job: Job, restart: bool = False
) -> str:
    """Run `job` on one delivery per hour in which messages were sent. Return its output root."""
    return replay_deliveries(spark, data_dir, job, delivery_by_hour(), restart)
