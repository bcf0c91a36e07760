"""Parquet tables partitioned into `date=YYYY-MM-DD` directories."""

from collections.abc import Callable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from ordertide.sources.paths import RETIRED, ManagedDirectory, StoragePath

_DATE_PARTITION_GLOB = "date=*"
_READY = "_READY"
_LAST_BATCH_PREFIX = "_last-batch-"


def collect_distinct_dates(df: DataFrame) -> dict[int, str]:
    """Collect the distinct `date` values as a mapping from epoch day to date string.

    There is at most one entry per calendar day, so the result is safe to collect.
    """
    dates = df.select(unix_date("date"), col("date").cast("string"))
    return dict(sorted(dates.distinct().collect()))


def rebalance_by_date(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by date before writing so Spark coalesces small partitions and splits large ones."""
    return df.hint("rebalance", *keys, "date")


class DatePartitionedTable:
    """A date-partitioned table that any Parquet reader can open. Supports one writer at a time.

    New files are written under `_staged`, marked ready, and only then moved into place. A failure
    before the marker is written leaves the table unchanged. After that, `read` sees the new rows
    and the next write completes the move. Overwritten or dropped partitions are kept under
    `_retired`. Both directories are under the table path unless `aside` sets another location.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, aside: str | None = None
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = schema
        self._aside = StoragePath(spark, aside or path)

    def last_batch(self) -> int | None:
        """The number of the last batch that a stream appended; None unless a stream writes here."""
        markers = self.path.glob(f"{_LAST_BATCH_PREFIX}*")
        return max(
            (int(marker.name.removeprefix(_LAST_BATCH_PREFIX)) for marker in markers),
            default=None,
        )

    def has_dates(self) -> bool:
        """Check whether the table has any date partitions."""
        return bool(self.path.glob(_DATE_PARTITION_GLOB))

    def read(self) -> DataFrame:
        """Read all committed rows. Filters on `date` use partition pruning."""
        return self._committed("*")

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows from `start_date` to `end_date`, inclusive."""
        return self.read().filter(col("date").between(start_date, end_date))

    def inventory(self) -> DataFrame:
        """Return the row count, file count and total bytes of committed data per date."""
        return (
            self._committed("date", "_metadata.file_path", "_metadata.file_size")
            .groupBy("date", "file_path", "file_size")
            .count()
            .groupBy("date")
            .agg(
                F.sum("count").alias("row_count"),
                count("*").alias("file_count"),
                F.sum("file_size").alias("total_bytes"),
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, creating the table if needed."""
        if self.last_batch() is not None:
            raise ValueError(
                f"a stream writes {self.path}, and may write the same windows"
            )
        self._prepare()
        rebalance_by_date(df).write.mode("append").partitionBy("date").parquet(
            str(self.path)
        )

    def append_batch(self, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch exactly once. An empty batch writes no data files.

        An already committed batch is still evaluated, since that is what advances streaming state.
        """
        self._prepare()
        if (
            last_batch_id := self.last_batch()
        ) is not None and batch_id <= last_batch_id:
            df.write.format("noop").mode("append").save()
        else:
            self._publish(self._stage(df), {"batch": batch_id})

    def replace_dates(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the date partitions present in `df`, with one file per Spark partition and date.

        `validate` receives the staged data before it is committed and can raise to abort the write.
        """
        self._prepare()
        self._publish(self._stage(df, validate), {"dropped": []})

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table. A table written by a stream becomes a batch table."""
        self._prepare()
        self._replace_by(self._stage(rebalance_by_date(df)))

    def adopt(self, partition_dirs: Sequence[StoragePath]) -> None:
        """Like `replace_all`, but move in existing date partitions from the same file system."""
        self._prepare()
        staging_dir = self._new_stage()
        for partition in partition_dirs:
            partition.move_to(staging_dir / partition.name)
        self._replace_by(staging_dir)

    def drop_before(self, cutoff_date: date) -> None:
        """Drop all partitions before `cutoff_date`, one whole partition at a time."""
        self._prepare()
        retired_dir = self._aside / RETIRED / f"expired-{uuid4().hex}"
        for partition in self.path.glob(_DATE_PARTITION_GLOB):
            if (
                partition.name < f"date={cutoff_date}"
                and not partition.name.startswith("date=+")
            ):
                partition.move_to(retired_dir / partition.name)

    def recover(self) -> None:
        """Complete a write that was interrupted after its files were marked ready."""
        for staging_dir, metadata in self._ready_stages():
            self._move_into_place(staging_dir, metadata)
            staging_dir.move_to(self._aside / RETIRED / staging_dir.name / "_stage")

    def _prepare(self) -> None:
        if (self.path / "_spark_metadata").exists():
            raise ValueError(
                f"Spark's file sink writes {self.path}; readers see only its files"
            )
        self.path.make_folder()
        self.recover()

    def _new_stage(self) -> ManagedDirectory:
        return ManagedDirectory(self._aside / "_staged", "write-")

    def _stage(
        self, df: DataFrame, validate: Callable | None = None
    ) -> ManagedDirectory:
        staging_dir = self._new_stage()
        with staging_dir.discarded_on_failure():
            df.write.partitionBy("date").parquet(str(staging_dir))
            if validate:
                validate(self._scan(staging_dir))
        return staging_dir

    def _replace_by(self, staging_dir: ManagedDirectory) -> None:
        existing = self.path.glob(f"{{{_DATE_PARTITION_GLOB},{_LAST_BATCH_PREFIX}*}}")
        dropped = [
            entry.name for entry in existing if not (staging_dir / entry.name).exists()
        ]
        self._publish(staging_dir, {"dropped": dropped})

    def _publish(self, staging_dir: ManagedDirectory, metadata: dict) -> None:
        (staging_dir / _READY).write_json(metadata)
        self._move_into_place(staging_dir, metadata)
        staging_dir.discard()

    def _move_into_place(self, staging_dir: StoragePath, metadata: dict) -> None:
        for name in self._outdated(staging_dir, metadata):
            if (self.path / name).exists():
                (self.path / name).move_to(
                    self._aside / RETIRED / staging_dir.name / name
                )
        for partition in staging_dir.glob(_DATE_PARTITION_GLOB):
            if not (self.path / partition.name).exists():
                partition.move_to(self.path / partition.name)
                continue
            for file in partition.glob("*.parquet"):
                file.move_to(self.path / partition.name / file.name)
        if "batch" in metadata:
            marker = self.path / f"{_LAST_BATCH_PREFIX}{metadata['batch']}"
            if (last_batch_id := self.last_batch()) is None:
                marker.write_json({})
            elif last_batch_id < metadata["batch"]:
                (self.path / f"{_LAST_BATCH_PREFIX}{last_batch_id}").move_to(marker)

    def _committed(self, *columns: str) -> DataFrame:
        df = self._scan(self.path).select(*columns)
        for staging_dir, metadata in self._ready_stages():
            stale_dates = [
                name.removeprefix("date=")
                for name in self._outdated(staging_dir, metadata)
            ]
            current_df = df.filter(~col("date").cast("string").isin(stale_dates))
            df = current_df.unionByName(self._scan(staging_dir).select(*columns))
        return df

    def _scan(self, path: StoragePath) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("ignoreCorruptFiles", False)
        return reader.parquet(str(path))

    def _ready_stages(self) -> list[tuple[StoragePath, dict]]:
        return [
            (marker.parent, marker.read_json())
            for marker in self._aside.glob(f"_staged/*/{_READY}")
        ]

    @staticmethod
    def _outdated(staging_dir: StoragePath, metadata: dict) -> list[str]:
        """List the entries an overwrite still has to remove. Empty for a micro-batch append."""
        if "batch" in metadata:
            return []
        return metadata["dropped"] + [
            path.name for path in staging_dir.glob(_DATE_PARTITION_GLOB)
        ]
