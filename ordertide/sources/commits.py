"""Parquet tables with numbered commits that make batch retries idempotent."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.inputs import create_literal_df
from ordertide.sources.paths import RETIRED, ManagedDirectory, StoragePath

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """A completed write."""

    number: int
    folder: StoragePath

    def note(self) -> dict:
        """Return the metadata stored in the commit marker."""
        return (self.folder / _COMMIT_MARKER).read_json()


class CommitTable:
    """A table of `commit=NUMBER-ATTEMPT` directories. Supports one writer at a time.

    Each attempt writes to its own directory, which becomes visible once its commit marker exists.
    Interrupted attempts are therefore ignored, and retries need no cleanup. Within a commit, rows
    are partitioned by the optional `partition_by` columns, which must come last in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self._written: dict[int, ManagedDirectory] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._matching("*")

    def find(self, number: int) -> Commit | None:
        """Return the commit with the given number, or None if it does not exist."""
        return next(iter(self._matching(f"{number:012d}-*")), None)

    def next_number(self) -> int:
        """Return the next commit number, starting from 0."""
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def commit(
        self, number: int, df: DataFrame, metadata: dict | None = None
    ) -> Commit | None:
        """Write `df` and `metadata` as commit `number`, unless that commit already exists.

        For a partitioned table, an empty DataFrame produces no commit and no directory.
        """
        if existing := self.find(number):
            return existing
        commit_dir = ManagedDirectory(self.path, f"commit={number:012d}-")
        with commit_dir.discarded_on_failure():
            df.write.partitionBy(*self.partition_by).parquet(str(commit_dir))
        if self.partition_by and not commit_dir.glob("*=*"):
            commit_dir.discard()
            return None
        (commit_dir / _COMMIT_MARKER).write_json(metadata or {})
        self._written[number] = commit_dir
        return Commit(number, commit_dir)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        selected_commits = self.commits() if commits is None else commits
        return self.read_folders([commit.folder for commit in selected_commits])

    def read_folders(self, paths: Sequence[StoragePath]) -> DataFrame:
        """Read the given commit directories, or partition directories within commits."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(*map(str, paths)).drop("commit")

    def release(self, commits: Iterable[Commit]) -> None:
        """Remove commits: delete those this instance wrote and move the rest to `_retired`."""
        for commit in commits:
            if owned_dir := self._written.pop(commit.number, None):
                owned_dir.discard()
            else:
                commit.folder.move_to(self.path / RETIRED / commit.folder.name)

    def _matching(self, pattern: str) -> list[Commit]:
        paths = [
            marker.parent
            for marker in self.path.glob(f"commit={pattern}/{_COMMIT_MARKER}")
        ]
        return [
            Commit(int(p.name.removeprefix("commit=").split("-")[0]), p) for p in paths
        ]
