"""Parquet tables with one current row per key, maintained by upserts."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    when,
)

from ordertide.session import state_partitions
from ordertide.sources.commits import CommitTable
from ordertide.sources.paths import StoragePath

_METADATA_COLUMNS = {
    "created_in": "bigint",
    "changed_in": "bigint",
    "removed": "boolean",
    "part": "int",
}

# Maps each partition directory name to its segments (one directory per commit), oldest first.
PartitionPaths = dict[str, list[StoragePath]]


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the change set, not the table size.

    Rows are partitioned by `date` if it is a key column, and otherwise hashed into `buckets` on
    the first key. The first upsert fixes the bucket count, which defaults to the number of state
    partitions.

    An upsert commits only the changed rows, and reads resolve the current row for each key. Once
    a partition has `fold_every` segments, its newer segments are compacted. Compaction skips a
    segment that is much larger than all newer ones combined, and covers only a fraction of the
    partitions at a time, so no upsert rewrites most of the table. Null is a valid key value.

    By default the last upsert wins. With `newest_by`, the row with the greatest value in that
    column wins regardless of arrival order, and ties keep the existing row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: str | None = None,
        fold_every: int = 16,
        buckets: int | None = None,
    ):
        if fold_every < 2:
            raise ValueError("a fold takes at least two commits")
        metadata_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _METADATA_COLUMNS.items()
        )
        self.log = CommitTable(spark, path, f"{schema}, {metadata_schema}", ["part"])
        self.keys = keys
        self.newest_by = newest_by
        self.fold_every = fold_every
        self._first_note = {"buckets": buckets or state_partitions(spark), "older": {}}

    def upsert(
        self, commit_number: int, df: DataFrame, remove: Column | None = None
    ) -> None:
        """Atomically upsert one row per key, ignoring commit numbers that do not increase.

        Rows that match `remove` delete their keys from the table.
        """
        if commit_number < self.log.next_number():
            return
        buckets, segments = self._layout()
        changes = df.withColumns(
            {
                "created_in": lit(commit_number).cast("bigint"),
                "changed_in": lit(commit_number).cast("bigint"),
                "removed": lit(False) if remove is None else remove,
                "part": self._part(buckets),
            }
        )
        retained = self._left_by_folding(segments)
        if to_compact := {
            part: segments[part][len(paths) :] for part, paths in retained.items()
        }:
            merged = self._newest(self._scan(to_compact).unionByName(changes))
            # Tombstones must be kept as long as an older segment may still contain the key.
            is_fully_compacted = _partition_dir_name().isin(
                [part for part in to_compact if not retained[part]]
            )
            changes = merged.filter(~(col("removed") & is_fully_compacted))
        prior_commits = {
            part: [p.parent.name for p in paths]
            for part, paths in (segments | retained).items()
        }
        if self.log.commit(
            commit_number, changes, {"buckets": buckets, "older": prior_commits}
        ):
            # Keep the segments just compacted until the next upsert, for in-flight reads.
            referenced = {
                segment.parent.name for paths in segments.values() for segment in paths
            }
            self.log.release(
                [c for c in self.log.commits()[:-1] if c.folder.name not in referenced]
            )

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Return stored rows, including superseded ones. Unlike `read`, this needs no shuffle.

        If `near` is given, the scan is pruned to the partitions that its keys map to.
        """
        buckets, segments = self._layout()
        if near is not None and segments:
            partitions = (
                near.withColumn("part", self._part(buckets))
                .select(_partition_dir_name())
                .distinct()
            )
            segments = {
                part: segments.get(part, []) for (part,) in partitions.collect()
            }
        return self._scan(segments).drop("part")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.read_with_history().drop("created_in", "changed_in")

    def read_with_history(self) -> DataFrame:
        """Return the current rows with their `created_in` and `changed_in` commit numbers."""
        return self._newest(self.versions()).filter(~col("removed")).drop("removed")

    def plus(
        self, deltas: DataFrame, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the stored values plus `deltas` for each key in `deltas`, ignoring nulls.

        `prefilter` drops as many stored rows with other keys as it can before the shuffle.
        """
        is_delta = col("changed_in").isNull()

        def compute_total(name: str) -> Column:
            stored_value = max_by(when(~col("removed"), col(name)), "changed_in")
            delta_sum = F.sum(when(is_delta, col(name)))
            return coalesce(stored_value + delta_sum, stored_value, delta_sum).alias(
                name
            )

        totals = [
            compute_total(name) for name in deltas.columns if name not in self.keys
        ]
        combined = deltas.unionByName(
            prefilter(self.versions(deltas)), allowMissingColumns=True
        )
        merged = combined.groupBy(*self.keys).agg(
            bool_or(is_delta).alias("_changed"), *totals
        )
        return merged.filter("_changed").drop("_changed")

    def read_upsert(self, commit_number: int) -> DataFrame:
        """Return the rows written by the latest upsert, given its commit number."""
        df = self.log.read(
            [commit for commit in [self.log.find(commit_number)] if commit]
        )
        return df.filter(col("changed_in") == commit_number).drop(*_METADATA_COLUMNS)

    def _part(self, buckets: int) -> Column:
        return (
            unix_date("date")
            if "date" in self.keys
            else pmod(F.hash(self.keys[0]), buckets)
        )

    def _layout(self) -> tuple[int, PartitionPaths]:
        """Return the bucket count and the segments the latest commit references, then its own."""
        latest = self.log.commits()[-1:]
        metadata = latest[0].note() if latest else self._first_note
        segments = {
            part: [self.log.path / commit / part for commit in commits]
            for part, commits in metadata["older"].items()
        }
        for segment in latest[0].folder.glob("part=*") if latest else []:
            segments.setdefault(segment.name, []).append(segment)
        return metadata["buckets"], segments

    def _left_by_folding(self, segments: PartitionPaths) -> PartitionPaths:
        """Return the segments to retain in the most fragmented partitions due for compaction."""

        def select_retained(paths: list[StoragePath]) -> list[StoragePath]:
            sizes = [segment.size() for segment in paths]
            count = len(paths) - 2
            while count and sizes[count - 1] <= 2 * sum(sizes[count:]):
                count -= 1
            return paths[:count]

        candidates = [
            part for part, paths in segments.items() if len(paths) >= self.fold_every
        ]
        candidates.sort(key=lambda part: -len(segments[part]))
        return {
            part: select_retained(segments[part])
            for part in candidates[: ceil(len(segments) / self.fold_every)]
        }

    def _scan(self, segments: PartitionPaths) -> DataFrame:
        return self.log.read_folders(
            [segment for paths in segments.values() for segment in paths]
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        changed_in = col("changed_in")
        precedence = (
            struct(self.newest_by, -changed_in) if self.newest_by else changed_in
        )
        value_columns = [
            name for name in versions.columns if name not in (*self.keys, "created_in")
        ]
        merged = versions.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), precedence).alias("_row"),
            F.min("created_in").alias("created_in"),
        )
        return merged.select("*", "_row.*").select(*versions.columns)


def _partition_dir_name() -> Column:
    return concat(lit("part="), "part")
