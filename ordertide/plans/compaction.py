"""Compaction of the small files that frequent appends leave in a date-partitioned table."""

from collections.abc import Sequence
from itertools import accumulate, chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, create_map, lit, pmod, unix_date

from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def _lookup_by_date(values: dict[int, int]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values.items())))[unix_date("date")]


def _spread_over_files(df: DataFrame, file_counts: dict[int, int]) -> DataFrame:
    """Repartition to one partition per output file, so a large date is written in parallel."""
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_id = _lookup_by_date(offsets) + pmod(
        F.hash(*df.columns), _lookup_by_date(file_counts)
    )
    return df.repartitionById(sum(file_counts.values()), file_id)


def compact(
    table: DatePartitionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_by: Sequence[str] = ("window_start",),
) -> DataFrame:
    """Compact partitions into files of about `target_bytes`; return file counts before and after.

    The new files replace the old ones only if each partition's row count is unchanged.
    Partitions at or below their target file count are skipped. Any stream writing to the table
    must be stopped during compaction, and can then resume from its checkpoint.
    """
    before = materialize(table.inventory())
    partitions = before.withColumn("date", unix_date("date")).collect()
    fragmented = [
        p for p in partitions if p.file_count > ceil(p.total_bytes / target_bytes)
    ]

    def validate_row_counts(compacted: DataFrame) -> None:
        row_counts = dict(compacted.groupBy(unix_date("date")).count().collect())
        if row_counts != {p.date: p.row_count for p in fragmented}:
            raise RuntimeError(f"the rows of {table.path} changed during compaction")

    table.recover()
    if fragmented:
        file_counts = {p.date: ceil(p.total_bytes / target_bytes) for p in fragmented}
        df = _spread_over_files(
            table.read().filter(unix_date("date").isin(*file_counts)), file_counts
        )
        table.replace_dates(
            df.sortWithinPartitions("date", *sort_by), validate_row_counts
        )

    after = table.inventory().select(
        "date", "row_count", col("file_count").alias("files_after")
    )
    return before.select("date", col("file_count").alias("files_before")).join(
        after, "date"
    )


def compact_latest_orders(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the latest-orders table and return row, order and file counts per date."""
    file_stats = compact(table, target_bytes)
    order_counts = (
        table.read()
        .groupBy("date")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    return file_stats.join(order_counts, "date").select(
        "date", "row_count", "order_count", "files_before", "files_after"
    )
