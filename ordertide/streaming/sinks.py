"""Streaming sinks with one checkpoint per table and idempotent batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.inputs import create_literal_df
from ordertide.sources.paths import StoragePath
from ordertide.sources.workspace import cached
from ordertide.streaming.settings import StreamSettings

# Name of the observed metric in a query's progress that counts the rows appended per batch.
WRITTEN = "written"


def _require_matching_checkpoint(
    spark: SparkSession, settings: StreamSettings, table_name: str
) -> None:
    """Raise if an existing table has no checkpoint: new batches would be skipped as committed."""
    table_path = StoragePath(spark, settings.table(table_name))
    checkpoint = settings.checkpoint(table_name)
    if table_path.glob("{_spark_metadata/*,_last-batch-*,commit=*}"):
        if not StoragePath(spark, checkpoint).exists():
            raise ValueError(
                f"{table_path} was written by a stream whose checkpoint is not {checkpoint}"
            )
    elif table_path.glob("date=*") and not table_path.glob("_staged/*/_READY"):
        raise ValueError(
            f"{table_path} was written in batch; start afresh to stream into it"
        )


def _repartition_by_hash(df: DataFrame, settings: StreamSettings) -> DataFrame:
    """Hash-partition if `files_per_batch` is set. Round-robin's pre-sort would lose row order."""
    num_files = settings.files_per_batch
    return df.repartition(num_files, *df.columns) if num_files else df


def append_by_date(
    df: DataFrame, settings: StreamSettings, table_name: str
) -> DataStreamWriter:
    """Append finalized rows exactly once to a date-partitioned table using Spark's file sink."""
    _require_matching_checkpoint(df.sparkSession, settings, table_name)
    return (
        _repartition_by_hash(df, settings)
        .writeStream.format("parquet")
        .queryName(settings.table(table_name))
        .outputMode("append")
        .partitionBy("date")
        .options(
            path=settings.table(table_name),
            checkpointLocation=settings.checkpoint(table_name),
        )
    )


def for_each_batch(
    df: DataFrame,
    settings: StreamSettings,
    table_name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to `handler`. The last batch is replayed after a failure."""
    _require_matching_checkpoint(df.sparkSession, settings, table_name)
    writer = (
        df.writeStream.queryName(settings.table(table_name))
        .outputMode(mode)
        .foreachBatch(handler)
    )
    return writer.option("checkpointLocation", settings.checkpoint(table_name))


def append_batch(
    df: DataFrame, batch_id: int, settings: StreamSettings, table_name: str
) -> None:
    """Append `df` exactly once to a plain date-partitioned table. Call from a batch handler."""
    table = DatePartitionedTable(
        df.sparkSession, settings.table(table_name), df.schema.toDDL()
    )
    table.append_batch(batch_id, _repartition_by_hash(df, settings))


def append_without_metadata_log(
    df: DataFrame,
    settings: StreamSettings,
    table_name: str,
    mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Append like `append_by_date`, but without the file sink's `_spark_metadata` log.

    Any Parquet reader can therefore read the table, and it can be compacted and expired in place.
    `finish` is a final transform of each batch as a static DataFrame, which it may read repeatedly.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if finish is None:
            return append_batch(batch_df, batch_id, settings, table_name)
        with cached(batch_df):
            return append_batch(finish(batch_df), batch_id, settings, table_name)

    observed_df = df if finish else df.observe(WRITTEN, count("*").alias("rows"))
    writer = for_each_batch(observed_df, settings, table_name, write_batch, mode)
    StoragePath(df.sparkSession, settings.table(table_name)).make_folder()
    return writer


def read_appended_table(
    spark: SparkSession, output_root: str, table_name: str, schema: str
) -> DataFrame:
    """Read the rows appended to a table so far, without the partition column."""
    table = DatePartitionedTable(
        spark, f"{output_root}/{table_name}", f"{schema}, date date"
    )
    return (
        table.read().drop("date")
        if table.path.exists()
        else create_literal_df(spark, [], schema)
    )
