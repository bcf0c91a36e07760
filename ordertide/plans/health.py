"""Output table health checks: readability, file inventory and row previews."""

import re
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, xxhash64

from ordertide.operators.ranking import top_n_per_group
from ordertide.plans.outputs import OUTPUTS, OutputTable, build_outputs_from_archive
from ordertide.session import run_concurrently
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.inputs import create_literal_df

# Spark error classes that indicate a problem with the stored files rather than the cluster.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_SCHEMAS|UNABLE_TO_INFER_SCHEMA"
    "|CONFLICTING_(DIRECTORY|PARTITION)|INVALID_PARTITION_VALUE|PARQUET_TYPE"
)


def table_status(table: DatePartitionedTable) -> tuple[str, int | None]:
    """Return a table's status (missing, unreadable, empty or populated) and row count if readable.

    Every column is read, since a plain count uses only the footers and would miss corrupt pages.
    Parquet with mismatched columns, which Spark reads as nulls, is also reported as unreadable.
    Failures unrelated to the table, such as a lost executor, are re-raised.
    """
    if not table.path.exists():
        return "missing", None
    try:
        df = table.read()
        aggregates = count("*"), count("window_start"), F.max(xxhash64(*df.columns))
        row_count, rows_with_window, _ = df.agg(*aggregates).first()
        if not row_count:
            return "empty", 0
        stored_columns = table.spark.read.parquet(str(table.path)).columns
    except (PySparkException, Py4JJavaError) as error:
        if not _CORRUPTION_ERROR_PATTERN.search(str(error)):
            raise
        return "unreadable", None
    matches_schema = rows_with_window == row_count and set(df.columns) <= set(
        stored_columns
    )
    return ("populated", row_count) if matches_schema else ("unreadable", None)


def verify_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Report each output table's status, and whether all, some or none of the tables are readable.

    A streaming output table is expected to be empty until its first window closes.
    """
    checks = (partial(table_status, output.under(spark, root)) for output in OUTPUTS)
    results = run_concurrently(spark, checks)
    statuses = [(output.name, *status) for output, status in zip(OUTPUTS, results)]
    readable_count = sum(row_count is not None for _, _, row_count in statuses)
    verdict = {0: "none", len(OUTPUTS): "all"}.get(readable_count, "some")
    report = create_literal_df(
        spark, statuses, "table_name string, status string, row_count bigint"
    )
    return report.withColumn("verdict", lit(verdict))


def _with_table_name(output: OutputTable, df: DataFrame) -> DataFrame:
    return df.select(lit(output.name).alias("table_name"), "*")


def output_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Count rows, data files and bytes per table and date to detect missing data or small files."""
    inventories = (
        _with_table_name(output, output.under(spark, root).inventory())
        for output in OUTPUTS
    )
    return reduce(DataFrame.unionByName, inventories)


def run_output_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the output tables from the archive and return their file inventory."""
    return output_file_inventory(spark, build_outputs_from_archive(spark, data_dir))


def preview_outputs(spark: SparkSession, root: str, num_rows: int = 5) -> DataFrame:
    """Return each output table's row count and first rows, sorted by latest window, then by ID."""
    sort_order = [desc("window_start"), asc("row_id")]

    def preview_table(output: OutputTable) -> DataFrame:
        table = output.under(spark, root).read()
        preview = table.select(
            "window_start",
            (col(output.row_id) if output.row_id else lit(None))
            .cast("string")
            .alias("row_id"),
            col(output.measure).cast("double").alias("measure"),
            table.agg(count("*")).scalar().alias("table_rows"),
        )
        return _with_table_name(output, preview.orderBy(*sort_order).limit(num_rows))

    previews = reduce(DataFrame.unionByName, map(preview_table, OUTPUTS))
    return top_n_per_group(previews, ["table_name"], sort_order, num_rows).select(
        "table_name",
        col("place").alias("row_no"),
        "window_start",
        "row_id",
        "measure",
        "table_rows",
    )


def run_preview_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the output tables from the archive and preview five rows of each."""
    return preview_outputs(spark, build_outputs_from_archive(spark, data_dir))
