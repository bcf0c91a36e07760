"""Schemas and readers for the five input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from ordertide.model import EVENT_SCHEMA, MESSAGE_SCHEMA, POSITION_SCHEMA

ARCHIVE_SCHEMA = f"arrival_id bigint, {EVENT_SCHEMA}, received_at timestamp"
SPOOL_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, line_text string"
ACK_SCHEMA = (
    f"publisher string, logged_at timestamp, log_level string, topic string, {POSITION_SCHEMA}, "
    "order_id string, event_type string, error_text string"
)
COMMIT_SCHEMA = (
    "group_id string, topic string, msg_partition bigint, next_offset bigint, "
    "committed_at timestamp"
)
INPUT_SCHEMAS = {
    "order_archive": ARCHIVE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "spool_lines": SPOOL_SCHEMA,
    "send_acks": ACK_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
}


def input_path(data_dir: str, table: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed events as received, including duplicates and invalid records."""
    return _read(spark, data_dir, "order_archive")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored message log of the order topic."""
    return _read(spark, data_dir, "order_messages")


def read_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines that producers spooled to files during outages and uploaded later."""
    return _read(spark, data_dir, "spool_lines")


def read_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the producer acknowledgement log, with one entry per send attempt."""
    return _read(spark, data_dir, "send_acks")


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offsets committed by consumer groups."""
    return _read(spark, data_dir, "consumer_commits")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals without using a Python worker."""
    row_array = array(*(struct(*map(lit, row)) for row in rows))
    typed_array = row_array.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_array)).limit(len(rows))
