"""Ingest the JSON Lines files that producers upload after an outage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import all_not_null
from ordertide.model import EVENT_FIELDS, EVENT_SCHEMA
from ordertide.operators.decoding import decode_and_validate
from ordertide.operators.windows import with_date
from ordertide.streaming.runner import start_job
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import append_by_date, read_appended_table

EVENTS_TABLE = "spooled_events"
EVENTS_SCHEMA = f"file_name string, {EVENT_SCHEMA}"
REJECTS_TABLE = "rejected_lines"
REJECTS_SCHEMA = (
    "file_name string, landed_at timestamp, line_text string, reason string"
)

# The partition directory value that Spark writes for an empty string.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _extract_upload_name(uri: Column) -> Column:
    parent_dir = _percent_decode(substring_index(substring_index(uri, "/", -2), "/", 1))
    partition_value = substring_index(parent_dir, "=", -1)
    return (
        when(
            ~parent_dir.startswith("file_name="),
            _percent_decode(substring_index(uri, "/", -1)),
        )
        .when(partition_value == _EMPTY_PARTITION, "")
        .otherwise(_percent_decode(partition_value))
    )


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from a landing directory, adding `file_name` and `landed_at` columns.

    An upload is either a single file or a `file_name=NAME` directory of part files.
    """
    lines = spark.readStream.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        _extract_upload_name(col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
    )


def sort_lines(lines: DataFrame, settings: StreamSettings) -> list[DataStreamWriter]:
    """Append valid lines as typed events and quarantine invalid lines with their raw text."""
    validated = decode_and_validate(lines, "line_text")
    events = validated.filter(col("reason").isNull()).select("file_name", *EVENT_FIELDS)
    rejects = validated.filter(all_not_null("reason")).select(*lines.columns, "reason")
    return [
        append_by_date(with_date(events, "event_time"), settings, EVENTS_TABLE),
        append_by_date(with_date(rejects, "landed_at"), settings, REJECTS_TABLE),
    ]


def summarize_ingested_files(spark: SparkSession, root: str) -> DataFrame:
    """Return total, valid and rejected line counts and the event-time range per ingested file."""
    events = read_appended_table(spark, root, EVENTS_TABLE, EVENTS_SCHEMA)
    rejects = read_appended_table(spark, root, REJECTS_TABLE, REJECTS_SCHEMA)
    return (
        events.unionByName(rejects, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count("event_time").alias("valid_count"),
            count("reason").alias("rejected_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def ingest_spool_files(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Incrementally ingest new files into `root` and summarize all files ingested so far."""
    start_job(
        sort_lines,
        read_landing_stream(spark, landing_dir),
        StreamSettings(root, trigger=None),
    ).wait()
    return summarize_ingested_files(spark, root)
