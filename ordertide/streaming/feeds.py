"""Streaming jobs that emit rows immediately: publishing, the audit trail and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.times import HOUR, floor_time, utc_date
from ordertide.model import (
    DETAILS_SCHEMA,
    EVENT_FIELDS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from ordertide.operators.decoding import decode
from ordertide.plans.intake import publish_events
from ordertide.sources.dated import DatePartitionedTable
from ordertide.sources.topics import Topic
from ordertide.streaming.events import deduplicate_update_mode
from ordertide.streaming.replay import replay_backlog, replay_hourly
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import (
    append_by_date,
    append_without_metadata_log,
    for_each_batch,
    read_appended_table,
)

AUDIT_TABLE = "message_audit"
AUDIT_SCHEMA = f"topic string, {POSITION_SCHEMA}, order_id string, event_type string"

DISTINCT_TABLE = "distinct_events"
DISTINCT_SCHEMA = (
    f"order_id string, event_time timestamp, {DETAILS_SCHEMA}, delivery_hour timestamp"
)


def publish(
    events: DataFrame, settings: StreamSettings, topic: Topic
) -> list[DataStreamWriter]:
    """Publish an event stream to a topic at least once. Consumers deduplicate retried sends."""
    name = f"published/{topic.name}"
    return [
        for_each_batch(
            events, settings, name, lambda batch_df, _: publish_events(batch_df, topic)
        )
    ]


def message_audit(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Record each message's position, order ID and event type, even if duplicate or malformed."""
    fields = ("order_id", "event_type")
    message_date = utc_date("msg_timestamp").alias("date")
    audit_records = decode(messages, fields).select(
        "topic", *POSITION_COLUMNS, *fields, message_date
    )
    return [append_by_date(audit_records, settings, AUDIT_TABLE)]


def run_stream_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return the audit trail."""
    root = replay_backlog(spark, data_dir, message_audit)
    return read_appended_table(spark, root, AUDIT_TABLE, AUDIT_SCHEMA)


def distinct_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the table of deduplicated on-time events, with the hour each was first sent."""
    return DatePartitionedTable(
        spark, f"{root}/{DISTINCT_TABLE}", f"{DISTINCT_SCHEMA}, date date"
    )


def distinct_events(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Append the first occurrence of each event, retaining state only for the watermark delay."""
    events = deduplicate_update_mode(messages, settings.delay).select(
        *EVENT_FIELDS,
        floor_time("msg_timestamp", HOUR).alias("delivery_hour"),
        utc_date("event_time").alias("date"),
    )
    return [
        append_without_metadata_log(events, settings, DISTINCT_TABLE, mode="update")
    ]


def run_stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches and return the deduplicated events."""
    root = replay_hourly(spark, data_dir, distinct_events)
    return distinct_table(spark, root).read().drop("date")
