"""Idempotent incremental loads into stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordertide.functions.events import all_not_null
from ordertide.functions.times import DAY, is_on_epoch_days
from ordertide.model import (
    ARCHIVE_ORDER,
    DETAILS_SCHEMA,
    EVENT_DETAILS,
    EVENT_FIELDS,
    EVENT_KEY,
    EVENT_SCHEMA,
    LOG_ORDER,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    SPOOL_ORDER,
    VALUE_DETAILS,
    WINDOW,
)
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import (
    deduplicate_events,
    latest_per_key,
    find_duplicate_candidates,
    filter_new_events,
)
from ordertide.operators.windows import customer_value, with_date
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.sources.dated import (
    DatePartitionedTable,
    collect_distinct_dates,
    rebalance_by_date,
)
from ordertide.sources.inputs import read_archive, read_messages, read_spool
from ordertide.sources.keyed import KeyedTable
from ordertide.sources.workspace import materialized, new_workspace

HISTORY_SCHEMA = f"{EVENT_SCHEMA}, {POSITION_SCHEMA}, date date"
ORDER_STATE_SCHEMA = f"order_id string, event_time timestamp, {DETAILS_SCHEMA}"


def order_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the state table keyed by order, where only a newer event replaces the stored row."""
    return KeyedTable(
        spark, path, ORDER_STATE_SCHEMA, ["order_id"], newest_by="event_time"
    )


def merge_order_state(state_table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Upsert each order's latest event from `messages`; return the table with an `action` column.

    `action` is "inserted", "updated" or "unchanged".
    """
    commit_number = state_table.log.next_number()
    state_table.upsert(
        commit_number, latest_per_key(decode(messages), ["order_id"], LOG_ORDER)
    )
    action = (
        when(col("created_in") == commit_number, "inserted")
        .when(col("changed_in") == commit_number, "updated")
        .otherwise("unchanged")
    )
    return (
        state_table.read_with_history()
        .withColumn("action", action)
        .drop("created_in", "changed_in")
    )


def run_merge_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the order state table from the archive, then merge in the message log."""
    state_table = order_state_table(spark, new_workspace(spark, "order-states"))
    state_table.upsert(
        0, latest_per_key(read_archive(spark, data_dir), ["order_id"], ARCHIVE_ORDER)
    )
    return merge_order_state(state_table, read_messages(spark, data_dir))


def _select_timestamped_events(events: DataFrame, *columns: str) -> DataFrame:
    return with_date(
        events.filter(all_not_null("event_time")).select(*columns), "event_time"
    )


def history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the date-partitioned table of timestamped events and their log positions, if any."""
    return DatePartitionedTable(spark, path, HISTORY_SCHEMA)


def initialize_history(archive: DataFrame, path: str) -> DatePartitionedTable:
    """Initialize the event history from timestamped archive rows, with null log positions."""
    history = history_table(archive.sparkSession, path)
    with_null_positions = archive.withColumns(
        {name: lit(None).cast("bigint") for name in POSITION_COLUMNS}
    )
    history.replace_all(
        _select_timestamped_events(
            with_null_positions, *EVENT_FIELDS, *POSITION_COLUMNS
        )
    )
    return history


def append_new_events(history: DatePartitionedTable, messages: DataFrame) -> None:
    """Append events missing from the history, scanning only the matching date partitions."""
    with materialized(
        _select_timestamped_events(decode(messages), *EVENT_FIELDS, *LOG_ORDER)
    ) as incoming:
        existing = find_duplicate_candidates(history.read(), incoming)
        new_events = filter_new_events(
            incoming, existing, LOG_ORDER, [*EVENT_DETAILS, *POSITION_COLUMNS]
        )
        history.append(
            _select_timestamped_events(new_events, *EVENT_FIELDS, *POSITION_COLUMNS)
        )


def run_append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize history from the archive, load the message log, and return the appended events."""
    history = initialize_history(
        read_archive(spark, data_dir), new_workspace(spark, "history")
    )
    append_new_events(history, read_messages(spark, data_dir))
    return history.read().filter(all_not_null("msg_offset"))


def backfill_customer_value(
    table: DatePartitionedTable,
    archive: DataFrame,
    spool: DataFrame,
    window: timedelta = WINDOW,
) -> list[str]:
    """Backfill customer value from uploaded lines and return the affected dates as strings.

    Affected partitions are recomputed from the archive and the new events, then overwritten.
    This makes the backfill idempotent, but `spool` must contain all uploads so far.
    """
    if DAY % window:
        raise ValueError(
            "dates can only be replaced one by one if no window spans midnight"
        )
    fields = (*EVENT_KEY, *VALUE_DETAILS)
    spool_events = _select_timestamped_events(
        decode(spool, fields, "line_text"), *fields, *SPOOL_ORDER
    )
    with materialized(spool_events) as uploaded:
        existing = find_duplicate_candidates(
            _select_timestamped_events(archive, *EVENT_KEY), uploaded
        )
        with materialized(
            filter_new_events(uploaded, existing, SPOOL_ORDER, VALUE_DETAILS)
        ) as new_events:
            affected_dates = collect_distinct_dates(with_date(new_events, "event_time"))
            affected_events = archive.filter(
                is_on_epoch_days("event_time", list(affected_dates))
            )
            archived = deduplicate_events(affected_events, ARCHIVE_ORDER, VALUE_DETAILS)
            table.replace_dates(
                rebalance_by_date(
                    customer_value(archived.unionByName(new_events), window)
                )
            )
    return list(affected_dates.values())


def run_backfill_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer value from the archive, backfill the uploads, and return the whole table."""
    archive = read_archive(spark, data_dir)
    table = CUSTOMER_VALUE.under(spark, new_workspace(spark, "outputs"))
    table.append(
        customer_value(deduplicate_events(archive, ARCHIVE_ORDER, VALUE_DETAILS))
    )
    affected_dates = backfill_customer_value(
        table, archive, read_spool(spark, data_dir)
    )
    return table.read().withColumn(
        "rewritten", col("date").cast("string").isin(affected_dates)
    )
