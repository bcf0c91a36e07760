"""Message delivery audits: duplicates, offset gaps, acknowledgements and send failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    length,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
    when,
)

from ordertide.functions.events import all_not_null
from ordertide.functions.times import HOUR, floor_div, floor_time
from ordertide.model import (
    ACKNOWLEDGED,
    EVENT_DETAILS,
    EVENT_KEY,
    FAILED,
    LOG_ORDER,
    POSITION_COLUMNS,
    WINDOW,
)
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import first_per_key
from ordertide.operators.skew import find_hot_keys, salted_join
from ordertide.sources.inputs import read_acks, read_messages
from ordertide.sources.workspace import frees_its_steps, materialize


def _with_first_arrival(events: DataFrame) -> DataFrame:
    """Add a `first` struct with the `content` and `arrival` of each event's first occurrence.

    Hot event keys use an aggregation and a salted join instead of a window function.
    """
    occurrence = struct("content", "arrival")
    is_hot_key = find_hot_keys(events, EVENT_KEY)
    arrival_window = Window.partitionBy(*EVENT_KEY).orderBy("arrival")
    running_frame = arrival_window.rowsBetween(Window.unboundedPreceding, 0)
    with_first = events.withColumn("first", first(occurrence).over(running_frame))
    if is_hot_key is None:
        return with_first
    hot_events = events.filter(is_hot_key)
    first_arrivals = first_per_key(
        hot_events, EVENT_KEY, ["arrival"], [occurrence.alias("first")]
    )
    return with_first.filter(~is_hot_key).unionByName(
        salted_join(hot_events, first_arrivals, EVENT_KEY, is_hot_key)
    )


@frees_its_steps
def duplicate_report(messages: DataFrame) -> DataFrame:
    """Count untimed (null event time), first, resent and conflicting messages by hour and partition.

    A duplicate is resent if its content matches the first occurrence, and conflicting otherwise.
    """
    events = materialize(
        decode(messages).select(
            *EVENT_KEY,
            struct(*EVENT_DETAILS).alias("content"),
            struct(*LOG_ORDER).alias("arrival"),
            coalesce(length("msg_value"), lit(0)).alias("bytes"),
        )
    )
    kind = (
        when(col("arrival") == col("first.arrival"), "first")
        .when(col("content") == col("first.content"), "resent")
        .otherwise("conflicting")
    )
    with_event_time = _with_first_arrival(
        events.filter(all_not_null("event_time"))
    ).withColumn("kind", kind)
    without_event_time = events.filter(col("event_time").isNull()).withColumn(
        "kind", lit("untimed")
    )
    hour_start = floor_time("arrival.msg_timestamp", HOUR).alias("hour_start")
    return (
        without_event_time.unionByName(with_event_time.drop("first"))
        .groupBy(hour_start, col("arrival.msg_partition").alias("msg_partition"))
        .agg(
            count("*").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in ("untimed", "first", "resent", "conflicting")
            ),
        )
    )


def run_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent, conflicting and unusable messages in the log."""
    return duplicate_report(read_messages(spark, data_dir))


def _find_gaps_between_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Find gaps between adjacent offset ranges, each bounded by its `first` and `last` message."""
    previous_end = lag("last").over(
        Window.partitionBy(*keys).orderBy("first.msg_offset")
    )
    offset_before = col("lower.msg_offset")
    offset_after = col("first.msg_offset")
    gaps = ranges.withColumn("lower", previous_end).filter(
        offset_after - offset_before > 1
    )
    return gaps.select(
        "msg_partition",
        (offset_before + 1).alias("first_missing"),
        (offset_after - 1).alias("last_missing"),
        (offset_after - offset_before - 1).alias("missing_count"),
        col("lower.msg_timestamp").alias("time_before"),
        col("first.msg_timestamp").alias("time_after"),
    )


def offset_gaps(messages: DataFrame, slice_size: int = 4096) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition.

    Each offset slice is reduced to its bounds and row count before the shuffle. Offsets are unique
    within a partition, so only slices with fewer messages than offsets are checked row by row.
    """

    def build_bound(offset: Column, timestamp: Column) -> Column:
        return struct(offset.alias("msg_offset"), timestamp.alias("msg_timestamp"))

    offset = col("msg_offset")
    timestamp = col("msg_timestamp")
    slice_keys = ["msg_partition", "slice"]
    log = messages.select(*LOG_ORDER, floor_div(offset, slice_size).alias("slice"))
    slices = materialize(
        log.groupBy(*slice_keys).agg(
            build_bound(F.min(offset), min_by(timestamp, offset)).alias("first"),
            build_bound(F.max(offset), max_by(timestamp, offset)).alias("last"),
            (F.max(offset) - F.min(offset) >= count("*")).alias("has_holes"),
        )
    )
    candidates = log.join(
        slices.filter("has_holes").select(*slice_keys), slice_keys, "left_semi"
    )
    message_ranges = candidates.withColumns(
        {
            "first": build_bound(offset, timestamp),
            "last": build_bound(offset, timestamp),
        }
    )
    return _find_gaps_between_ranges(slices, "msg_partition").union(
        _find_gaps_between_ranges(message_ranges, *slice_keys)
    )


def run_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offsets that the streaming job silently skips."""
    return offset_gaps(read_messages(spark, data_dir))


def reconcile_acks(acks: DataFrame, messages: DataFrame) -> DataFrame:
    """The log positions that are lost, unacknowledged or hold something else than was sent.

    Some acknowledgement differs from the stored value exactly if the least or the greatest one
    does, so any number of them is reduced to one row before the join.
    """
    compare_columns = ("order_id", "event_type")
    join_keys = ["msg_offset", "msg_partition"]
    acked = (
        acks.filter((col("log_level") == ACKNOWLEDGED) & all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            lit(True).alias("acked"),
            *(F.min(name).alias(f"least_{name}") for name in compare_columns),
            *(F.max(name).alias(f"greatest_{name}") for name in compare_columns),
        )
    )
    stored = decode(messages, compare_columns).select(
        *join_keys, *compare_columns, lit(True).alias("stored")
    )

    def has_mismatch(name: str) -> Column:
        return (col(name) != col(f"least_{name}")) | (
            col(name) != col(f"greatest_{name}")
        )

    problem = (
        when(col("stored").isNull(), "lost")
        .when(col("acked").isNull(), "unacknowledged")
        .when(has_mismatch("order_id") | has_mismatch("event_type"), "mismatch")
    )
    return (
        acked.join(stored, join_keys, "full")
        .select(
            *POSITION_COLUMNS,
            problem.alias("problem"),
            col("least_order_id").alias("acked_order_id"),
            col("order_id").alias("stored_order_id"),
        )
        .filter(all_not_null("problem"))
    )


def run_reconcile_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer acknowledgements with the message log."""
    return reconcile_acks(read_acks(spark, data_dir), read_messages(spark, data_dir))


def send_failures(acks: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Compute the failure rate and most frequent cause per producer and window with a failed send.

    The cause is the first line of the error text. Duplicate log entries are counted once.
    """
    is_failure = col("log_level") == FAILED
    cause_counts = (
        acks.distinct()
        .groupBy(
            "publisher",
            floor_time("logged_at", window).alias("window_start"),
            when(is_failure, substring_index("error_text", "\n", 1)).alias("cause"),
        )
        .agg(count("*").alias("attempts"), count_if(is_failure).alias("failures"))
    )
    cause_sort_key = when(all_not_null("cause"), struct(-col("failures"), "cause"))
    return (
        cause_counts.groupBy("publisher", "window_start")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.sum("failures").alias("failure_count"),
            (F.sum("failures") / F.sum("attempts")).alias("failure_rate"),
            min_by("cause", cause_sort_key).alias("top_cause"),
        )
        .filter(col("failure_count") > 0)
    )


def run_send_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and why each producer failed to publish."""
    return send_failures(read_acks(spark, data_dir))
