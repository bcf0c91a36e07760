"""Consumer groups: lag reporting and resuming from committed offsets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from ordertide.functions.events import all_not_null
from ordertide.functions.times import MINUTE, shift_time, slot
from ordertide.model import POSITION_COLUMNS, POSITION_SCHEMA
from ordertide.operators.decoding import decode
from ordertide.operators.skew import find_hot_keys, salted_join
from ordertide.operators.timeline import Timeline, running_max
from ordertide.sources.commits import CommitTable
from ordertide.sources.inputs import COMMIT_SCHEMA, read_commits, read_messages
from ordertide.sources.workspace import materialized, new_workspace

DELIVERED_SCHEMA = f"group_id string, topic string, {POSITION_SCHEMA}, order_id string, event_type string"

_MIN_OFFSET = -(2**63)
_MAX_OFFSET_BOUNDS = 64


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the partition's log end offset and the group's lag at each commit.

    Commits and messages are merged into one timeline per partition to take a running maximum
    of the offset. Messages have a null group, so they sort before commits with the same timestamp.
    """
    message_offsets = messages.select(
        "msg_partition", col("msg_timestamp").alias("at"), "msg_offset"
    )
    committed_offsets = commits.select(
        "msg_partition", col("committed_at").alias("at"), "group_id", "next_offset"
    )
    offset_events = (
        message_offsets.unionByName(committed_offsets, allowMissingColumns=True)
        .groupBy("at", "msg_partition", "group_id", "next_offset")
        .agg(F.max("msg_offset").alias("msg_offset"))
    )
    timeline = Timeline(["msg_partition"], ["at", "group_id"], slot("at", MINUTE))
    with_end_offset = timeline.annotate(
        offset_events, end_offset=running_max(col("msg_offset") + 1)
    )
    lag = col("end_offset") - col("next_offset")
    return with_end_offset.filter(all_not_null("group_id")).select(
        "group_id",
        "msg_partition",
        col("at").alias("committed_at"),
        "next_offset",
        "end_offset",
        when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
    )


def run_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag at every commit."""
    return consumer_lag(read_commits(spark, data_dir), read_messages(spark, data_dir))


def get_committed_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each group's latest commit for every log partition, or nulls if it has none.

    The latest commit is used even if it rewinds the offset.
    """
    latest_commits = commits.groupBy("group_id", "msg_partition").agg(
        F.max(struct("committed_at", "next_offset")).alias("last")
    )
    # The array size is bounded by the topic's partition count, regardless of message volume.
    partitions = messages.agg(collect_set("msg_partition")).scalar()
    groups = commits.select("group_id").distinct().withColumn("partitions", partitions)
    assignments = groups.select(
        "group_id", explode("partitions").alias("msg_partition")
    )
    committed_offsets = assignments.join(
        latest_commits, ["group_id", "msg_partition"], "left"
    )
    return committed_offsets.select("group_id", "msg_partition", "last.*")


def _build_unread_filter(committed_offsets: DataFrame) -> Column:
    """Build a pushdown predicate from the minimum committed offset of each partition.

    For topics with many partitions, those with similar offsets share a lower bound.
    """
    min_offsets = committed_offsets.groupBy("msg_partition").agg(
        F.min(coalesce("next_offset", lit(_MIN_OFFSET)))
    )
    sorted_offsets = sorted(
        (offset, partition) for partition, offset in min_offsets.collect()
    )
    chunk_size = len(sorted_offsets) // _MAX_OFFSET_BOUNDS + 1
    predicate = lit(False)
    for start in range(0, len(sorted_offsets), chunk_size):
        offsets, partitions = zip(*sorted_offsets[start : start + chunk_size])
        predicate |= col("msg_partition").isin(*partitions) & (
            col("msg_offset") >= offsets[0]
        )
    return predicate


def get_unread_messages(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return one row per group and message at or after the group's committed offset.

    The scan skips messages that every group has consumed. The rest are decoded once for all groups.
    """
    fields = ("order_id", "event_type")
    candidates = messages.filter(_build_unread_filter(committed_offsets))
    decoded = decode(candidates, fields).select("topic", *POSITION_COLUMNS, *fields)
    is_hot_partition = find_hot_keys(candidates, ["msg_partition"])
    joined = salted_join(
        decoded, committed_offsets, ["msg_partition"], is_hot_partition
    )
    unread = joined.filter(col("msg_offset") >= coalesce("next_offset", "msg_offset"))
    return unread.select("group_id", "topic", *POSITION_COLUMNS, *fields)


def _advanced(committed_offsets: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build offset commits past the delivered messages, timestamped after those they supersede."""
    join_keys = ["group_id", "msg_partition"]
    next_offsets = delivered.groupBy(*join_keys, "topic").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
    commit_time = greatest(
        current_timestamp(), shift_time("committed_at", timedelta(microseconds=1))
    )
    return next_offsets.join(
        committed_offsets.drop("next_offset"), join_keys
    ).withColumn("committed_at", commit_time)


def resume_from_commits(
    messages: DataFrame, commits: DataFrame, root: str
) -> DataFrame:
    """Deliver each group's unread messages, commit the new offsets and return the delivered rows.

    Offsets stored under `root` by earlier runs are combined with `commits`. They are derived
    from the persisted delivery, so a failure between the two writes cannot cause redelivery.
    """
    spark = messages.sparkSession
    delivery_table = CommitTable(spark, f"{root}/delivered", DELIVERED_SCHEMA)
    offset_table = CommitTable(spark, f"{root}/positions", COMMIT_SCHEMA)
    commit_number = offset_table.next_number()
    with materialized(
        get_committed_offsets(commits.unionByName(offset_table.read()), messages)
    ) as committed_offsets:
        delivery_commit = delivery_table.commit(
            commit_number, get_unread_messages(messages, committed_offsets)
        )
        delivered = delivery_table.read([delivery_commit])
        offset_table.commit(commit_number, _advanced(committed_offsets, delivered))
    return delivered.drop("topic")


def run_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume every consumer group in `data_dir` and return the delivered messages."""
    messages = read_messages(spark, data_dir)
    commits = read_commits(spark, data_dir)
    return resume_from_commits(messages, commits, new_workspace(spark, "resumed"))
