"""Tests that hourly replay matches processing a single backlog with late messages removed."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, spark_partition_id

from ordertide.plans.outputs import summarize_windows
from ordertide.session import temporary_options
from ordertide.sources.paths import StoragePath
from ordertide.streaming import (
    alerts,
    alerts_sql,
    outcomes,
    outcomes_sql,
    rollups,
    rollups_sql,
)
from ordertide.streaming.lateness_sql import STREAM_LATE_EVENTS
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.order_job_sql import HOURLY_WINDOW_SUMMARY
from ordertide.streaming.progress import run_stream_progress_log
from ordertide.streaming.progress_sql import PROGRESS_PER_DELIVERY
from ordertide.streaming.replay import Deliveries, replay_hourly
from ordertide.streaming.sinks import for_each_batch
from tests.builders import write_data_folder
from tests.compare import assert_matches_sql, records, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def punctual_data(odd_data, tmp_path_factory):
    sql = f"FROM order_messages ANTI JOIN ({STREAM_LATE_EVENTS}) USING (msg_partition, msg_offset)"
    on_time_messages = records(run_sql(sql, odd_data))
    return write_data_folder(
        tmp_path_factory.mktemp("punctual"), order_messages=on_time_messages
    )


@pytest.mark.parametrize(
    ("jobs", "statements", "name"),
    [
        (outcomes, outcomes_sql, "stream_order_outcomes"),
        (alerts, alerts_sql, "stream_sliding_cancel_alerts"),
        (rollups, rollups_sql, "stream_hourly_rollup"),
        (rollups, rollups_sql, "stream_customer_sessions"),
        (rollups, rollups_sql, "stream_top_products"),
    ],
)
def test_hourly_replay_matches_backlog_without_late_messages(
    spark, odd_data, punctual_data, monkeypatch, jobs, statements, name
):
    monkeypatch.setattr(
        jobs, "replay_backlog", lambda *args: replay_hourly(*args, restart=True)
    )
    actual_df = getattr(jobs, f"run_{name}")(spark, odd_data)
    assert_matches_sql(actual_df, getattr(statements, name.upper()), punctual_data)


@pytest.mark.parametrize("renames_folders", [True, False])
def test_order_job_hourly_replay_with_and_without_atomic_rename(
    spark, odd_data, monkeypatch, renames_folders
):
    if not renames_folders:
        monkeypatch.setattr("ordertide.streaming.replay._ATOMIC_RENAME", set())
    root = replay_hourly(spark, odd_data, order_tables)
    assert_matches_sql(summarize_windows(spark, root), HOURLY_WINDOW_SUMMARY, odd_data)


def test_single_file_delivery_is_split_across_tasks(spark, feed, tmp_path):
    # Use hash digests as synthetic payloads so that the file does not compress.
    messages_df = spark.range(100_000, numPartitions=1).select(
        sha2(F.hex("id"), 512).cast("binary").alias("msg_value"),
        lit(0).alias("delivery"),
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    def job(stream_df, settings):
        return [for_each_batch(stream_df, settings, "sizes", record_partition_sizes)]

    with temporary_options(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        Deliveries(messages_df, StoragePath(spark, str(tmp_path))).feed(
            job, feed.settings, [0]
        )
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 50_000


def test_progress_log_reports_input_output_and_state_rows(spark, odd_data):
    actual = to_sorted_tuples(run_stream_progress_log(spark, odd_data))
    expected = to_sorted_tuples(run_sql(PROGRESS_PER_DELIVERY, odd_data))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        0 < row[-1] <= 3 * expected_row[-1]
        for row, expected_row in zip(actual, expected)
    )
