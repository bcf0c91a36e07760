"""Micro-batch tests for the order streaming job: late data, restarts, crashes and failures."""

import logging
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from ordertide.model import LOG_ORDER
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events
from ordertide.plans.outputs import LATEST_ORDERS, OUTPUTS, summarize_windows
from ordertide.session import temporary_options
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.sinks import append_by_date
from ordertide.streaming.unwritten import read_pending_rows
from tests.builders import at, get_data_file_mtimes, event, make_message, make_dataframe
from tests.compare import assert_rows, to_sorted_tuples

latest_orders_job = partial(order_tables, outputs=[LATEST_ORDERS])


def read_written_order_ids(feed) -> list[str]:
    rows = LATEST_ORDERS.under(feed.spark, feed.root).read().collect()
    return sorted(row.order_id for row in rows)


def override_partition_counts(
    spark, shuffle_partitions: int, state_partitions: str = ""
):
    options = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.ordertide.statePartitions": state_partitions,
    }
    return temporary_options(spark, options)


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_restart_restores_open_windows_dedup_state_and_watermark(feed, state_on_disk):
    feed.send(event("first"), event("first"), event("leader", "10:22"))
    feed.send(event("cutoff lags a batch", "10:01"), event("first"))
    feed.send(
        event("window closed", "10:02"),
        event("late in an open window", "10:11"),
        event("at the cutoff", "10:12"),
        event("just in time", "10:12:00.001"),
    )
    feed.run(latest_orders_job, state_on_disk=state_on_disk)
    assert read_written_order_ids(feed) == ["cutoff lags a batch", "first"]
    mtimes_before = get_data_file_mtimes(feed.settings.table("latest_orders"))

    feed.send(
        event("leader", "10:22"), event("still late", "10:12"), event("open", "10:35")
    )
    feed.run(latest_orders_job, state_on_disk=state_on_disk)
    assert read_written_order_ids(feed) == [
        "cutoff lags a batch",
        "first",
        "just in time",
        "leader",
    ]
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(feed.settings.table("latest_orders")).items()
    )


def test_backlog_restart_recovers_from_changelog_without_extending_it(feed):
    def run_and_list_changelogs(trigger: timedelta, *events: dict) -> set[Path]:
        feed.send(*events)
        with feed.start(
            latest_orders_job, state_on_disk=True, trigger=trigger
        ) as running_job:
            running_job.catch_up()
        return set(Path(feed.root).rglob("*.changelog"))

    interval_trigger = timedelta(milliseconds=50)
    backlog_trigger = timedelta(0)
    changelogs = run_and_list_changelogs(
        interval_trigger, event("a"), event("b", "10:15")
    )
    assert (
        changelogs
        and run_and_list_changelogs(
            backlog_trigger, event("late", "10:04"), event("c", "10:30")
        )
        == changelogs
    )
    assert (
        run_and_list_changelogs(
            interval_trigger, event("b", "10:15"), event("leader", "10:45")
        )
        > changelogs
    )
    assert read_written_order_ids(feed) == ["a", "b", "c"]


def test_backlog_snapshot_and_file_counts_do_not_grow_with_shuffle_partitions(
    spark, feed
):
    cores = max(spark.sparkContext.defaultParallelism, 8)
    order_ids = [f"order_{n:04}" for n in range(20 * cores)]
    feed.send(*map(event, order_ids), event("still open", "10:15"))
    with override_partition_counts(spark, 4 * cores):
        feed.run(latest_orders_job, state_on_disk=True, state_partitions=None)
    assert len(get_data_file_mtimes(feed.settings.table("latest_orders"))) == cores

    feed.send(
        event("late", "10:04"), event("still open", "10:15"), event("leader", "10:30")
    )
    with override_partition_counts(spark, 16 * cores):
        feed.run(latest_orders_job, state_on_disk=True, state_partitions=None)
    assert len({file.parent.name for file in Path(feed.root).rglob("*.zip")}) == cores
    assert read_written_order_ids(feed) == [*order_ids, "still open"]


def test_state_partitions_scale_with_session_unless_set_explicitly(spark, feed):
    def resolve_partitions(shuffle_conf: int, state_conf: str = "", **overrides) -> int:
        settings = replace(feed.settings, **{"state_partitions": None, **overrides})
        with override_partition_counts(spark, shuffle_conf, state_conf):
            return int(settings.session_options(spark)["spark.sql.shuffle.partitions"])

    cores = max(spark.sparkContext.defaultParallelism, 8)
    assert [resolve_partitions(n * cores) / cores for n in (1, 8, 9, 80)] == [
        1,
        1,
        2,
        10,
    ]
    assert resolve_partitions(3) == 3
    assert (
        resolve_partitions(1000, "500")
        == resolve_partitions(1000, state_partitions=500)
        == 500
    )
    assert resolve_partitions(1000, trigger=timedelta(seconds=30)) == 1000


def test_all_tables_keep_first_of_conflicting_duplicates(spark, feed):
    feed.send_rows(
        [
            make_message(event(event_type="CANCELLED"), 0, "10:00:02"),
            make_message(event(price=2.0), 0, "10:00:01", partition=2),
            make_message(event(price=3.0), 9, "10:00:01", partition=1),
            make_message(event("leader", "10:15"), 1, "10:15"),
        ]
    )
    feed.run(order_tables)
    assert_rows(summarize_windows(spark, feed.root), [(at("10:00"), 1, 1, 6.0, 0)])


def test_any_event_type_advances_watermark_for_all_tables(spark, feed):
    feed.send(
        event("a"),
        event("b", event_type="CANCELLED"),
        event(None, "10:15", event_type=None),
    )
    feed.run(order_tables)
    assert_rows(summarize_windows(spark, feed.root), [(at("10:00"), 2, 1, 20.0, 1)])


def test_rerun_and_batch_replay_are_idempotent(feed):
    feed.send(event("a"), event("leader", "10:15"))
    feed.run(latest_orders_job)
    mtimes_before = get_data_file_mtimes(feed.settings.table("latest_orders"))
    feed.run(latest_orders_job)
    feed.crash_before_commit()
    feed.run(latest_orders_job)
    assert read_written_order_ids(feed) == ["a"]
    assert get_data_file_mtimes(feed.settings.table("latest_orders")) == mtimes_before


def test_state_is_evicted_after_watermark_delay(feed):
    feed.send(*(event(f"order_{n}") for n in range(50)), event("leader", "11:00"))
    [query] = feed.run(latest_orders_job).queries
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )


def test_backlog_does_not_accumulate_evicted_state_in_checkpoints(feed):
    for event_time, max_event_time in (("10:00", "11:00"), ("11:10", "12:00")):
        feed.send(
            *(event(f"order_{n}", event_time) for n in range(10_000)),
            event("leader", max_event_time),
        )
    [query] = feed.run(latest_orders_job, state_on_disk=True).queries
    assert not list(Path(feed.root).rglob("*.changelog"))
    state_operators = query.lastProgress.stateOperators
    assert (
        0
        < sum(
            operator.customMetrics["rocksdbBytesCopied"] for operator in state_operators
        )
        < 10_000
    )


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_union_of_written_and_pending_rows_matches_batch_result(
    spark, feed, state_on_disk
):
    assert_rows(read_pending_rows(spark, feed.settings, LATEST_ORDERS), [])
    # The final watermark (10:12) falls inside a window with events both before and after it.
    for event_type, second in (("CREATED", "00"), ("CANCELLED", "30")):
        times = ("10:00", "10:11", "10:13", "10:22")
        feed.send(
            *(event("a", f"{time}:{second}", event_type=event_type) for time in times)
        )
    feed.run(order_tables, state_on_disk=state_on_disk)
    events_df = deduplicate_events(decode(feed.topic.read(spark)), LOG_ORDER)
    for output in OUTPUTS:
        pending_df = read_pending_rows(spark, feed.settings, output)
        assert_rows(pending_df.select("window_start"), [(at("10:10"),), (at("10:20"),)])
        combined_df = output.under(spark, feed.root).read().union(pending_df)
        assert_rows(
            combined_df,
            to_sorted_tuples(output.compute(events_df, feed.settings.window)),
        )


def test_logs_dropped_late_event_count(feed, caplog):
    feed.send(event("leader", "11:00"))
    feed.run(latest_orders_job)
    feed.send(event("late"), event("also late"), event("in time", "10:59"))
    with caplog.at_level(logging.INFO, "ordertide"):
        feed.run(latest_orders_job)
    assert caplog.text.count("read 3 rows and dropped 2 as late") == 1


def test_window_duration_and_watermark_delay_are_configurable(spark, feed):
    feed.send(event("a", "10:00:59"), event("b", "10:01"), event("leader", "10:01:30"))
    feed.run(
        latest_orders_job, window=timedelta(minutes=1), delay=timedelta(seconds=30)
    )
    latest_df = LATEST_ORDERS.under(spark, feed.root).read()
    assert_rows(latest_df.select("order_id", "window_end"), [("a", at("10:01"))])


def test_running_job_consumes_new_messages_and_stops_without_flushing(spark, feed):
    with feed.start(
        latest_orders_job, trigger=timedelta(milliseconds=50)
    ) as running_job:
        feed.send(event("a"), event("open", "10:15"))
        running_job.catch_up()
    assert not spark.streams.active
    assert read_written_order_ids(feed) == ["a"]


def test_query_failure_stops_all_queries(spark, feed):
    def build_failing_job(messages_df, settings):
        failing_df = messages_df.withColumn(
            "date", raise_error("broken output").cast("date")
        )
        return [
            *latest_orders_job(messages_df, settings),
            append_by_date(failing_df, settings, "broken"),
        ]

    feed.send(event())
    with pytest.raises(StreamingQueryException, match="broken output"):
        feed.run(build_failing_job, trigger=timedelta(seconds=1))
    assert not spark.streams.active


def test_job_leaves_session_config_unchanged(spark, feed):
    conf_before = spark.conf.getAll
    feed.run(latest_orders_job, state_on_disk=True)
    assert spark.conf.getAll == conf_before


def test_rejects_existing_table_without_its_checkpoint(feed, tmp_path):
    feed.send(event())
    feed.run(latest_orders_job)
    with pytest.raises(ValueError, match="checkpoint"):
        feed.run(latest_orders_job, checkpoint_root=str(tmp_path / "elsewhere"))


def test_rejects_mixing_streaming_and_batch_writes_to_same_table(spark, feed, tmp_path):
    df = make_dataframe(spark, [{"date": at("10:00").date()}], LATEST_ORDERS.schema)
    LATEST_ORDERS.under(spark, str(tmp_path / "batch")).append(df)
    with pytest.raises(ValueError, match="written in batch"):
        feed.run(latest_orders_job, output_root=str(tmp_path / "batch"))
    feed.send(event())
    feed.run(latest_orders_job)
    with pytest.raises(ValueError, match="a stream writes"):
        LATEST_ORDERS.under(spark, feed.root).append(df)
