"""Tests for resetting, compacting, expiring and exporting tables, then resuming the stream."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ordertide.model import LOG_ORDER
from ordertide.operators.decoding import decode
from ordertide.plans.outputs import LATEST_ORDERS, rebuild_outputs, summarize_windows
from ordertide.session import temporary_options
from ordertide.streaming import exports, upkeep
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.upkeep_sql import ROWS_AFTER_RESUMING, ROWS_AROUND_EXPIRY
from tests.builders import at, get_data_file_mtimes, event
from tests.compare import assert_matches_sql, assert_rows, records


def count_orders_per_window(feed):
    return summarize_windows(feed.spark, feed.root).select("window_start", "order_rows")


def get_latest_orders_files(feed):
    return get_data_file_mtimes(feed.settings.table(LATEST_ORDERS.folder))


def test_stream_requires_reset_after_batch_rebuild_in_same_root(spark, feed):
    upkeep.reset_outputs_and_checkpoints(spark, feed.settings)
    feed.send(event("a"), event("b", "10:15"))
    feed.run(order_tables)
    rebuild_outputs(decode(feed.topic.read(spark)), LOG_ORDER, feed.root)
    feed.send(event("c", "10:16"), event("leader", "10:30"))
    with pytest.raises(ValueError, match="start afresh"):
        feed.run(order_tables)

    upkeep.reset_outputs_and_checkpoints(spark, feed.settings)
    feed.run(order_tables)
    files = get_latest_orders_files(feed)
    feed.run(order_tables)
    assert_rows(count_orders_per_window(feed), [(at("10:00"), 1), (at("10:15"), 2)])
    assert get_latest_orders_files(feed) == files


def test_files_per_batch_is_limited_and_crashed_stream_resumes_after_compaction(
    spark, feed
):
    feed.send(*(event(str(n)) for n in range(50)), event("leader", "10:15"))
    feed.run(order_tables, state_partitions=6, files_per_batch=2)
    assert len(get_latest_orders_files(feed)) == 2
    feed.crash_before_commit()
    upkeep.compact_outputs(spark, feed.root)
    assert len(get_latest_orders_files(feed)) == 1
    feed.send(event("next leader", "10:30"))
    feed.run(order_tables)
    assert_rows(count_orders_per_window(feed), [(at("10:00"), 50), (at("10:15"), 1)])


def test_files_per_batch_limit_keeps_each_file_sorted_by_window(feed):
    feed.send(
        *(event(str(n), f"10:{n:02}") for n in range(60)), event("leader", "11:15")
    )
    feed.run(order_tables, state_partitions=1, files_per_batch=2)
    files = [
        Path(feed.settings.table(LATEST_ORDERS.folder), name)
        for name in get_latest_orders_files(feed)
    ]
    first, second = (pq.read_table(file)["window_start"].to_pylist() for file in files)
    assert (
        len(first + second) == 60
        and first == sorted(first)
        and second == sorted(second)
    )


def test_replay_does_not_restore_expired_partitions_and_retired_files_are_kept(
    spark, feed
):
    feed.send(event("old", "2023-12-31"), event("a"), event("leader", "10:15"))
    feed.run(order_tables)
    files = get_latest_orders_files(feed)
    for expected_count in (4, 2):
        assert (
            upkeep.expire_date_partitions(spark, feed.root, date(2024, 1, 1)).count()
            == expected_count
        )
    feed.crash_before_commit()
    feed.run(order_tables)
    assert_rows(count_orders_per_window(feed), [(at("10:00"), 1)])
    assert get_latest_orders_files(feed).items() < files.items()
    assert (
        len(list(Path(feed.root).glob("**/_retired/*/date=2023-12-31/*.parquet"))) == 2
    )


def test_compaction_and_expiry_reports_purge_retired_files(spark, odd_data, tmp_path):
    with temporary_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_options(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            compacted = upkeep.run_compact_streamed_outputs(spark, odd_data)
            expired = upkeep.run_expire_old_dates(spark, odd_data)
    assert_matches_sql(
        compacted.drop("files_before", "files_after"), ROWS_AFTER_RESUMING, odd_data
    )
    assert all(
        1 == row["files_after"] <= row["files_before"] for row in records(compacted)
    )
    assert_matches_sql(expired.drop("freed_bytes"), ROWS_AROUND_EXPIRY, odd_data)
    assert all(
        (row["freed_bytes"] > 0) == (row["rows_after"] == 0) for row in records(expired)
    )
    assert list(tmp_path.glob("stream-*")) and not list(tmp_path.rglob("_retired"))


def test_export_contains_only_current_rows_for_external_readers(spark, feed, tmp_path):
    export_dir = tmp_path / "exports"
    for day, price in (("2024-01-01", 1.0), ("2024-01-02", 2.0)):
        feed.send(event("moves", day, price=price))
        feed.run(exports.current_tables)
        for _ in range(2):
            exports.export_tables(spark, feed.root, str(export_dir))
        parquet_glob = f"{export_dir}/{exports.CURRENT_ORDERS}/**/*.parquet"
        actual = duckdb.sql(
            f"SELECT order_id, price, date FROM '{parquet_glob}'"
        ).fetchall()
        assert actual == [("moves", price, date.fromisoformat(day))]
