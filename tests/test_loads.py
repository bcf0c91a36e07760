"""Tests that loads and table health checks are idempotent and touch only the data they need."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from ordertide.model import ARCHIVE_ORDER, MESSAGE_SCHEMA
from ordertide.operators.dedup import find_duplicate_candidates
from ordertide.operators.windows import with_date
from ordertide.plans import health, loads
from ordertide.plans.consumers import resume_from_commits
from ordertide.plans.health_sql import OUTPUT_ROWS_PER_DATE
from ordertide.plans.outputs import (
    CUSTOMER_VALUE,
    LATEST_ORDERS,
    OUTPUTS,
    build_outputs_from_archive,
    rebuild_outputs,
    summarize_windows,
)
from ordertide.sources.inputs import COMMIT_SCHEMA, SPOOL_SCHEMA
from ordertide.streaming.order_job import order_tables
from tests.builders import (
    make_archive_df,
    at,
    get_data_file_mtimes,
    event,
    make_message,
    make_messages_df,
    payload,
    make_dataframe,
)
from tests.compare import assert_matches_sql, assert_rows, records, to_sorted_tuples


def test_merge_order_state_is_idempotent(spark, tmp_path):
    state_table = loads.order_state_table(spark, str(tmp_path))
    loads.merge_order_state(
        state_table, make_messages_df(spark, [event("a"), event("b"), event(None)])
    )
    changes = [
        event("a", price=1.0),
        event(None, "10:01", price=None),
        event("c", "09:00"),
    ]
    merged_df = loads.merge_order_state(state_table, make_messages_df(spark, changes))
    assert_rows(
        merged_df.select("order_id", "price", "action"),
        [
            ("a", 10.0, "unchanged"),
            ("b", 10.0, "unchanged"),
            (None, None, "updated"),
            ("c", 10.0, "inserted"),
        ],
    )
    rerun_df = loads.merge_order_state(state_table, make_messages_df(spark, changes))
    assert_rows(
        rerun_df, to_sorted_tuples(merged_df.withColumn("action", lit("unchanged")))
    )


def test_append_new_events_is_idempotent(spark, tmp_path):
    history = loads.initialize_history(
        make_archive_df(spark, [event("a"), event(None)]), str(tmp_path)
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    messages_df = make_messages_df(
        spark, [event("a", price=1.0), event(None), event("b"), event("b")]
    )
    loads.append_new_events(history, messages_df)
    mtimes_after = get_data_file_mtimes(tmp_path)
    loads.append_new_events(history, messages_df)
    assert (
        mtimes_before.items() < mtimes_after.items()
        and get_data_file_mtimes(tmp_path) == mtimes_after
    )
    offsets_df = history.read().select("order_id", "msg_offset")
    assert_rows(offsets_df, [("a", None), (None, None), ("b", 2)])


@pytest.mark.parametrize(
    ("most_broadcast", "passing"), [(0, "abcd"), (1, "acd"), (2, "acd"), (3, "ac")]
)
def test_duplicate_candidates_are_pruned_within_broadcast_limit(
    spark, most_broadcast, passing
):
    def make_dated_df(**times):
        events = [
            event(order_id, f"2024-01-{time}") for order_id, time in times.items()
        ]
        return with_date(make_archive_df(spark, events), "event_time")

    history_df = make_dated_df(
        a="01 08:00", b="01 09:00", c="03 23:59", d="03 09:00", e="02 08:00"
    )
    incoming_df = make_dated_df(a="01 08:00", c="03 23:59", f="03 23:59")
    candidates_df = find_duplicate_candidates(history_df, incoming_df, most_broadcast)
    assert_rows(candidates_df.select("order_id"), [(order_id,) for order_id in passing])


def test_backfill_rewrites_only_partitions_with_new_events(spark, tmp_path):
    archive_df = make_archive_df(spark, [event("a"), event("b", "2024-01-02")])
    rebuild_outputs(archive_df, ARCHIVE_ORDER, str(tmp_path))
    table = CUSTOMER_VALUE.under(spark, str(tmp_path))
    mtimes_before = get_data_file_mtimes(table.path)
    uploaded = [
        event("a", price=99.0),
        event("c", "2024-01-02"),
        event("d", "2041-01-01"),
    ]
    lines = [
        ("upload", n, at("12:00"), payload(row).decode())
        for n, row in enumerate(uploaded)
    ]
    for _ in range(2):
        dates = loads.backfill_customer_value(
            table, archive_df, make_dataframe(spark, lines, SPOOL_SCHEMA)
        )
        assert dates == ["2024-01-02", "2041-01-01"]
        assert_rows(
            table.read().select("date", "total_order_value"),
            [
                (date(2024, 1, 1), 20.0),
                (date(2024, 1, 2), 40.0),
                (date(2041, 1, 1), 20.0),
            ],
        )
    [(unchanged_file, _)] = (
        mtimes_before.items() & get_data_file_mtimes(table.path).items()
    )
    assert unchanged_file.startswith("date=2024-01-01/")


def test_rebuild_overwrites_streaming_and_previous_rebuild_output(spark, feed):
    feed.send(event(), event("leader", "10:15"))
    feed.run(order_tables)
    for _ in range(2):
        rebuild_outputs(
            make_archive_df(spark, [event("a", "2024-01-02")]), ARCHIVE_ORDER, feed.root
        )
        assert_rows(
            summarize_windows(spark, feed.root), [(at("2024-01-02"), 1, 1, 20.0, 0)]
        )


@pytest.fixture
def rewound_group(spark):
    """Return messages and commits for a group that rewound partition 0 and never read partition 1."""
    messages = [make_message(event(), offset) for offset in (5, 6, 9)] + [
        make_message("", 0, partition=1)
    ]
    commits = [
        ("g", "order_events", 0, 10, at("10:00")),
        ("g", "order_events", 0, 6, at("10:01")),
    ]
    return make_dataframe(spark, messages, MESSAGE_SCHEMA), make_dataframe(
        spark, commits, COMMIT_SCHEMA
    )


def test_resume_from_saved_offsets_does_not_redeliver(rewound_group, tmp_path):
    delivered_df = resume_from_commits(*rewound_group, str(tmp_path))
    assert_rows(
        delivered_df.select("msg_partition", "msg_offset"), [(0, 6), (0, 9), (1, 0)]
    )
    assert_rows(resume_from_commits(*rewound_group, str(tmp_path)), [])


def test_crash_before_saving_offsets_does_not_duplicate_messages(
    spark, rewound_group, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr("ordertide.plans.consumers._advanced", crash)
        resume_from_commits(*rewound_group, str(tmp_path))
    resume_from_commits(*rewound_group, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "delivered")).count() == 3


def test_corrupt_table_does_not_abort_other_checks(spark, tmp_path):
    root = str(tmp_path / "outputs")
    assert_rows(
        health.verify_outputs(spark, root),
        [(o.name, "missing", None, "none") for o in OUTPUTS],
    )
    rebuild_outputs(
        make_archive_df(spark, [event("a"), event("b")]), ARCHIVE_ORDER, root
    )
    [file] = Path(root, CUSTOMER_VALUE.folder).glob("date=*/*.parquet")
    # Corrupt the first Parquet page but leave the footer intact.
    file.with_name("damaged.parquet").write_bytes(
        b"PAR1" + bytes(40) + file.read_bytes()[44:]
    )
    assert_rows(
        health.verify_outputs(spark, root),
        [
            ("latest_orders", "populated", 2, "some"),
            ("customer_value", "unreadable", None, "some"),
            ("cancelled_orders", "empty", 0, "some"),
        ],
    )


def test_streaming_output_tables_are_initially_empty(spark, feed):
    feed.send(event("a"), event("b", "10:05"))
    feed.run(order_tables)
    assert_rows(
        health.verify_outputs(spark, feed.root),
        [(o.name, "empty", 0, "all") for o in OUTPUTS],
    )


@pytest.mark.parametrize(
    "column", ["id AS colour", "timestamp_micros(id) AS window_start"]
)
def test_parquet_with_mismatched_schema_is_unreadable(spark, tmp_path, column):
    table = LATEST_ORDERS.under(spark, str(tmp_path))
    spark.range(3).selectExpr(column).write.parquet(f"{table.path}/date=2024-01-01")
    assert health.table_status(table) == ("unreadable", None)


def test_table_status_propagates_cluster_failures(spark, tmp_path, monkeypatch):
    table = LATEST_ORDERS.under(spark, str(tmp_path))
    table.path.make_folder()
    failing_df = spark.range(1).select(
        raise_error("executor lost").cast("int").alias("window_start")
    )
    monkeypatch.setattr(table, "read", lambda: failing_df)
    with pytest.raises(PySparkException, match="executor lost"):
        health.table_status(table)


def test_append_and_backfill_handle_timestamps_outside_python_datetime_range(
    spark, tmp_path
):
    times = ("0001-01-01T00:00:00+01:00", "9999-12-31T23:30:00-01:00")
    events = [event(event_time=time) for time in times]
    dates = ["0000-12-31", "+10000-01-01"]
    history = loads.initialize_history(
        make_archive_df(spark, []), str(tmp_path / "history")
    )
    table = CUSTOMER_VALUE.under(spark, str(tmp_path))
    lines = [
        ("upload", n, at("12:00"), payload(row).decode())
        for n, row in enumerate(events)
    ]
    spool_df = make_dataframe(spark, lines, SPOOL_SCHEMA)
    for _ in range(2):
        loads.append_new_events(history, make_messages_df(spark, events))
        assert (
            loads.backfill_customer_value(table, make_archive_df(spark, []), spool_df)
            == dates
        )
    for target in (history, table):
        assert_rows(
            target.read().select(col("date").cast("string")), [(day,) for day in dates]
        )


def test_file_inventory_matches_row_counts_and_partition_files(spark, odd_data):
    root = build_outputs_from_archive(spark, odd_data)
    inventory_df = health.output_file_inventory(spark, root)
    assert_matches_sql(
        inventory_df.drop("file_count", "total_bytes"), OUTPUT_ROWS_PER_DATE, odd_data
    )
    table_dirs = {output.name: Path(root, output.folder) for output in OUTPUTS}
    for row in records(inventory_df):
        files = list(
            table_dirs[row["table_name"]].glob(f"date={row['date']}/*.parquet")
        )
        assert row["file_count"] == len(files)
        assert row["total_bytes"] == sum(file.stat().st_size for file in files)
