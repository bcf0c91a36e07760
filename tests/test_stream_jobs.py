"""Tests for the auxiliary streaming jobs across micro-batches, restarts and batch replays."""

from functools import partial
from pathlib import Path

import pytest

from ordertide.plans.loads import merge_order_state, order_state_table
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.session import temporary_options
from ordertide.streaming import (
    alerts,
    feeds,
    lateness,
    outcomes,
    rollups,
    spool,
    upserts,
)
from ordertide.streaming.feeds_sql import DISTINCT_EVENT_CANDIDATES
from ordertide.streaming.sinks import read_appended_table
from tests.builders import at, get_data_file_mtimes, event, payload, make_dataframe
from tests.compare import assert_rows, run_sql, to_sorted_tuples


def cancellation(order: str | None, time: str, **fields) -> dict:
    return event(order, time, event_type="CANCELLED", **fields)


def run_twice(feed, job) -> None:
    """Process pending batches, then simulate a crash and replay the last batch."""
    feed.run(job)
    feed.crash_before_commit()
    feed.run(job)


def read_output_table(feed, table_name: str):
    return feed.spark.read.parquet(feed.settings.table(table_name))


def test_audit_trail_records_each_message_exactly_once_across_restarts(feed):
    feed.send(event(), event(), "not json")
    feed.run(feeds.message_audit)
    feed.send(event(7, None, quantity=[]))
    run_twice(feed, feeds.message_audit)
    assert_rows(
        read_output_table(feed, feeds.AUDIT_TABLE).select("msg_offset", "order_id"),
        [(0, "order_1"), (1, "order_1"), (2, None), (3, "7")],
    )


def test_deduplication_keeps_earliest_delivery(spark, odd_data):
    actual = to_sorted_tuples(feeds.run_stream_dedup_events(spark, odd_data))
    candidates = set(to_sorted_tuples(run_sql(DISTINCT_EVENT_CANDIDATES, odd_data)))
    dedup_keys = {row[:2] for row in candidates}
    assert set(actual) <= candidates
    assert len(actual) == len(dedup_keys) and {row[:2] for row in actual} == dedup_keys


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, feed):
    feed.send(event("a"), event("a", price=1.0), event(None))
    run_twice(feed, feeds.distinct_events)
    feed.send(event("a", price=2.0), event(None), event("leader", "11:00"))
    [query] = feed.run(feeds.distinct_events).queries
    events_df = feeds.distinct_table(spark, feed.root).read()
    assert_rows(
        events_df.select("order_id", "price"),
        [("a", 10.0), (None, 10.0), ("leader", 10.0)],
    )
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1]


def test_late_messages_can_be_merged_by_batch_load(spark, feed, tmp_path):
    feed.send(event("leader", "11:00"))
    feed.send(event("late"))
    feed.run(lateness.late_messages)
    late_df = lateness.late_table(spark, feed.root).read()
    merged_df = merge_order_state(
        order_state_table(spark, str(tmp_path / "states")), late_df
    )
    assert_rows(merged_df.select("order_id", "action"), [("late", "inserted")])


def test_late_cutoff_is_monotonic_and_persists_across_restarts(spark, feed):
    feed.send(event("leader", "10:30:00.000900"), event("no cutoff yet", "09:00"))
    feed.send(event("untimed", None))
    feed.run(lateness.late_messages)
    late_event = event("late", "10:20")
    feed.send(late_event, event("in time", "10:20:00.000001"))
    run_twice(feed, lateness.late_messages)
    late_df = lateness.late_table(spark, feed.root).read()
    assert_rows(
        late_df.select("cutoff", "msg_value"), [(at("10:20"), payload(late_event))]
    )


def test_future_timestamp_is_quarantined_without_advancing_watermark(spark, feed):
    feed.send(
        event("fast clock", "10:30"), event("a minute ahead", "10:01"), sent="10:00"
    )
    feed.run(lateness.guarded_customer_value)
    feed.send(
        event("slow", "10:02"),
        event(price=None),
        event("leader", "10:15"),
        sent="10:15",
    )
    feed.run(lateness.guarded_customer_value)
    assert_rows(
        read_output_table(feed, lateness.QUARANTINE_TABLE).select(
            "msg_offset", "reason"
        ),
        [(0, "future_time"), (3, "missing_field")],
    )
    totals_df = CUSTOMER_VALUE.under(spark, feed.root).read()
    assert_rows(
        totals_df.select("window_start", "total_order_value"), [(at("10:00"), 40.0)]
    )


def test_live_value_includes_open_windows_without_double_counting(spark, feed):
    table = upserts.get_live_value_table(spark, feed.root)
    feed.send(event("a"), event("b", customer_id=None, price=None))
    feed.run(upserts.live_customer_value)
    assert_rows(table.read().select("total_order_value"), [(20.0,), (None,)])
    feed.send(
        event("a", price=99.0),
        event("c", "10:01"),
        event("d", customer_id=None, price=1.0),
    )
    feed.send(event("e"))
    run_twice(feed, upserts.live_customer_value)
    totals_df = table.read().select("customer_id", "total_order_value")
    assert_rows(totals_df, [("cust_1", 60.0), (None, 2.0)])


def test_net_value_reflects_reassigned_and_cancelled_orders(spark, feed):
    feed.send(event("moves"), event("ends", customer_id="cust_2"))
    feed.send(event("ends", "10:09", event_type=None))
    feed.run(upserts.net_customer_value)
    totals_df = upserts.read_net_value(spark, feed.root)
    assert_rows(totals_df, [("cust_1", 1, 0, 2000), ("cust_2", 1, 0, 2000)])
    feed.send(
        event("moves", "10:05", customer_id=None, quantity=1),
        event("moves", "09:00", customer_id="too old"),
        cancellation("ends", "10:05", customer_id="cust_2"),
        event("ends", "10:09", customer_id="rival of the untyped copy"),
    )
    run_twice(feed, upserts.net_customer_value)
    assert_rows(
        upserts.read_net_value(spark, feed.root),
        [(None, 1, 0, 1000), ("cust_2", 0, 1, 0)],
    )


def test_net_value_is_null_on_overflow_and_recovers_after_price_correction(spark, feed):
    prices = {"a": 3e16, "b": 3e16, "c": 1e17, "d": 1e30, "e": 1e300}
    overflow_events = (
        event(order, customer_id=str(price), price=price)
        for order, price in prices.items()
    )
    feed.send(event("usual"), *overflow_events)
    run_twice(feed, upserts.net_customer_value)
    order_counts = {"3e+16": 2, "1e+17": 1, "1e+30": 1, "1e+300": 1}
    valid_row = ("cust_1", 1, 0, 2000)
    overflow_rows = [
        (customer, num_orders, 0, None) for customer, num_orders in order_counts.items()
    ]
    assert_rows(upserts.read_net_value(spark, feed.root), [valid_row, *overflow_rows])
    feed.send(
        *(
            event(order, "10:05", customer_id=str(price))
            for order, price in prices.items()
        )
    )
    feed.run(upserts.net_customer_value)
    corrected_rows = [
        (customer, num_orders, 0, 2000 * num_orders)
        for customer, num_orders in order_counts.items()
    ]
    assert_rows(upserts.read_net_value(spark, feed.root), [valid_row, *corrected_rows])


def read_outcomes(feed):
    return read_appended_table(
        feed.spark, feed.root, outcomes.OUTCOMES_TABLE, outcomes.OUTCOMES_SCHEMA
    )


def test_resolved_orders_are_evicted_from_state_across_restarts(feed):
    state_sizes = []
    for time, num_orders in (("10:00", 20), ("12:00", 5), ("14:00", 1)):
        feed.send(*(event(f"{n} at {time}", time) for n in range(num_orders)))
        feed.run(outcomes.order_outcomes)
        state_df = feed.spark.read.load(
            feed.settings.checkpoint(outcomes.OUTCOMES_TABLE), "statestore"
        )
        state_sizes.append(
            state_df.selectExpr("explode(value.groupState.events)").distinct().count()
        )
    assert state_sizes == [20, 5, 1]
    assert read_outcomes(feed).count() == 25


def test_outcomes_match_hot_key_events_without_cross_join(feed):
    times = [f"10:00:00.{n:06d}" for n in range(100_000)]
    hot_key_events = (
        (cancellation if n % 2 else event)("busy", time) for n, time in enumerate(times)
    )
    feed.send(*hot_key_events, event(None, "11:00"))
    feed.run(outcomes.order_outcomes)
    wait_times_df = read_outcomes(feed).selectExpr(
        "unix_micros(cancelled_at) - unix_micros(created_at) AS wait"
    )
    assert_rows(wait_times_df.groupBy("wait").count(), [(1, 50_000)])


def test_outcomes_match_across_batches_regardless_of_arrival_order(feed):
    feed.send(cancellation("early", "10:03"), event("on the edge"), event("too late"))
    feed.send(event("early"), cancellation("on the edge", "10:30"))
    feed.run(outcomes.order_outcomes)
    feed.send(
        cancellation("too late", "10:30:00.000001"), event("leader", "10:40:00.001")
    )
    run_twice(feed, outcomes.order_outcomes)
    assert_rows(
        read_outcomes(feed).drop("created_at", "customer_id"),
        [
            ("early", at("10:03"), "cancelled"),
            ("on the edge", at("10:30"), "cancelled"),
            ("too late", None, "confirmed"),
        ],
    )


def test_later_batch_can_merge_two_sessions(feed):
    feed.send(event("a", "10:00"), event("b", "10:15"))
    feed.send(
        cancellation("c", "10:10"), event("d", "10:25"), event("e", "10:35:00.000001")
    )
    feed.send(event("leader", "10:45", customer_id=None))
    feed.run(rollups.customer_sessions)
    sessions_df = read_appended_table(
        feed.spark, feed.root, rollups.SESSIONS_TABLE, rollups.SESSIONS_SCHEMA
    )
    assert_rows(sessions_df, [("cust_1", at("10:00"), at("10:35"), 4, 1, 60.0)])


def test_ranking_is_written_exactly_once_on_batch_replay(feed):
    units_by_product = {"tie b": 2, "tie a": 2, "best": 5, "fourth": 1}
    feed.send(
        *(
            event(product, product_id=product, quantity=n)
            for product, n in units_by_product.items()
        )
    )
    feed.send(event("leader", "10:15"))
    run_twice(feed, rollups.top_products)
    feed.send(event("next leader", "10:30"))
    feed.run(rollups.top_products)
    assert_rows(
        read_output_table(feed, rollups.TOP_PRODUCTS_TABLE).select(
            "place", "product_id"
        ),
        [(1, "best"), (2, "tie a"), (3, "tie b"), (1, "prod_1")],
    )


def test_alerts_on_each_sliding_window_with_three_cancellations(feed):
    feed.send(
        cancellation("a", "10:00"),
        cancellation("a", "10:00"),
        cancellation("b", "10:10"),
    )
    feed.send(cancellation("c", "10:24"), event("leader", "11:30"))
    feed.run(alerts.cancel_alerts)
    assert_rows(
        read_output_table(feed, alerts.CANCEL_ALERTS_TABLE).select(
            "window_start", "cancelled_count"
        ),
        [(at("09:55"), 3), (at("10:00"), 3)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feeds.distinct_events, feeds.DISTINCT_TABLE),
        (lateness.late_messages, lateness.LATE_TABLE),
        (rollups.top_products, rollups.TOP_PRODUCTS_TABLE),
        (upserts.current_order_state, upserts.ORDER_STATE_TABLE),
    ],
)
def test_empty_batches_create_no_partition_directories(feed, job, table):
    for _ in range(4):
        feed.send("not json")
    feed.run(job)
    assert not list(Path(feed.root, table).rglob("*=*"))
    assert len(list(Path(feed.root).rglob("commit=*"))) <= 2


def test_stream_side_hot_key_is_distributed_across_tasks(spark, feed):
    usual_prices_df = make_dataframe(
        spark,
        [(f"p{n}", 1.0) for n in range(3000)],
        "product_id string, usual_price double",
    )
    feed.send(*(event(product_id=f"p{n // 3}" if n % 3 else "p0") for n in range(9000)))
    shuffle_join_options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_options(spark, shuffle_join_options):
        feed.run(
            partial(alerts.price_alerts, usual=usual_prices_df), state_partitions=8
        )
    file_paths_df = read_output_table(feed, alerts.PRICE_ALERTS_TABLE).select(
        "_metadata.file_path"
    )
    rows_per_task = [
        row_count
        for _, row_count in file_paths_df.groupBy("file_path").count().collect()
    ]
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 2000


def test_ingestion_accounts_for_every_line_and_skips_processed_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_root = tmp_path / "ingested"
    landing_dir.mkdir()
    # Synthetic upload that deliberately includes an empty line and a truncated JSON record.
    lines = [payload(event()), b"", b'{"order_id": ', payload(event(time="2024-01-02"))]
    (landing_dir / "shop a+b.jsonl").write_bytes(b"\n".join(lines))
    spool.ingest_spool_files(spark, str(landing_dir), str(output_root))
    mtimes_before = get_data_file_mtimes(output_root / spool.EVENTS_TABLE)

    (landing_dir / "later.jsonl").write_text("plain text\n")
    assert_rows(
        spool.ingest_spool_files(spark, str(landing_dir), str(output_root)),
        [
            ("shop a+b.jsonl", 4, 2, 2, at("10:00"), at("2024-01-02")),
            ("later.jsonl", 1, 0, 1, None, None),
        ],
    )
    assert (
        len(mtimes_before) == 2
        and get_data_file_mtimes(output_root / spool.EVENTS_TABLE) == mtimes_before
    )
    rejects_df = spark.read.parquet(str(output_root / spool.REJECTS_TABLE))
    assert_rows(
        rejects_df.select("line_text"), [("",), ('{"order_id": ',), ("plain text",)]
    )
