"""Tests for the three windowed outputs and deduplication, using hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from ordertide.model import ARCHIVE_ORDER
from ordertide.operators.dedup import (
    deduplicate_events,
    latest_per_key,
    filter_new_events,
)
from ordertide.operators.windows import cancelled_orders, customer_value, latest_orders
from ordertide.sources.inputs import read_archive
from tests.builders import make_archive_df, at, event
from tests.compare import assert_rows, to_sorted_tuples

EVENTS = [
    event("order_1", "10:00"),
    event("order_1", "10:00"),
    event("order_1", "10:04:59.999999", event_type="CANCELLED", quantity=3),
    event("order_1", "10:02", event_type="UPDATED", quantity=3),
    event("order_2", "10:02", customer_id="cust_2", quantity=1, price=19.99),
    event(
        "order_2",
        "10:05",
        customer_id="cust_3",
        event_type="UPDATED",
        quantity=4,
        price=25.5,
    ),
    event("order_3", "10:06", customer_id="cust_2", event_type="CANCELLED"),
    event("order_3", "10:07", customer_id="cust_2", event_type="CANCELLED"),
    event("order_1", "23:59:59", quantity=5, price=200.0),
    event("order_4", "2024-01-02", quantity=3, price=10.1),
    event("order_5", None),
]
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture(scope="module")
def events(spark):
    return deduplicate_events(make_archive_df(spark, EVENTS), ARCHIVE_ORDER)


def test_latest_orders_keeps_latest_event_per_order_and_window(events):
    assert_rows(
        latest_orders(events).select("window_start", "order_id", "event_time", "date"),
        [
            (at("10:00"), "order_1", at("10:04:59.999999"), FIRST_DAY),
            (at("10:00"), "order_2", at("10:02"), FIRST_DAY),
            (at("10:05"), "order_2", at("10:05"), FIRST_DAY),
            (at("10:05"), "order_3", at("10:07"), FIRST_DAY),
            (at("23:55"), "order_1", at("23:59:59"), FIRST_DAY),
            (at("2024-01-02"), "order_4", at("2024-01-02"), SECOND_DAY),
        ],
    )


def test_customer_value_sums_non_cancelled_events_without_subtracting_cancellations(
    events,
):
    assert_rows(
        customer_value(events),
        [
            (at("10:00"), at("10:05"), "cust_1", 50.0, FIRST_DAY),
            (at("10:00"), at("10:05"), "cust_2", 19.99, FIRST_DAY),
            (at("10:05"), at("10:10"), "cust_3", 102.0, FIRST_DAY),
            (at("23:55"), at("2024-01-02"), "cust_1", 1000.0, FIRST_DAY),
            (at("2024-01-02"), at("2024-01-02 00:05"), "cust_1", 30.3, SECOND_DAY),
        ],
    )


def test_cancelled_orders_counts_events_and_omits_empty_windows(events):
    assert_rows(
        cancelled_orders(events),
        [
            (at("10:00"), at("10:05"), 1, FIRST_DAY),
            (at("10:05"), at("10:10"), 2, FIRST_DAY),
        ],
    )


def test_window_duration_is_configurable(events):
    hourly = cancelled_orders(events, timedelta(hours=1))
    assert_rows(hourly, [(at("10:00"), at("11:00"), 3, FIRST_DAY)])


def test_customer_value_handles_nulls_and_unknown_event_types(spark):
    rows = [
        event("a", customer_id=None),
        event("b", customer_id="unpriced", price=None),
        event("c", customer_id="untyped", event_type=None),
        event("d", customer_id="mis-cased", event_type="cancelled"),
    ]
    assert_rows(
        customer_value(make_archive_df(spark, rows)).select(
            "customer_id", "total_order_value"
        ),
        [(None, 20.0), ("unpriced", None), ("mis-cased", 20.0)],
    )


def test_deduplication_keeps_first_arriving_row_intact(spark):
    rows = [
        event(None, price=None),
        event(None, quantity=9),
        event("a"),
        event("A"),
        event("a "),
    ]
    deduplicated = deduplicate_events(make_archive_df(spark, rows), ARCHIVE_ORDER)
    assert_rows(
        deduplicated.select("order_id", "quantity", "price"),
        [(None, 2, None), ("a", 2, 10.0), ("A", 2, 10.0), ("a ", 2, 10.0)],
    )


def test_filter_new_events_matches_only_on_order_id_and_event_time(spark):
    existing = make_archive_df(spark, [event("a"), event(None)])
    incoming = [
        event("a", price=1.0),
        event(None),
        event("b", price=2.0),
        event("b", price=3.0),
    ]
    new_events = filter_new_events(
        make_archive_df(spark, incoming), existing, ARCHIVE_ORDER
    )
    assert_rows(new_events.select("order_id", "price"), [("b", 2.0)])


def test_deduplication_is_unaffected_by_reordered_and_repeated_rows(spark, odd_data):
    archive = read_archive(spark, odd_data)
    shuffled = archive.union(archive).repartition(5, "price")
    expected = to_sorted_tuples(deduplicate_events(archive, ARCHIVE_ORDER))
    assert_rows(deduplicate_events(shuffled, ARCHIVE_ORDER), expected)


def test_current_state_can_be_rolled_up_from_windows(spark, odd_data):
    archive = read_archive(spark, odd_data)
    rolled_up = latest_per_key(
        latest_orders(archive, arrival=ARCHIVE_ORDER), ["order_id"]
    )
    assert_rows(
        rolled_up,
        to_sorted_tuples(latest_per_key(archive, ["order_id"], ARCHIVE_ORDER)),
    )
