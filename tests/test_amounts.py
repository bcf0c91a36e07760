"""Test that amounts overflowing 64-bit integers do not cause reports to fail or drop rows."""

from datetime import date

import pytest

from ordertide.plans import customers, net_value
from tests.builders import make_archive_df, at, event
from tests.compare import assert_rows

PRICES = {"vast": 1e30, "huge": 1e17, "large": 3e16, "usual": 10.0}
EXPECTED_CENTS = {"vast": None, "huge": None, "large": 6 * 10**18, "usual": 2000}


@pytest.fixture
def archive(spark):
    """Build an archive with one order per customer, corrected to the default price the next day."""
    orders = [
        event(name, customer_id=name, price=price) for name, price in PRICES.items()
    ]
    return make_archive_df(
        spark, orders + [event(name, "2024-01-02", customer_id=name) for name in PRICES]
    )


def test_highest_value_customers_rank_first_despite_overflow(archive):
    ranking_df = customers.customer_value_ranking(archive)
    assert_rows(
        ranking_df,
        [
            (name, c and c + 2000, rank, None, 1.0)
            for rank, (name, c) in enumerate(EXPECTED_CENTS.items(), 1)
        ],
    )
    top_customers_df = customers.top_customers_per_hour(
        archive.filter("arrival_id < 4"), places=3
    )
    assert_rows(
        top_customers_df.select("place", "customer_id", "value_cents"),
        [(1, "vast", None), (2, "huge", None), (3, "large", EXPECTED_CENTS["large"])],
    )


def test_running_total_is_null_only_on_overflow(archive):
    first_day_rows = [
        (name, at("10:00"), cents, cents, cents)
        for name, cents in EXPECTED_CENTS.items()
    ]
    second_day_rows = [
        (name, at("2024-01-02"), 2000, 2000, c and c + 2000)
        for name, c in EXPECTED_CENTS.items()
    ]
    assert_rows(
        customers.running_customer_value(archive), first_day_rows + second_day_rows
    )


def test_net_value_changes_report_overflow_as_null_not_zero(archive):
    initial_rows = [
        (at("10:00"), name, cents, 0, cents) for name, cents in EXPECTED_CENTS.items()
    ]
    correction_rows = [
        (at("2024-01-02"), name, 2000, c, c and 2000 - c)
        for name, c in EXPECTED_CENTS.items()
    ]
    assert_rows(net_value.net_value_changes(archive), initial_rows + correction_rows)


def test_order_book_total_is_exact_after_overflowing_amounts_are_corrected(archive):
    order_book_df = net_value.order_book_by_date(archive)
    assert_rows(
        order_book_df, [(date(2024, 1, 1), 4, 0, 2e30), (date(2024, 1, 2), 4, 0, 80.0)]
    )
