"""Tests comparing approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest
from pyspark.sql.functions import col

from ordertide.plans import estimates
from ordertide.plans.events_sql import ARCHIVED, DECODED
from ordertide.sources.inputs import read_archive
from ordertide.streaming.rollups import run_stream_approx_active_counts
from ordertide.streaming.rollups_sql import EXACT_ACTIVE_COUNTS
from tests.compare import assert_rows, records, run_sql, to_sorted_tuples


@pytest.fixture(params=["large_shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_archive_rows(data_dir: str) -> list[dict]:
    return records(run_sql(f"WITH {ARCHIVED} FROM archive", data_dir))


def test_approx_rolling_customers_are_within_five_percent(spark, data_dir):
    customers_by_day = defaultdict(set)
    for row in read_archive_rows(data_dir):
        if row["event_time"] and row["customer_id"] is not None:
            customers_by_day[row["event_time"].date()].add(row["customer_id"])
    actual = to_sorted_tuples(estimates.run_approx_rolling_customers(spark, data_dir))
    assert sorted(day for day, _, _ in actual) == sorted(customers_by_day)
    for day, daily_estimate, weekly_estimate in actual:
        weekly_customers = set().union(
            *(customers_by_day.get(day - timedelta(days=lag), ()) for lag in range(7))
        )
        assert daily_estimate == pytest.approx(
            len(customers_by_day[day]), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_customers), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
    WITH {ARCHIVED}
    SELECT event_time::DATE, list(price * quantity ORDER BY price * quantity) FROM archived
    WHERE event_type <> 'CANCELLED' AND price * quantity IS NOT NULL GROUP BY 1"""
    values_by_day = dict(to_sorted_tuples(run_sql(sql, data_dir)))
    actual = to_sorted_tuples(estimates.run_approx_value_quantiles(spark, data_dir))
    assert len(actual) == len(values_by_day)
    for day, count, *quantiles in actual:
        assert count == len(values_by_day[day])
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values_by_day[day], value) + 1
            max_rank = bisect_right(values_by_day[day], value)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_approx_hot_keys_include_all_frequent_values(spark, data_dir):
    rows = read_archive_rows(data_dir)
    fields = ("order_id", "customer_id", "product_id")
    counts = Counter((f, row[f]) for row in rows for f in fields if row[f] is not None)
    assert_rows(
        estimates.run_approx_hot_keys(spark, data_dir),
        [(*key, n, len(rows)) for key, n in counts.items() if n >= 0.003 * len(rows)],
    )


def test_replay_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    archived_keys = {
        (row["order_id"], row["event_time"]) for row in read_archive_rows(data_dir)
    }
    sql = f"""
    WITH {DECODED} SELECT msg_partition, msg_offset, order_id, event_time FROM decoded
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL"""
    actual = to_sorted_tuples(estimates.run_approx_replay_screen(spark, data_dir))
    assert_rows(run_sql(sql, data_dir), [row[:4] for row in actual])
    incoming_keys = {row[2:4] for row in actual}
    unflagged_keys = {row[2:4] for row in actual if row[4] is False}
    assert not unflagged_keys & archived_keys
    assert len(incoming_keys - unflagged_keys - archived_keys) <= 0.01 * len(
        incoming_keys - archived_keys
    )


def test_approx_active_counts_are_within_five_percent(spark, data_dir):
    actual = to_sorted_tuples(run_stream_approx_active_counts(spark, data_dir))
    for estimate, exact in zip(
        actual, to_sorted_tuples(run_sql(EXACT_ACTIVE_COUNTS, data_dir)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_sample_keeps_all_events_for_about_ten_percent_of_orders(
    spark, data_dir, tmp_path
):
    rows = read_archive_rows(data_dir)
    path = str(tmp_path / "sample")
    orders = to_sorted_tuples(
        estimates.sample_orders(read_archive(spark, data_dir), path)
    )
    event_counts = Counter(
        row["order_id"] for row in rows if row["order_id"] is not None
    )
    sampled_ids = {order_id for order_id, _, sampled in orders if sampled}
    assert {order_id: count for order_id, count, _ in orders} == event_counts
    assert abs(len(sampled_ids) - len(orders) / 10) <= 1.5 * sqrt(len(orders))
    expected = [tuple(row.values()) for row in rows if row["order_id"] in sampled_ids]
    assert_rows(spark.read.parquet(path), expected)


def test_samples_are_nested_by_fraction_and_vary_by_seed(spark):
    orders_df = spark.range(2000).select(col("id").cast("string").alias("order_id"))

    def sample(fraction: float, seed: int) -> set:
        return set(
            to_sorted_tuples(orders_df.filter(estimates.is_sampled(fraction, seed)))
        )

    assert (
        set()
        == sample(0, 0)
        < sample(0.1, 0)
        < sample(0.3, 0)
        < sample(1, 0)
        == sample(1, 1)
    )
    assert sample(0.1, 0) != sample(0.1, 1)
