"""Tests for physical plans and the distribution of work across tasks."""

import re
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, when

from ordertide.catalog import discover_reports
from ordertide.model import ARCHIVE_ORDER
from ordertide.operators.decoding import decode
from ordertide.operators.orders import transform_order_events
from ordertide.operators.timeline import running_sum
from ordertide.plans.consumers import get_unread_messages
from ordertide.plans.customers import customer_value_rollup
from ordertide.session import run_concurrently, temporary_options
from ordertide.sources.inputs import read_messages
from tests.builders import make_archive_df, event, make_dataframe

REPORTS = discover_reports()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("decode_messages", 0),
        ("dedup_events", 1),
        ("current_order_state", 1),
        ("latest_orders_per_window", 1),
        ("order_state_history", 1),
        ("lifecycle_violations", 1),
        ("conflicting_duplicates", 1),
        ("out_of_order_states", 1),
        ("customer_value_per_window", 2),
        ("cancelled_orders_per_window", 2),
        ("net_customer_value", 2),
        ("net_value_changes", 2),
    ],
)
def test_reports_have_expected_shuffle_count_and_no_expensive_operators(
    spark, shop_data, plan_of, name, expected
):
    plan = plan_of(REPORTS[name](spark, shop_data))
    assert count_shuffles(plan) == expected
    assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop_data, plan_of):
    plan = plan_of(REPORTS["cancelled_orders_per_window"](spark, shop_data))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["arrival_id", "order_id", "event_type", "event_time"]


def test_downstream_filters_do_not_duplicate_json_parsing(spark, shop_data, plan_of):
    events_df = decode(read_messages(spark, shop_data)).filter(
        "price > 0 AND event_time IS NOT NULL"
    )
    plan = plan_of(events_df)
    main_parse, syntax_check, numeric_reparse = (
        line for line in plan.splitlines() if "from_json(" in line
    )
    assert main_parse.count("from_json(") == syntax_check.count("from_json(") == 1
    # The syntax check extracts no event fields and only runs for payloads that are missing one.
    assert (
        plan.count("StructField(price") == 1
        and "OR isnotnull(from_json(" in syntax_check
    )
    # A string field is reparsed only if its value looks numeric.
    assert (
        numeric_reparse.count("from_json(")
        == numeric_reparse.count("THEN from_json(")
        == 4
    )


def test_resume_pushes_down_min_offsets_and_parses_before_join(spark, shop_data):
    offsets = [
        ("ahead", 0, 900),
        ("behind", 0, 700),
        ("ahead", 1, 500),
        ("behind", 1, 600),
    ]
    schema = "group_id string, msg_partition bigint, next_offset bigint"
    unread_df = get_unread_messages(
        read_messages(spark, shop_data), make_dataframe(spark, offsets, schema)
    )
    with temporary_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = unread_df._jdf.queryExecution().executedPlan().toString()
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan)[1]
    assert re.findall(r"GreaterThanOrEqual\(msg_offset,(\d+)\)", pushed_filters) == [
        "500",
        "700",
    ]
    assert plan.index("Join") < plan.index("from_json")


def test_top_n_applies_partial_limit_before_shuffle(spark, shop_data, plan_of):
    plan = plan_of(REPORTS["top_customers_per_hour"](spark, shop_data))
    assert "row_number(), 10, Partial" in plan


def test_rollup_grains_reuse_exchange_without_expand(spark, plan_of):
    next_day_event = event("a", "2024-01-02", customer_id=None)
    rollup_df = customer_value_rollup(
        make_archive_df(spark, [event("a"), next_day_event, event(None)])
    )
    counts = [
        (row.grain, row.event_count, row.order_count) for row in rollup_df.collect()
    ]
    subtotals = [
        (grain, n, 1) for grain in ("customer", "date", "date_customer") for n in (1, 2)
    ]
    assert sorted(counts) == [("all", 3, 1), *subtotals]
    plan = plan_of(rollup_df)
    assert "Expand" not in plan and plan.count(") ReusedExchange") == 3


def test_decoder_does_not_shuffle_large_input(spark, large_shop_data, plan_of):
    assert (
        count_shuffles(plan_of(REPORTS["decode_messages"](spark, large_shop_data))) == 0
    )


def test_skewed_order_is_split_into_balanced_partitions(spark):
    # Spark coalesces partitions smaller than 1 MB, so this many events are needed to get several.
    events_df = spark.range(3_000_000).select(
        col("id").alias("arrival_id"),
        when(col("id") % 3 == 0, "busy").otherwise(F.hex("id")).alias("order_id"),
        timestamp_micros("id").alias("event_time"),
    )

    def add_row_numbers(df, timeline):
        slice_id = lit(0) if timeline.slices is None else timeline.slices
        return timeline.annotate(df, number=running_sum(lit(1))).withColumn(
            "piece", slice_id
        )

    hot_key_df = transform_order_events(
        events_df, ARCHIVE_ORDER, ARCHIVE_ORDER, add_row_numbers
    ).filter("order_id = 'busy'")
    slice_counts = (
        hot_key_df.filter("number = arrival_id / 3 + 1")
        .groupBy("piece")
        .count()
        .collect()
    )
    sizes = [row["count"] for row in slice_counts]
    assert sum(sizes) == 1_000_000 and max(sizes) < 250_000


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    barrier, results = Barrier(2, timeout=30), []

    def fail():
        barrier.wait()
        raise OSError("disk full")

    def count_rows():
        barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, [fail, count_rows])
    assert results == [5]
