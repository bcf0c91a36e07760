"""Tests that compare skew-safe operators with plain Python or Spark reference results."""

from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, collect_list, floor, sort_array, when

from ordertide.operators import timeline as measures
from ordertide.operators.bloom import BloomTable
from ordertide.operators.components import connected_components
from ordertide.operators.itemsets import frequent_sets
from ordertide.operators.quantiles import Distribution
from ordertide.operators.skew import skew_aware_join, find_hot_keys, aggregate_by_key
from ordertide.operators.timeline import Timeline, slice_by_range
from tests.builders import make_dataframe
from tests.compare import assert_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key on a third of the rows and null on another third."""
    remainder = col("id") % 3
    key = when(remainder == 0, -1).when(remainder == 1, col("id") % 1000)
    return spark.range(12_000).withColumn("key", key)


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_df = skewed.filter(find_hot_keys(skewed, ["key"]))
    assert_rows(hot_df.select("key").distinct(), [(-1,), (None,)])
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_standard_join(spark, skewed, how):
    lookup_df = make_dataframe(
        spark, [(-1, "a"), (-1, "b"), (4, "c"), (None, "d")], "key bigint, v string"
    )
    expected = to_sorted_tuples(skewed.join(lookup_df, "key", how))
    assert_rows(skew_aware_join(skewed, lookup_df, ["key"], how), expected)


def test_aggregate_by_key_handles_hot_and_regular_keys(skewed):
    def count_distinct_digits(df):
        return df.select("key", col("id") % 10).distinct().groupBy("key").count()

    assert_rows(
        aggregate_by_key(skewed, ["key"], count_distinct_digits),
        to_sorted_tuples(count_distinct_digits(skewed)),
    )


@pytest.mark.parametrize("cut", ["whole", "fixed slices", "range slices"])
def test_timeline_results_are_independent_of_slicing_strategy(spark, cut):
    rng = Random(0)
    steps = rng.sample(range(-500, 500), 200)
    rows = sorted((rng.choice("aaaabc"), step, rng.randint(-9, 9)) for step in steps)
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        keys, group_steps, values = zip(*group)
        running_aggs = (
            accumulate(values),
            accumulate(values, max),
            accumulate(values, min),
        )
        lag_and_lead = (None, *values), (*values[1:], None)
        expected += zip(
            keys, group_steps, *lag_and_lead, *running_aggs, [sum(values)] * len(values)
        )

    df = make_dataframe(spark, rows, "key string, step bigint, value bigint")
    if cut == "range slices":
        df, timeline = slice_by_range(df, ["key"], ["step"])
    else:
        slice_expr = None if cut == "whole" else floor(col("step") / 20)
        timeline = Timeline(["key"], ["step"], slice_expr)
    annotated_df = timeline.annotate(
        df,
        before=measures.lag_struct("value"),
        after=measures.lead_struct("value"),
        so_far=measures.running_sum("value"),
        high=measures.running_max("value"),
        low=measures.running_min("value"),
        total=measures.total("value"),
    )
    columns = [
        "key",
        "step",
        "before.value",
        "after.value",
        "so_far",
        "high",
        "low",
        "total",
    ]
    assert_rows(annotated_df.select(*columns), expected)


def test_quantiles_are_exact(spark):
    rng = Random(0)
    groups = {
        size: sorted(rng.randint(-60, 60) for _ in range(size))
        for size in (1, 2, 7, 400)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    counts_df = (
        make_dataframe(spark, rows, "size int, value bigint")
        .groupBy("size", "value")
        .count()
    )
    distribution = Distribution(["size"], "value", "count", bucket_width=7)
    quantiles_df = (
        distribution.rank(counts_df)
        .groupBy("size")
        .agg(distribution.percentile(95), distribution.median())
    )
    assert_rows(
        quantiles_df,
        [(n, v[(95 * n + 99) // 100 - 1], float(median(v))) for n, v in groups.items()],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [f"link {n}" for n in Random(0).sample(range(60), 60)]
    leaves = [f"ray {n}" for n in range(2000)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("a", "b"),
        ("b", "a"),
        ("z", "z"),
    ]
    labels_df = connected_components(
        make_dataframe(spark, edges, "x string, y string"), "x", "y"
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows(
        components_df, [(sorted(chain),), (sorted(["hub", *leaves]),), (["a", "b"],)]
    )


def test_frequent_sets_match_brute_force_counts(spark):
    rng = Random(0)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(1, 7))) for _ in range(60)]
    counts = Counter(
        s for items in baskets for n in (2, 3, 4) for s in combinations(items, n)
    )
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    itemsets_df = frequent_sets(
        make_dataframe(spark, basket_items, "basket int, item string"), 5, max_size=4
    )
    assert_rows(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 5],
    )


def test_bloom_table_is_compact_and_has_no_false_negatives(spark, tmp_path):
    num_keys = 20_000
    BloomTable.build(spark.range(num_keys), ["id"], str(tmp_path / "summary"))
    bloom_table = BloomTable(spark, str(tmp_path / "summary"))
    candidates_df = bloom_table.screen(spark.range(2 * num_keys), "maybe").filter(
        "maybe"
    )
    assert candidates_df.filter(col("id") < num_keys).count() == num_keys
    assert candidates_df.filter(col("id") >= num_keys).count() < num_keys / 100
    assert bloom_table.path.size() < 4 * num_keys
