"""Exact frequent itemset mining with a size limit, using prefix growth over projected baskets.

Spark ML's FP-growth has no limit on itemset size, so a few large, similar baskets make it
enumerate exponentially many itemsets. Here an itemset is only extended by items that are
frequent with its prefix, and growth stops at the maximum size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
)

from ordertide.operators.skew import skew_aware_join
from ordertide.sources.workspace import frees_its_steps, materialize


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend `prefix` with each item of `rest`, keeping only the later items in `rest`.

    Identical rows are merged by summing `weight`. The shuffle also distributes a large basket
    across tasks.
    """
    exploded = baskets.select("*", posexplode("rest").alias("index", "item"))
    extended = exploded.select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
    extensible = extended.filter(F.size("rest") > 0)
    return materialize(
        extensible.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight"))
    )


@frees_its_steps
def frequent_sets(basket_items: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return the sorted `items` and `basket_count` of frequent itemsets of size 2 to `max_size`.

    `basket_items` must hold distinct (`basket`, `item`) rows. Baskets are built from frequent
    items only, which bounds their size by the row count divided by the support `min_count`.
    """
    freq_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .select("item")
    )
    baskets = (
        skew_aware_join(basket_items, materialize(freq_items), ["item"])
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("weight"))
    )
    itemset_dfs = []
    for size in range(2, max_size + 1):
        projected = _extend_prefixes(baskets)
        freq_itemsets = materialize(
            projected.select("prefix", explode("rest").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("basket_count"))
            .filter(col("basket_count") >= min_count)
        )
        itemset_dfs.append(freq_itemsets)
        if size < max_size:
            extensions = freq_itemsets.groupBy("prefix").agg(
                collect_list("item").alias("viable")
            )
            baskets = skew_aware_join(
                projected.filter(F.size("rest") > 1), extensions, ["prefix"]
            )
            baskets = baskets.withColumn(
                "rest", sort_array(array_intersect("rest", "viable"))
            )
    items = array_append("prefix", col("item")).alias("items")
    return reduce(DataFrame.unionByName, itemset_dfs).select(items, "basket_count")
