"""Product recommendations from association rules over consecutive first-time purchases.

A rule states that buyers of one product tend to buy another immediately before or after it. A
product's score for a customer is its share of all purchases plus the confidence of every rule
linking one of their purchases to it. Only adjacent purchases are paired, so mining cost is linear.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    stack,
)

from ordertide.functions.events import all_not_null
from ordertide.functions.times import midnight
from ordertide.operators.ranking import top_n_per_group
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.timeline import (
    Timeline,
    lag_struct,
    slice_by_range,
    running_sum,
    total,
)
from ordertide.plans.products import purchases
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import frees_its_steps, materialize


@dataclass(frozen=True)
class RuleThresholds:
    """Association rule thresholds. `min_steps=1` with `min_confidence=0` keeps every rule.

    min_steps: minimum support, i.e. how often the two products were bought consecutively.
    min_confidence: minimum share of the antecedent's adjacent purchases that are the consequent.
    prior_buyers: pseudo-count added to each product's buyers to down-weight rarely bought ones.
    """

    min_steps: int = 2
    min_confidence: float = 0.01
    prior_buyers: int = 20


def _product_popularity(purchased: DataFrame) -> DataFrame:
    """Compute each product's number of `buyers`, `share` of all purchases and popularity `rank`."""
    products = purchased.groupBy("product_id").agg(count("*").alias("buyers"))
    products, ranking = slice_by_range(products, [], [-col("buyers"), "product_id"])
    ranked = ranking.annotate(
        products, rank=running_sum(lit(1)), purchases=total("buyers")
    )
    share = (col("buyers") / col("purchases")).alias("share")
    return materialize(ranked.select("product_id", "buyers", share, "rank"))


def _mine_association_rules(
    purchased: DataFrame,
    timeline: Timeline,
    popularity: DataFrame,
    thresholds: RuleThresholds,
) -> DataFrame:
    """Return `product_id` -> `suggested` rules with `confidence` and the consequent's `share`."""
    transitions = timeline.annotate(purchased, before=lag_struct("product_id")).filter(
        all_not_null("before")
    )
    pair = ["product_id", "before.product_id"]
    symmetric_pairs = stack(lit(2), *pair, *reversed(pair)).alias(
        "product_id", "suggested"
    )
    pair_counts = (
        transitions.select(symmetric_pairs).groupBy("product_id", "suggested").count()
    )
    frequent_pairs = materialize(
        pair_counts.filter(col("count") >= thresholds.min_steps)
    )

    # Each purchase has up to two neighbours.
    confidence = col("count") / (2 * (col("buyers") + thresholds.prior_buyers))
    rules = skew_aware_join(
        frequent_pairs, popularity.select("product_id", "buyers"), ["product_id"]
    )
    rules = rules.filter(confidence >= thresholds.min_confidence).withColumn(
        "confidence", confidence
    )
    shares = popularity.select(col("product_id").alias("suggested"), "share")
    return materialize(
        skew_aware_join(rules, shares, ["suggested"]).drop("count", "buyers")
    )


@frees_its_steps
def recommend_products(
    archive: DataFrame,
    train_end: date,
    top_n: int = 10,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each customer's `top_n` products, excluding those they bought before `train_end`.

    This is equivalent to scoring the whole catalogue: a product that no rule suggests can only
    qualify if its popularity rank is at most `top_n` plus the customer's purchased product count.
    """
    first_purchases = (
        purchases(archive.filter(col("event_time") < midnight(train_end)))
        .groupBy("customer_id", "product_id")
        .agg(F.min("event_time").alias("first_bought"))
    )
    purchased, timeline = slice_by_range(
        first_purchases, ["customer_id"], ["first_bought", "product_id"]
    )
    popularity = _product_popularity(purchased)

    rules = _mine_association_rules(purchased, timeline, popularity, thresholds)
    rule_candidates = skew_aware_join(purchased, rules, ["product_id"]).select(
        "customer_id", col("suggested").alias("product_id"), "share", "confidence"
    )
    purchase_counts = materialize(purchased.groupBy("customer_id").count())
    rank = explode(sequence(lit(1), col("count") + top_n)).alias("rank")
    popular_candidates = skew_aware_join(
        purchase_counts.select("customer_id", rank), popularity, ["rank"]
    )
    candidates = rule_candidates.unionByName(
        popular_candidates, allowMissingColumns=True
    )
    scores = (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            (F.max("share") + coalesce(F.sum("confidence"), lit(0.0))).alias("score"),
            count("first_bought").alias("bought"),
        )
        .filter(col("bought") == 0)
    )
    top_products = top_n_per_group(
        scores, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return top_products.select("customer_id", "place", "product_id", "score")


def run_recommend_products(
    spark: SparkSession, data_dir: str, train_end: date = date(2025, 3, 7)
) -> DataFrame:
    """Write a table of ten recommendations per customer with a purchase before `train_end`."""
    return recommend_products(read_archive(spark, data_dir), train_end)
