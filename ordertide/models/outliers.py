"""Anomaly detection that ranks customers by how far their behaviour deviates from the population.

Each behaviour is measured as a fraction of a customer's events. Its baseline captures both the
mean rate and the variance between customers, so that neither a single odd event from a new
customer nor a small deviation by a high-volume customer produces a high anomaly score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from ordertide.functions.events import is_cancellation, is_update, all_not_null
from ordertide.functions.times import MINUTE, slot
from ordertide.model import ARCHIVE_ORDER
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.timeline import slice_by_range, running_sum
from ordertide.plans.products import is_price_outlier, compute_median_prices
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import frees_its_steps, materialize, materialized

BEHAVIOURS = ("burst", "change", "cancel", "price")


@dataclass(frozen=True)
class BehaviourBaseline:
    """A beta-binomial model of one behaviour: its mean rate and within-customer correlation."""

    rate: float
    correlation: float

    def surprise(self, hits: Column, trials: Column) -> Column:
        """Return the approximate z-score of `hits` out of `trials`, or 0 if below the baseline."""

        def deviance_term(observed: Column, rate: float) -> Column:
            return when(
                observed > 0, observed * log(observed / (trials * rate))
            ).otherwise(0)

        deviance = 2 * (
            deviance_term(hits, self.rate) + deviance_term(trials - hits, 1 - self.rate)
        )
        dispersion = 1 + (trials - 1) * self.correlation
        return when(
            hits > trials * self.rate, sqrt(F.abs(deviance) / dispersion)
        ).otherwise(0)


def count_customer_behaviours(events: DataFrame) -> DataFrame:
    """Count the deduplicated `events` that show each behaviour, per customer.

    burst: follows another event in the same minute. change: is an update.
    cancel: is a cancellation. price: is an outlier relative to the product's median price.
    """
    median_prices = materialize(compute_median_prices(events))
    enriched = skew_aware_join(
        events.filter(all_not_null("customer_id")),
        median_prices,
        ["product_id"],
        "left",
    )
    minute_counts = enriched.groupBy("customer_id", slot("event_time", MINUTE)).agg(
        count("*").alias("event_count"),
        (count("*") - 1).alias("burst"),
        count_if(is_update()).alias("change"),
        count_if(is_cancellation()).alias("cancel"),
        count_if(is_price_outlier()).alias("price"),
    )
    return minute_counts.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in ("event_count", *BEHAVIOURS))
    )


def fit_baselines(counts: DataFrame, max_weight: float) -> dict[str, BehaviourBaseline]:
    """Fit each behaviour's baseline by the method of moments, in one pass over the customers."""
    n_events = col("event_count")
    terms = {"weight": lit(1.0), "noise": 1 / n_events}
    for name in BEHAVIOURS:
        terms |= {
            name: col(name) / n_events,
            f"{name}_squared": (col(name) / n_events) ** 2,
        }
    weight = least(n_events, lit(max_weight))
    sums = (
        counts.agg(*(F.sum(weight * t).alias(n) for n, t in terms.items()))
        .fillna(0)
        .first()
    )

    def fit_baseline(name: str) -> BehaviourBaseline:
        rate = (sums[name] + 0.5) / (sums.weight + 1)
        sum_of_squares = (
            sums[f"{name}_squared"] - 2 * rate * sums[name] + rate**2 * sums.weight
        )
        overdispersion = sum_of_squares / (rate * (1 - rate)) - sums.noise
        return BehaviourBaseline(
            rate, min(1.0, max(0.0, overdispersion / (sums.weight - sums.noise + 1)))
        )

    return {name: fit_baseline(name) for name in BEHAVIOURS}


@frees_its_steps
def unusual_customers(archive: DataFrame, max_weight: float = 50) -> DataFrame:
    """Rank all customers by descending anomaly score, with per-behaviour scores and main reason.

    All events are used, but each customer's weight in the baselines is capped at `max_weight`
    events so that one high-volume customer cannot dominate. Infinity weights all events equally.
    """
    columns = ["customer_id", "product_id", "event_type", "price"]
    with materialized(
        deduplicate_events(archive, ARCHIVE_ORDER, columns).drop("order_id")
    ) as events:
        counts = materialize(count_customer_behaviours(events))
    z_scores = {
        f"{name}_score": baseline.surprise(col(name), col("event_count"))
        for name, baseline in fit_baselines(counts, max_weight).items()
    }
    top_behaviour = greatest(
        *(
            struct(col(f"{n}_score").alias("score"), lit(n).alias("habit"))
            for n in BEHAVIOURS
        )
    )
    scored = (
        counts.withColumns(z_scores)
        .withColumn("score", sqrt(sum(col(name) ** 2 for name in z_scores)))
        .withColumn("main_reason", when(col("score") > 0, top_behaviour["habit"]))
    )
    scored, ranking = slice_by_range(scored, [], [-col("score"), "customer_id"])
    return ranking.annotate(scored, place=running_sum(lit(1))).select(
        "customer_id", "place", "score", "main_reason", "event_count", *z_scores
    )


def run_unusual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's customers by anomalous bursts, updates, cancellations and prices."""
    return unusual_customers(read_archive(spark, data_dir))
