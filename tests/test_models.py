"""Tests for model accuracy on holdout data and for handling of edge-case rows."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from ordertide.functions.times import midnight
from ordertide.models import cancellation, demand, outliers, recommendations, segments
from ordertide.plans.events_sql import ARCHIVED, DECODED, TRACKED
from ordertide.plans.products_sql import PURCHASES
from ordertide.sources.inputs import read_archive
from ordertide.streaming.scoring import run_stream_score_cancellation
from tests.builders import make_archive_df, at, event
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    records,
    run_sql,
    to_sorted_tuples,
)

SPLIT_DATE = date(2025, 3, 7)


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_model_meets_holdout_auc_and_is_calibrated(
    spark, large_shop_data, tmp_path
):
    archive_df = read_archive(spark, large_shop_data)
    scored_pdf = (
        cancellation.predict_cancellation(archive_df, SPLIT_DATE, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    auc = area_under_roc(scored_pdf.probability, scored_pdf.cancelled)
    assert auc >= 0.62
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.05
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_scores_all_holdout_orders_without_label_leakage(spark, odd_data, tmp_path):
    sql = f"""
    WITH {TRACKED}
    SELECT order_id, min(event_time) FILTER (event_type = 'CREATED') AS created_at,
        coalesce(max(event_time) FILTER (event_type = 'CANCELLED') > created_at, false) AS cancelled
    FROM tracked GROUP BY order_id HAVING created_at >= DATE '{SPLIT_DATE}'"""
    archive_df = read_archive(spark, odd_data)
    scored_df = cancellation.predict_cancellation(
        archive_df, SPLIT_DATE, str(tmp_path / "all")
    )
    in_range_df = scored_df.where("probability BETWEEN 0 AND 1")
    assert_matches_sql(in_range_df.drop("probability"), sql, odd_data)

    is_holdout_cancellation = (col("event_time") >= midnight(SPLIT_DATE)) & (
        col("event_type") == "CANCELLED"
    )
    masked_event_type = when(is_holdout_cancellation, "UPDATED").otherwise(
        col("event_type")
    )
    masked_scored_df = cancellation.predict_cancellation(
        archive_df.withColumn("event_type", masked_event_type),
        SPLIT_DATE,
        str(tmp_path / "blind"),
    )
    assert_rows(
        masked_scored_df.drop("cancelled"),
        to_sorted_tuples(scored_df.drop("cancelled")),
    )


def test_streaming_scores_meet_auc_threshold_and_match_for_duplicates(
    spark, large_shop_data
):
    sql = f"""
    WITH {DECODED}
    SELECT msg_partition, msg_offset, text, coalesce(max(event_time)
        FILTER (event_type = 'CANCELLED') OVER (PARTITION BY order_id) > event_time, false) AS label
    FROM decoded WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_type = 'CREATED'"""
    created_pdf = run_sql(sql, large_shop_data).to_pandas()
    scores_pdf = (
        run_stream_score_cancellation(spark, large_shop_data).toArrow().to_pandas()
    )
    joined_pdf = created_pdf.merge(
        scores_pdf, on=["msg_partition", "msg_offset"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(scores_pdf) == len(created_pdf)
    assert joined_pdf.probability.between(0, 1).all()
    assert joined_pdf.groupby("text").probability.nunique().max() == 1
    assert area_under_roc(joined_pdf.probability, joined_pdf.label) >= 0.6


@pytest.mark.parametrize("data", ["large_shop_data", "odd_data"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, tmp_path, data
):
    sql = f"""
    WITH {ARCHIVED}
    SELECT customer_id, ln(count(*)) AS log_events,
        count(*) FILTER (event_type = 'CANCELLED') / count(*) AS cancel_share,
        coalesce(avg(CASE WHEN price > 0 AND quantity > 0 THEN ln(price * quantity) END), 0)
            AS mean_log_value
    FROM archived WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    data_dir = request.getfixturevalue(data)
    model_path = str(tmp_path / "model")
    customers_df = segments.customer_segments(read_archive(spark, data_dir), model_path)
    assert_matches_sql(customers_df.drop("segment"), sql, data_dir)

    customers_pdf = customers_df.toArrow().to_pandas()
    features = customers_pdf[list(segments.FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[customers_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert ((scaled - centroids[customers_pdf.segment]) ** 2).sum() <= 0.6 * (
        scaled**2
    ).sum()
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.9

    reassigned_df = segments.assign_segments(
        PipelineModel.load(model_path), customers_df.drop("segment")
    )
    assert_rows(reassigned_df, to_sorted_tuples(customers_df))


def test_forecast_outperforms_mean_baseline(spark, large_shop_data):
    forecast_pdf = (
        demand.run_forecast_product_demand(spark, large_shop_data).toArrow().to_pandas()
    )
    assert (forecast_pdf.forecast >= 0).all()
    squared_errors = {
        name: ((forecast_pdf[name] - forecast_pdf.actual) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] < squared_errors["baseline"]


def test_forecast_covers_every_hour_for_each_known_product(spark, odd_data):
    sql = f"""
    WITH {ARCHIVED},
    created AS (
        SELECT product_id, date_trunc('hour', event_time) AS hour_start, count(*) AS n
        FROM archived WHERE event_type = 'CREATED' AND product_id IS NOT NULL GROUP BY ALL),
    hours AS (
        SELECT product_id, sum(n) / 288 AS baseline,
            TIMESTAMP '2025-03-09' + to_hours(unnest(range(24))) AS hour_start
        FROM created WHERE created.hour_start::DATE BETWEEN '2025-02-25' AND '2025-03-08'
        GROUP BY product_id)
    SELECT product_id, hour_start, coalesce(n, 0) AS actual, baseline
    FROM hours LEFT JOIN created USING (product_id, hour_start)"""
    forecast_df = demand.run_forecast_product_demand(spark, odd_data)
    assert_matches_sql(
        forecast_df.where("forecast >= 0").drop("forecast"), sql, odd_data
    )


def get_purchases_by_customer(data_dir: str) -> tuple[dict, dict]:
    """Return each customer's purchased products before SPLIT_DATE, and on or after it."""
    sql = f"WITH {PURCHASES} SELECT customer_id, product_id, event_time FROM purchases"
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, event_time in to_sorted_tuples(run_sql(sql, data_dir)):
        (train_purchases if event_time.date() < SPLIT_DATE else holdout_purchases)[
            customer
        ].add(product)
    return train_purchases, holdout_purchases


def collect_recommendations(spark, data_dir: str) -> dict[str, list[dict]]:
    recs_by_customer = defaultdict(list)
    for row in records(
        recommendations.run_recommend_products(spark, data_dir).orderBy("place")
    ):
        recs_by_customer[row["customer_id"]].append(row)
    return recs_by_customer


def test_recommendation_hit_rate_exceeds_bestseller_baseline(spark, large_shop_data):
    train_purchases, holdout_purchases = get_purchases_by_customer(large_shop_data)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer, rows in collect_recommendations(spark, large_shop_data).items():
        baseline_recs = islice(
            (p for p in bestsellers if p not in train_purchases[customer]), 10
        )
        hits["model"] += not holdout_purchases[customer].isdisjoint(
            row["product_id"] for row in rows
        )
        hits["bestsellers"] += not holdout_purchases[customer].isdisjoint(baseline_recs)
    assert hits["model"] > hits["bestsellers"]


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, odd_data):
    train_purchases, _ = get_purchases_by_customer(odd_data)
    catalogue = set().union(*train_purchases.values())
    recs_by_customer = collect_recommendations(spark, odd_data)
    assert recs_by_customer.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        rows, candidates = recs_by_customer[customer], catalogue - products
        scores = [row["score"] for row in rows]
        assert [row["place"] for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row["product_id"] for row in rows} & candidates) == len(rows)
        assert scores == sorted(scores, reverse=True)


def test_injected_outliers_rank_first_with_expected_reason(spark):
    rng = Random(0)

    def make_random_event(
        customer_id: str, event_time: datetime | None = None, **overrides
    ) -> dict:
        event_time = event_time or at("00:00") + timedelta(seconds=rng.randrange(10**6))
        event_type = rng.choices(["CREATED", "UPDATED", "CANCELLED"], [6, 3, 1])[0]
        row = event(
            f"order_{rng.random()}",
            str(event_time),
            customer_id=customer_id,
            event_type=event_type,
        )
        return row | overrides

    rows = [make_random_event(f"cust_{rng.randrange(150)}") for _ in range(3000)]
    rows.append(make_random_event("newcomer", event_type="CANCELLED"))
    for _ in range(25):
        rows.append(make_random_event("burst", at("12:00")))
        rows.append(make_random_event("change", event_type="UPDATED"))
        rows.append(make_random_event("cancel", event_type="CANCELLED"))
        rows.append(make_random_event("price", price=500.0))
    ranking = records(
        outliers.unusual_customers(make_archive_df(spark, rows)).orderBy("place")
    )
    assert {(row["customer_id"], row["main_reason"]) for row in ranking[:4]} == {
        (behaviour, behaviour) for behaviour in outliers.BEHAVIOURS
    }
    assert [row["place"] for row in ranking] == list(range(1, 156))
