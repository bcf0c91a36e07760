"""Order cancellation prediction using logistic regression on features known at creation time."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from math import inf, log

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from ordertide.functions.events import is_cancellation, all_not_null
from ordertide.functions.times import midnight, utc_hour
from ordertide.model import (
    ARCHIVE_ORDER,
    TYPICAL_PRICE_RANGE,
    TYPICAL_QUANTITY_RANGE,
    VALUE_DETAILS,
)
from ordertide.operators.orders import transform_order_events
from ordertide.operators.skew import skew_aware_join
from ordertide.operators.timeline import Timeline
from ordertide.plans.lifecycle import creation_time
from ordertide.sources.inputs import create_literal_df, read_archive
from ordertide.sources.paths import StoragePath
from ordertide.sources.workspace import (
    cached,
    materialize,
    new_workspace,
    write_and_reload,
)

_LOG = logging.getLogger(__name__)

_CUSTOMER_HISTORY_SCHEMA = "customer_id string, past_orders bigint, past_cancels bigint"

# Smoothing strength: a customer's history outweighs the base rate beyond this many orders.
_PRIOR_ORDERS = 10
_NIGHT_ENDS_AT_HOUR = 5


def created_orders(archive: DataFrame) -> DataFrame:
    """Return each order's first CREATED event and `cancelled_at`, its first later cancellation."""

    def summarize_orders(events: DataFrame, timeline: Timeline) -> DataFrame:
        since_creation = timeline.annotate(events, created_at=creation_time()).filter(
            all_not_null("created_at")
        )
        creation = struct("event_time", "customer_id", "quantity", "price")
        orders = since_creation.groupBy("order_id").agg(
            min_by(creation, "event_time").alias("creation"),
            F.min(when(is_cancellation(), col("event_time"))).alias("cancelled_at"),
        )
        return orders.select("order_id", "creation.*", "cancelled_at")

    return transform_order_events(
        archive, ARCHIVE_ORDER, VALUE_DETAILS, summarize_orders
    )


def _build_features(base_rate: float) -> Column:
    """Build the price, quantity, night-time and customer history features. All values are finite.

    The excess of a price or quantity over its typical range is a separate feature, so that
    outliers contribute without distorting the fit for typical values.
    """

    def encode_amount(name: str, low: int, high: int) -> list[Column]:
        is_valid = coalesce((col(name) > 0) & (col(name) < inf), lit(False))
        log_amount = when(is_valid, F.log(name) - log(low)).otherwise(0.0)
        capped = least(log_amount, lit(log(high / low)))
        return [capped, log1p(log_amount - capped), is_valid.cast("double")]

    cancels = coalesce("past_cancels", lit(0)) + _PRIOR_ORDERS * base_rate
    orders = coalesce("past_orders", lit(0)) + _PRIOR_ORDERS
    is_night = coalesce(utc_hour("event_time") < _NIGHT_ENDS_AT_HOUR, lit(False))
    return array_to_vector(
        array(
            *encode_amount("price", *TYPICAL_PRICE_RANGE),
            *encode_amount("quantity", *TYPICAL_QUANTITY_RANGE),
            is_night.cast("double"),
            F.log(cancels / (orders - cancels)),
        )
    )


@dataclass(frozen=True)
class CancellationModel:
    """A saved logistic regression model and the customer history table used for scoring."""

    regression: LogisticRegressionModel
    records: DataFrame
    base_rate: float

    @classmethod
    def train(cls, orders: DataFrame, path: str) -> CancellationModel:
        """Train on `created_orders` with a `cancelled` label and save the model to a new path."""
        spark = orders.sparkSession
        customer_counts = orders.groupBy("customer_id").agg(
            count("*").alias("past_orders"), count_if("cancelled").alias("past_cancels")
        )
        history = write_and_reload(customer_counts, f"{path}/customers")
        n_cancels, n_orders = history.agg(
            F.sum("past_cancels"), F.sum("past_orders")
        ).first()
        base_rate = ((n_cancels or 0) + 1) / ((n_orders or 0) + 2)

        # Exclude each order from its customer's history (leave-one-out) to avoid target leakage.
        label = col("cancelled").cast("int")
        examples = skew_aware_join(
            orders, history, ["customer_id"], "left"
        ).withColumns(
            {
                "past_orders": col("past_orders") - 1,
                "past_cancels": col("past_cancels") - label,
            }
        )
        # Add one dummy order per class so the fit is defined even if the data lacks a class.
        prior = create_literal_df(spark, [(False,), (True,)], "cancelled boolean")
        examples = examples.unionByName(prior, allowMissingColumns=True)
        examples = examples.select(
            label.alias("label"), _build_features(base_rate).alias("features")
        )
        with cached(examples):
            regression = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)

        regression.save(f"{path}/regression")
        StoragePath(spark, f"{path}/prior.json").write_json({"base_rate": base_rate})
        return cls(regression, history, base_rate)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CancellationModel:
        """Load the model that `train` saved at `path`."""
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.schema(_CUSTOMER_HISTORY_SCHEMA).parquet(f"{path}/customers"),
            **StoragePath(spark, f"{path}/prior.json").read_json(),
        )

    def score(self, created_events: DataFrame) -> DataFrame:
        """Add a cancellation `probability` to CREATED events. Null fields are allowed."""
        enriched = skew_aware_join(
            created_events, self.records, ["customer_id"], "left"
        )
        scored = self.regression.transform(
            enriched.withColumn("features", _build_features(self.base_rate))
        )
        probability = vector_to_array(col("probability"))[1].alias("probability")
        return scored.select(*created_events.columns, probability)


def evaluate_predictions(scored: DataFrame) -> dict:
    """Compute ROC AUC and calibration metrics for `probability` against `cancelled`."""
    label = col("cancelled").cast("double")
    metrics = scored.agg(
        count("*").alias("orders"),
        avg(label).alias("cancelled_share"),
        avg("probability").alias("mean_probability"),
        avg((col("probability") - label) ** 2).alias("brier_score"),
    ).first()
    auc = None
    if metrics.orders and 0 < metrics.cancelled_share < 1:
        # Round to four decimals to limit distinct scores, so the ROC curve needs no large sort.
        rounded = F.round("probability", 4).alias("rawPrediction")
        auc = BinaryClassificationEvaluator().evaluate(
            scored.select(rounded, label.alias("label"))
        )
    return {**metrics.asDict(), "area_under_roc": auc}


def predict_cancellation(archive: DataFrame, train_end: date, path: str) -> DataFrame:
    """Train on events before `train_end` and score the orders created on or after it.

    The model, the scores and `quality.json` are saved under `path`.
    """
    orders = materialize(created_orders(archive))
    is_train = col("event_time") < midnight(train_end)
    known_cancelled = coalesce(col("cancelled_at") < midnight(train_end), lit(False))
    model = CancellationModel.train(
        orders.filter(is_train).withColumn("cancelled", known_cancelled),
        f"{path}/model",
    )
    scores = model.score(orders.filter(~is_train)).select(
        "order_id",
        col("event_time").alias("created_at"),
        all_not_null("cancelled_at").alias("cancelled"),
        "probability",
    )
    scores = write_and_reload(scores, f"{path}/scores")
    metrics = evaluate_predictions(scores)
    _LOG.info("cancellation model at %s: %s", path, metrics)
    StoragePath(archive.sparkSession, f"{path}/quality.json").write_json(metrics)
    return scores


def run_predict_cancellation(
    spark: SparkSession, data_dir: str, train_end: date = date(2025, 3, 7)
) -> DataFrame:
    """Train on the archive's orders before `train_end` and score the rest."""
    path = new_workspace(spark, "cancellation")
    return predict_cancellation(read_archive(spark, data_dir), train_end, path)
