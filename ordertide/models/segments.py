"""K-means customer segmentation by activity, cancellation rate and order value."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from ordertide.functions.events import is_cancellation, order_value, all_not_null
from ordertide.model import ARCHIVE_ORDER, VALUE_DETAILS
from ordertide.operators.dedup import deduplicate_events
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialize, new_workspace

FEATURES = ("log_events", "cancel_share", "mean_log_value")

# k-means|| initialisation steps: start with few and retry with more if a cluster is empty.
_INIT_STEPS = (2, 8, 32)


def customer_features(archive: DataFrame) -> DataFrame:
    """Compute each customer's log event count, cancellation rate and mean log order value."""
    events = deduplicate_events(archive, ARCHIVE_ORDER, VALUE_DETAILS).filter(
        all_not_null("customer_id")
    )
    log_value = when((col("price") > 0) & (col("quantity") > 0), log(order_value()))
    return events.groupBy("customer_id").agg(
        log(count("*")).alias("log_events"),
        (count_if(is_cancellation()) / count("*")).alias("cancel_share"),
        coalesce(avg(log_value), lit(0.0)).alias("mean_log_value"),
    )


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn("raw", array_to_vector(array(*FEATURES)))


def fit_segments(
    customers: DataFrame, n_segments: int = 4, seed: int = 0, most_passes: int = 40
) -> PipelineModel:
    """Fit a pipeline of feature scaling and k-means clustering.

    K-means runs until the centroids converge, for at most `most_passes` iterations.
    """
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    for steps in _INIT_STEPS:
        kmeans = KMeans(
            k=n_segments,
            seed=seed + steps,
            initSteps=steps,
            tol=0.01,
            maxIter=most_passes,
        )
        model = Pipeline(stages=[scaler, kmeans]).fit(_with_feature_vector(customers))
        if (
            sum(size > 0 for size in model.stages[-1].summary.clusterSizes)
            == n_segments
        ):
            break
    return model


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the nearest `segment` to rows of `customer_features`, including unseen customers."""
    assigned = model.transform(_with_feature_vector(customers))
    return assigned.select(*customers.columns, col("prediction").alias("segment"))


def customer_segments(
    archive: DataFrame, path: str, n_segments: int = 4, most_passes: int = 40
) -> DataFrame:
    """Cluster customers into segments and save the model for `PipelineModel.load(path)`."""
    customers = materialize(customer_features(archive))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    model = fit_segments(customers, n_segments, most_passes=most_passes)
    model.save(path)
    return assign_segments(model, customers)


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's customers into four segments."""
    return customer_segments(
        read_archive(spark, data_dir), new_workspace(spark, "segments")
    )
