"""Score each new order in the stream for cancellation risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import is_creation, all_not_null
from ordertide.model import EVENT_KEY, POSITION_COLUMNS, POSITION_SCHEMA, VALUE_DETAILS
from ordertide.models.cancellation import CancellationModel, created_orders
from ordertide.operators.decoding import decode
from ordertide.operators.windows import with_date
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialized, new_workspace
from ordertide.streaming.replay import replay_backlog
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import append_without_metadata_log, read_appended_table

SCORES_TABLE = "cancellation_scores"
SCORES_SCHEMA = (
    f"{POSITION_SCHEMA}, order_id string, event_time timestamp, probability double"
)


def cancellation_scores(
    messages: DataFrame, settings: StreamSettings, model_path: str
) -> list[DataStreamWriter]:
    """Score every CREATED message with a saved model, including duplicate and late messages.

    Hot customer keys in a batch are spread across all tasks to avoid skew in the record lookup.
    """
    model = CancellationModel.load(messages.sparkSession, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scores = model.score(batch_df).select(
            *POSITION_COLUMNS, "order_id", "event_time", "probability"
        )
        return with_date(scores, "event_time")

    fields = (*EVENT_KEY, *VALUE_DETAILS)
    creations = decode(messages, fields).filter(
        is_creation() & all_not_null(*EVENT_KEY)
    )
    model_input = creations.select(*POSITION_COLUMNS, *fields)
    return [
        append_without_metadata_log(
            model_input, settings, SCORES_TABLE, finish=score_batch
        )
    ]


def run_stream_score_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the full archive, then replay the message log and score it."""
    model_path = new_workspace(spark, "cancellation")
    with materialized(created_orders(read_archive(spark, data_dir))) as orders:
        CancellationModel.train(
            orders.withColumn("cancelled", all_not_null("cancelled_at")), model_path
        )
    job = partial(cancellation_scores, model_path=model_path)
    return read_appended_table(
        spark, replay_backlog(spark, data_dir, job), SCORES_TABLE, SCORES_SCHEMA
    )
