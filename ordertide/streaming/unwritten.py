"""Read the order application's pending output from its checkpointed state.

A window is not emitted until the watermark passes it, so when traffic or the job stops, the last
minutes are missing from the tables. Spark's state reader exposes them without affecting the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordertide.model import EVENT_KEY
from ordertide.operators.windows import with_window_bounds, with_date
from ordertide.plans.outputs import CUSTOMER_VALUE, LATEST_ORDERS, OutputTable
from ordertide.sources.inputs import create_literal_df
from ordertide.sources.paths import StoragePath
from ordertide.streaming.order_job import order_tables
from ordertide.streaming.replay import replay_backlog
from ordertide.streaming.settings import StreamSettings


def _read_aggregation_state(
    spark: SparkSession, checkpoint: str, key_column: str
) -> DataFrame:
    """Read the latest state of the aggregation keyed by `key_column`, with its buffer as `held`."""
    for (operator_id,) in (
        spark.read.load(checkpoint, "state-metadata").select("operatorId").collect()
    ):
        state = spark.read.load(checkpoint, format="statestore", operatorId=operator_id)
        if key_column in state.schema["key"].dataType.names:
            [buffer_field] = set(state.schema["value"].dataType.names) - {
                "extremumOrdering"
            }
            return state.select("key.*", col("value")[buffer_field].alias("held"))
    raise ValueError(f"{checkpoint} holds no state by {key_column}")


def read_pending_rows(
    spark: SparkSession, settings: StreamSettings, output: OutputTable
) -> DataFrame:
    """Return the rows that would be appended to `output` if all open windows closed now."""
    checkpoint = settings.checkpoint(output.folder)
    if not StoragePath(spark, checkpoint).glob("commits/[0-9]*"):
        return create_literal_df(spark, [], output.schema)
    pending_events = _read_aggregation_state(spark, checkpoint, "event_time").select(
        *EVENT_KEY, "held.*"
    )
    window_state = _read_aggregation_state(spark, checkpoint, "window")
    if output is LATEST_ORDERS:
        events = pending_events.unionByName(window_state.select("order_id", "held.*"))
        return output.compute(events, settings.window)

    subtotals = with_window_bounds(
        window_state.withColumnRenamed("held", output.measure)
    )
    partial_aggs = output.compute(pending_events, settings.window).unionByName(
        with_date(subtotals, "window_start")
    )
    grouped = partial_aggs.groupBy(*partial_aggs.drop(output.measure).columns)
    return grouped.agg(F.sum(output.measure).alias(output.measure)).select(
        *partial_aggs.columns
    )


def run_stream_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the customer value table and return the totals of open windows."""
    root = replay_backlog(
        spark, data_dir, partial(order_tables, outputs=[CUSTOMER_VALUE])
    )
    return read_pending_rows(spark, StreamSettings(root), CUSTOMER_VALUE)
