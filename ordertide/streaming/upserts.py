"""Tables maintained by streaming upserts, without waiting for windows to close.

Every upsert is tagged with its batch ID, so replaying a micro-batch is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.events import (
    CENTS_TYPE,
    has_amount_overflow,
    is_active,
    all_not_null,
    cents_to_bigint,
    effective_cents,
)
from ordertide.model import EVENT_KEY, LOG_ORDER, VALUE_DETAILS
from ordertide.operators.decoding import decode
from ordertide.operators.dedup import deduplicate_events, latest_per_key
from ordertide.operators.windows import customer_value
from ordertide.plans.loads import order_state_table
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.sources.keyed import KeyedTable
from ordertide.sources.workspace import cached
from ordertide.streaming.events import deduplicate_update_mode
from ordertide.streaming.replay import replay_hourly
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import for_each_batch

ORDER_STATE_TABLE = "order_state"
LIVE_VALUE_TABLE = "live_customer_value"
NET_VALUE_TABLE = "net_customer_value"
HOLDINGS_TABLE = "order_holdings"

_NET_METRIC_COLUMNS = ("live_orders", "cancelled_orders", "net_cents", "vast_orders")
_HOLDING_TYPE = (
    f"struct<customer_id: string, live: boolean, cents: {CENTS_TYPE}, vast: boolean>"
)


def current_order_state(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Upsert the latest event per order. Late events are accepted, and no state store is used."""
    table = order_state_table(messages.sparkSession, settings.table(ORDER_STATE_TABLE))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, latest_per_key(batch_df, ["order_id"], LOG_ORDER))

    return [
        for_each_batch(
            decode(messages).drop("msg_value"),
            settings,
            ORDER_STATE_TABLE,
            upsert_batch,
        )
    ]


def run_stream_current_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into the order state table in hourly batches, with one restart."""
    root = replay_hourly(spark, data_dir, current_order_state, restart=True)
    return order_state_table(spark, f"{root}/{ORDER_STATE_TABLE}").read()


def get_live_value_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of customer value per window, including open windows."""
    keys = ["window_start", "window_end", "customer_id", "date"]
    return KeyedTable(spark, f"{root}/{LIVE_VALUE_TABLE}", CUSTOMER_VALUE.schema, keys)


def live_customer_value(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Add each batch's new events to the stored totals per window and customer."""
    table = get_live_value_table(messages.sparkSession, settings.output_root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(customer_value(batch_df, settings.window)) as deltas:
            min_start_micros = deltas.agg(unix_micros(F.min("window_start"))).first()[0]
            if min_start_micros is None:
                return
            window_filter = col("window_start") >= timestamp_micros(
                lit(min_start_micros)
            )
            table.upsert(
                batch_id,
                table.plus(deltas, lambda stored: stored.filter(window_filter)),
            )

    events = deduplicate_update_mode(messages, settings.delay, VALUE_DETAILS)
    return [
        for_each_batch(events, settings, LIVE_VALUE_TABLE, upsert_batch, mode="update")
    ]


def run_stream_live_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into the live customer value table in hourly batches."""
    return get_live_value_table(
        spark, replay_hourly(spark, data_dir, live_customer_value)
    ).read()


def _get_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "customer_id string, live_orders bigint, cancelled_orders bigint, "
        f"net_cents {CENTS_TYPE}, vast_orders bigint"
    )
    return KeyedTable(spark, f"{root}/{NET_VALUE_TABLE}", schema, ["customer_id"])


def read_net_value(spark: SparkSession, root: str) -> DataFrame:
    """Return active and cancelled order counts and net value for each customer with an order.

    `net_cents` sums the active orders and is null while the total overflows a 64-bit integer.
    """
    net_cents = cents_to_bigint("net_cents", col("vast_orders") > 0)
    return (
        _get_totals_table(spark, root)
        .read()
        .withColumn("net_cents", net_cents)
        .drop("vast_orders")
    )


def _get_holdings_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of each order's current and previous holding (customer, status, amount).

    An event with a null type changes no holding, but if it arrives first, its later duplicates
    must still be dropped. It is therefore stored in a separate row, keyed by `untyped_at`.
    """
    schema = (
        "order_id string, untyped_at timestamp, event_time timestamp, "
        f"holding {_HOLDING_TYPE}, replaced {_HOLDING_TYPE}"
    )
    return KeyedTable(
        spark, f"{root}/{HOLDINGS_TABLE}", schema, ["order_id", "untyped_at"]
    )


def _compute_holding_updates(events: DataFrame, holdings: KeyedTable) -> DataFrame:
    """Return the holdings to upsert. Superseded versions are older, so including them is safe."""
    order_ids = events.select("order_id")
    stored = holdings.versions(order_ids).join(
        order_ids.distinct(), "order_id", "left_semi"
    )
    candidates = events.withColumn("fresh", lit(True)).unionByName(
        stored.select(*EVENT_KEY, "holding", lit(False).alias("fresh")),
        allowMissingColumns=True,
    )
    untyped_at = when(col("holding").isNull(), col("event_time")).alias("untyped_at")
    return (
        deduplicate_events(candidates, ["fresh", *LOG_ORDER], ["fresh", "holding"])
        .groupBy("order_id", untyped_at)
        .agg(
            max_by(struct("event_time", "holding", "fresh"), "event_time").alias(
                "newest"
            ),
            max_by("holding", when(~col("fresh"), col("event_time"))).alias("replaced"),
        )
        .filter("newest.fresh")
        .select(
            "order_id", "untyped_at", "newest.event_time", "newest.holding", "replaced"
        )
    )


def _compute_updated_totals(changes: DataFrame, totals: KeyedTable) -> DataFrame:
    def build_delta(column: str, sign: int) -> list[Column]:
        active_flag = col(column).live.cast("bigint")
        metrics = (
            active_flag,
            1 - active_flag,
            col(column).cents,
            col(column).vast.cast("bigint"),
        )
        return [col(column).customer_id, *(metric * sign for metric in metrics)]

    stacked = stack(lit(2), *build_delta("holding", 1), *build_delta("replaced", -1))
    deltas = changes.select(stacked.alias("customer_id", *_NET_METRIC_COLUMNS)).filter(
        all_not_null("net_cents")
    )
    affected_customers = deltas.select(col("customer_id").alias("touched")).distinct()
    join_condition = col("customer_id").eqNullSafe(col("touched"))
    return totals.plus(
        deltas,
        lambda stored: stored.join(affected_customers, join_condition, "left_semi"),
    )


def net_customer_value(
    messages: DataFrame, settings: StreamSettings
) -> list[DataStreamWriter]:
    """Maintain net customer value, with retractions for updated, reassigned or cancelled orders.

    Each batch writes only its own orders and their previous and current customers, and reads
    only the buckets containing those keys. Use many buckets to keep the scanned fraction small.
    """
    holdings = _get_holdings_table(messages.sparkSession, settings.output_root)
    totals = _get_totals_table(messages.sparkSession, settings.output_root)
    has_no_orders = col("live_orders") + col("cancelled_orders") == 0

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            holdings.upsert(batch_id, _compute_holding_updates(batch_df, holdings))
        totals.upsert(
            batch_id,
            _compute_updated_totals(holdings.read_upsert(batch_id), totals),
            has_no_orders,
        )

    amount_columns = effective_cents().alias("cents"), has_amount_overflow().alias(
        "vast"
    )
    holding = struct("customer_id", is_active().alias("live"), *amount_columns)
    events = (
        decode(messages, (*EVENT_KEY, *VALUE_DETAILS))
        .filter(all_not_null(*EVENT_KEY))
        .select(
            *EVENT_KEY,
            *LOG_ORDER,
            when(all_not_null("event_type"), holding).alias("holding"),
        )
    )
    return [for_each_batch(events, settings, NET_VALUE_TABLE, upsert_batch)]


def run_stream_net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into the net customer value table in hourly batches, with one restart."""
    root = replay_hourly(spark, data_dir, net_customer_value, restart=True)
    return read_net_value(spark, root)
