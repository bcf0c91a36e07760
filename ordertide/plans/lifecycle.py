"""Order lifecycle reports: version history, amendments, event type transitions and violations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    stack,
    struct,
    when,
)

from ordertide.functions.events import (
    has_known_type,
    is_cancellation,
    is_creation,
    is_update,
    all_not_null,
)
from ordertide.functions.times import SECOND, to_micros, micros_between, utc_date
from ordertide.model import ARCHIVE_ORDER, CANCELLED, EVENT_DETAILS
from ordertide.operators.orders import transform_order_events
from ordertide.operators.quantiles import Distribution
from ordertide.operators.timeline import (
    WindowMeasure,
    Timeline,
    lead_struct,
    lag_struct,
    running_min,
    running_sum,
)
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialize

QUICK_CANCEL = timedelta(minutes=10)


def _changed(field: str) -> Column:
    return ~col(field).eqNullSafe(col("before")[field])


def creation_time() -> WindowMeasure:
    """Return a measure for the time of the order's first CREATED event, null on earlier rows."""
    return running_min(when(is_creation(), col("event_time")))


def order_state_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order for point-in-time lookups.

    No-op events create no version. `valid_from` is inclusive and `valid_to` is exclusive.
    """

    def build_versions(events: DataFrame, timeline: Timeline) -> DataFrame:
        typed_events = events.filter(all_not_null("event_type"))
        annotated = timeline.annotate(typed_events, before=lag_struct(*EVENT_DETAILS))
        changes = annotated.filter(~struct(*EVENT_DETAILS).eqNullSafe(col("before")))
        versioned = timeline.annotate(
            changes, version=running_sum(lit(1)), after=lead_struct("event_time")
        )
        return versioned.select(
            "order_id",
            "version",
            *EVENT_DETAILS,
            col("event_time").alias("valid_from"),
            col("after.event_time").alias("valid_to"),
            col("after").isNull().alias("is_current"),
        )

    return transform_order_events(archive, ARCHIVE_ORDER, EVENT_DETAILS, build_versions)


def run_order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every archived order."""
    return order_state_history(read_archive(spark, data_dir))


def order_amendments(archive: DataFrame) -> DataFrame:
    """Build a change feed comparing each UPDATED event with the order's previous event."""

    def compute_amendments(events: DataFrame, timeline: Timeline) -> DataFrame:
        typed_events = events.filter(all_not_null("event_type"))
        annotated = timeline.annotate(
            typed_events, before=lag_struct("event_time", *EVENT_DETAILS)
        )
        return annotated.filter(is_update() & all_not_null("before")).select(
            "order_id",
            "event_time",
            col("before.event_time").alias("previous_time"),
            (col("quantity").cast("bigint") - col("before.quantity")).alias(
                "quantity_change"
            ),
            (col("price") - col("before.price")).alias("price_change"),
            _changed("product_id").alias("product_changed"),
            _changed("customer_id").alias("customer_changed"),
        )

    return transform_order_events(
        archive, ARCHIVE_ORDER, EVENT_DETAILS, compute_amendments
    )


def run_order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes made by each archived update."""
    return order_amendments(read_archive(spark, data_dir))


def lifecycle_violations(archive: DataFrame) -> DataFrame:
    """Return one row per event and violated rule of the CREATED, UPDATED, CANCELLED lifecycle."""
    after_cancellation = col("before.event_type") == CANCELLED
    rules = {
        "not_created": col("created_at").isNull(),
        "created_again": is_creation() & (col("created_at") < col("event_time")),
        "cancelled_again": after_cancellation & is_cancellation(),
        "revived": after_cancellation & ~is_cancellation(),
        "customer_changed": col("customer_id") != col("before.customer_id"),
    }
    violation = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )

    def find_violations(events: DataFrame, timeline: Timeline) -> DataFrame:
        annotated = timeline.annotate(
            events.filter(has_known_type()),
            before=lag_struct("event_type", "customer_id"),
            created_at=creation_time(),
        )
        checked = annotated.select(
            "order_id", "event_time", violation.alias("violation"), "event_type"
        )
        return checked.filter(all_not_null("violation"))

    return transform_order_events(
        archive, ARCHIVE_ORDER, ["event_type", "customer_id"], find_violations
    )


def run_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived events that violate the order lifecycle."""
    return lifecycle_violations(read_archive(spark, data_dir))


def event_type_transitions(archive: DataFrame) -> DataFrame:
    """Compute event type transition frequencies and mean durations, including START and END."""

    def build_transitions(events: DataFrame, timeline: Timeline) -> DataFrame:
        normalized_type = when(has_known_type(), col("event_type")).otherwise("OTHER")
        typed_events = events.filter(all_not_null("event_type")).withColumn(
            "kind", normalized_type
        )
        annotated = timeline.annotate(
            typed_events,
            before=lag_struct("kind", "event_time"),
            after=lead_struct("event_time"),
        )
        incoming = [
            coalesce("before.kind", lit("START")),
            col("kind"),
            micros_between("before.event_time", "event_time") / to_micros(SECOND),
        ]
        terminal = [col("kind"), when(col("after").isNull(), "END"), lit(None)]
        transitions = stack(lit(2), *incoming, *terminal).alias(
            "from_type", "to_type", "seconds"
        )
        return annotated.select(transitions).filter(all_not_null("to_type"))

    transition_count = count("*")
    return (
        transform_order_events(
            archive, ARCHIVE_ORDER, ["event_type"], build_transitions
        )
        .groupBy("from_type", "to_type")
        .agg(
            transition_count.alias("move_count"),
            (
                transition_count
                / F.sum(transition_count).over(Window.partitionBy("from_type"))
            ).alias("share"),
            avg("seconds").alias("mean_seconds"),
        )
    )


def run_event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between event types in the archive."""
    return event_type_transitions(read_archive(spark, data_dir))


def order_funnel(
    archive: DataFrame, quick_cancel_threshold: timedelta = QUICK_CANCEL
) -> DataFrame:
    """Report updated and cancelled order counts and time to cancellation by creation date."""

    def summarize_outcomes(events: DataFrame, timeline: Timeline) -> DataFrame:
        annotated = timeline.annotate(events, created_at=creation_time())
        cancel_delay = when(
            is_cancellation(), micros_between("created_at", "event_time")
        )
        return (
            annotated.filter(all_not_null("created_at"))
            .groupBy("order_id", utc_date("created_at").alias("date"))
            .agg(
                bool_or(is_update()).alias("updated"), F.min(cancel_delay).alias("wait")
            )
        )

    orders = transform_order_events(
        archive, ARCHIVE_ORDER, ["event_type"], summarize_outcomes
    )
    order_counts = orders.groupBy("date", "wait").agg(
        count("*").alias("created"),
        count_if("updated").alias("updated"),
        count("wait").alias("cancelled"),
    )
    delay_distribution = Distribution(
        ["date"], "wait", "cancelled", bucket_width=to_micros(SECOND)
    )
    quick_cancels = when(
        col("wait") <= to_micros(quick_cancel_threshold), col("cancelled")
    ).otherwise(0)
    return (
        delay_distribution.rank(materialize(order_counts))
        .groupBy("date")
        .agg(
            F.sum("created").alias("created_orders"),
            F.sum("updated").alias("updated_orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            F.sum(quick_cancels).alias("quick_cancels"),
            (delay_distribution.median() / to_micros(SECOND)).alias(
                "median_wait_seconds"
            ),
        )
    )


def run_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the update and cancellation funnel for each daily cohort of archived orders."""
    return order_funnel(read_archive(spark, data_dir))
