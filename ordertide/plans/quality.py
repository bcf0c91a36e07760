"""Data quality reports for the archive: conflicting duplicates, anomalies, delays and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    unix_micros,
    when,
)

from ordertide.functions.events import (
    has_known_type,
    is_cancellation,
    live_value,
    all_not_null,
)
from ordertide.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from ordertide.model import (
    ALLOWED_DELAY,
    ARCHIVE_ORDER,
    EVENT_DETAILS,
    EVENT_FIELD_TYPES,
    EVENT_FIELDS,
    EVENT_KEY,
    TYPICAL_DELAY_RANGE_SECONDS,
    TYPICAL_PRICE_RANGE,
    TYPICAL_QUANTITY_RANGE,
)
from ordertide.operators.dedup import deduplicate_events
from ordertide.operators.skew import aggregate_by_key, get_shuffle_partitions
from ordertide.operators.timeline import Timeline, running_max
from ordertide.sources.inputs import read_archive

CANDIDATE_DELAY_MINUTES = (1, 2, 5, 10, 30, 60)

_PERCENTILES = [50, 95, 99]
_SLICES_PER_TASK = 16


def conflicting_duplicates(archive: DataFrame) -> DataFrame:
    """Return events with conflicting duplicates and the fields that differ.

    Deduplication keeps only one of these versions and discards the rest.
    """

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    def filter_conflicts(df: DataFrame) -> DataFrame:
        payload = struct(*EVENT_DETAILS)
        key_window = Window.partitionBy(*EVENT_KEY)
        is_conflicting = F.min(payload).over(key_window) != F.max(payload).over(
            key_window
        )
        return (
            df.withColumn("_disagree", is_conflicting)
            .filter("_disagree")
            .drop("_disagree")
        )

    def summarize_conflicts(df: DataFrame) -> DataFrame:
        versions = (
            df.distinct()
            .groupBy(*EVENT_KEY, *EVENT_DETAILS)
            .agg(count("*").alias("arrivals"), F.min("arrival_id").alias("arrival_id"))
        )
        diff_cols = concat_ws(
            ",", *(when(has_conflict(name), name) for name in EVENT_DETAILS)
        )
        events = versions.groupBy(*EVENT_KEY).agg(
            count("*").alias("version_count"),
            F.sum("arrivals").alias("arrival_count"),
            F.min("arrival_id").alias("kept_arrival_id"),
            diff_cols.alias("differing_fields"),
        )
        return events.filter(col("version_count") > 1)

    valid_df = archive.filter(all_not_null("event_time")).select(
        *EVENT_KEY, *EVENT_DETAILS, "arrival_id"
    )
    conflicts_df = aggregate_by_key(
        valid_df, EVENT_KEY, summarize_conflicts, sift=filter_conflicts
    )
    return conflicts_df.select("order_id", *conflicts_df.drop("order_id").columns)


def run_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived events that have conflicting duplicates."""
    return conflicting_duplicates(read_archive(spark, data_dir))


def _is_anomalous(field: str) -> Column:
    """Check whether a field's value is outside the range or format expected from producers."""
    value = col(field)
    delay = micros_between("event_time", "received_at")
    expectations = {
        "event_type": has_known_type(),
        "quantity": value.between(*TYPICAL_QUANTITY_RANGE),
        "price": value.between(*TYPICAL_PRICE_RANGE),
        "event_time": delay.between(
            *(to_micros(limit * SECOND) for limit in TYPICAL_DELAY_RANGE_SECONDS)
        ),
    }
    if field in expectations:
        return ~expectations[field]
    return (value == "") | value.startswith(" ") | value.endswith(" ")


def archive_quality_by_date(archive: DataFrame) -> DataFrame:
    """Count null, distinct (exact) and anomalous values per arrival date and event field.

    Fields are unpivoted into one value column per data type, so a single shuffle counts them all.
    """
    dtypes = list(dict.fromkeys(EVENT_FIELD_TYPES.values()))
    stack_args = []
    for index, (field, field_type) in enumerate(EVENT_FIELD_TYPES.items()):
        values = [
            col(field) if dtype == field_type else lit(None).cast(dtype)
            for dtype in dtypes
        ]
        stack_args += [lit(index), col(field).isNull(), _is_anomalous(field), *values]
    unpivoted_df = archive.select(
        utc_date("received_at").alias("date"),
        stack(lit(len(EVENT_FIELDS)), *stack_args).alias(
            "field", "is_null", "is_odd", *dtypes
        ),
    )
    value_counts = unpivoted_df.groupBy("date", "field", "is_null", *dtypes).agg(
        count("*").alias("rows"), count_if("is_odd").alias("odd")
    )
    field_name = lit(list(EVENT_FIELDS))[col("field")].alias("field_name")
    return value_counts.groupBy("date", field_name).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(col("is_null"), col("rows")).otherwise(0)).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        F.sum("odd").alias("odd_count"),
    )


def run_archive_quality_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event field in the archive by arrival date."""
    return archive_quality_by_date(read_archive(spark, data_dir))


def _find_percentile_buckets(histogram: DataFrame) -> DataFrame:
    """Find the one-second bucket containing each daily percentile, and its rank in that bucket."""
    date_window = Window.partitionBy("date")
    event_count = col("event_count")
    cumulative_df = histogram.withColumns(
        {
            "below": F.sum(event_count).over(date_window.orderBy("second"))
            - event_count,
            "all": F.sum(event_count).over(date_window),
        }
    ).withColumn("percent", explode(lit(_PERCENTILES)))
    rank = floor_div(col("all") * col("percent") + 99, 100) - col("below")
    percentile_buckets = cumulative_df.filter(rank.between(1, event_count))
    return percentile_buckets.select("date", "second", "percent", rank.alias("rank"))


def event_delay_profile(
    archive: DataFrame, slow_threshold: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Compute the exact distribution of arrival delays, in microseconds, per arrival date.

    Early events have a negative delay due to clock skew; slow events exceed `slow_threshold`.
    Delays are first counted in one-second buckets, and only the buckets containing a day's three
    percentiles are ranked. That list is bounded by the number of dates, so it is broadcast.
    """
    delay = col("delay")
    delays = (
        deduplicate_events(archive, ARCHIVE_ORDER, ["received_at"])
        .select(
            utc_date("received_at").alias("date"),
            micros_between("event_time", "received_at").alias("delay"),
        )
        .withColumn("second", floor_div(delay, to_micros(SECOND)))
    )
    histogram = delays.groupBy("date", "second").agg(
        count("*").alias("event_count"),
        count_if(delay < 0).alias("early_count"),
        count_if(delay > to_micros(slow_threshold)).alias("slow_count"),
        F.min(delay).alias("min_us"),
        F.max(delay).alias("max_us"),
    )
    delay_window = Window.partitionBy("date", "percent").orderBy("delay")
    percentile_candidates = (
        delays.join(broadcast(_find_percentile_buckets(histogram)), ["date", "second"])
        .groupBy("date", "percent", "rank", "delay")
        .agg(F.sum(count("*")).over(delay_window).alias("so_far"))
        .filter(col("so_far") >= col("rank"))
    )
    return (
        histogram.unionByName(percentile_candidates, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "early_count", "slow_count")
            ),
            F.min("min_us").alias("min_us"),
            *(
                F.min(when(col("percent") == n, delay)).alias(f"p{n}_us")
                for n in _PERCENTILES
            ),
            F.max("max_us").alias("max_us"),
        )
    )


def run_event_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delays of archived events."""
    return event_delay_profile(read_archive(spark, data_dir))


def out_of_order_states(archive: DataFrame) -> DataFrame:
    """Return orders whose last-arriving event predates their latest event, with both event types.

    Messages are unkeyed and may be redelivered hours later. A last-write-wins consumer ends up
    with stale state for these orders, and may even ship a cancelled one.
    """
    state = struct("event_time", "event_type")
    latest_first_key = struct(-unix_micros("event_time"), *ARCHIVE_ORDER)
    return (
        archive.filter(all_not_null(*EVENT_KEY))
        .groupBy("order_id")
        .agg(
            min_by(state, latest_first_key).alias("newest"),
            max_by(state, *ARCHIVE_ORDER).alias("last"),
        )
        .filter(col("last.event_time") < col("newest.event_time"))
        .select(
            "order_id",
            "newest.*",
            col("last.event_time").alias("stale_time"),
            col("last.event_type").alias("stale_type"),
        )
    )


def run_out_of_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived orders left with stale state if events are applied in arrival order."""
    return out_of_order_states(read_archive(spark, data_dir))


def watermark_delay_tradeoff(
    archive: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Compute the worst-case data loss for each candidate watermark delay.

    The worst case assumes the watermark advances after every event. A single pass in arrival order
    finds each event's lag behind the running maximum event time, and all delays are evaluated
    against that lag. The pass is split into a fixed number of slices per shuffle task.
    """
    columns = [
        "arrival_id",
        live_value().alias("value"),
        is_cancellation().alias("cancels"),
    ]
    events = deduplicate_events(archive, ARCHIVE_ORDER, columns).drop("order_id")
    min_id, max_id = (
        archive.agg(F.min("arrival_id"), F.max("arrival_id")).fillna(0).first()
    )
    width = (max_id - min_id) // (
        _SLICES_PER_TASK * get_shuffle_partitions(archive.sparkSession)
    ) + 1
    timeline = Timeline(
        [], ARCHIVE_ORDER, call_function("div", "arrival_id", lit(width))
    )
    annotated_df = timeline.annotate(events, newest=running_max("event_time"))

    def measure_loss(minutes: int) -> Column:
        is_late = micros_between("event_time", "newest") >= to_micros(minutes * MINUTE)
        return struct(
            lit(minutes).alias("delay_minutes"),
            count("*").alias("event_count"),
            count_if(is_late).alias("late_count"),
            coalesce(F.sum(when(is_late, col("value"))), lit(0.0)).alias("late_value"),
            count_if(is_late & col("cancels")).alias("late_cancellations"),
        )

    return annotated_df.agg(
        array(*map(measure_loss, delay_minutes)).alias("all")
    ).select(inline("all"))


def run_watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much archived data watermark delays of 1 to 60 minutes would drop."""
    return watermark_delay_tradeoff(read_archive(spark, data_dir))
