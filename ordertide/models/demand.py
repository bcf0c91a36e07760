"""Hourly demand forecasting: each product's mean demand scaled by shop-wide seasonality.

Sales of most products are too sparse to estimate their own seasonality, so the hour-of-day and
weekend effects are pooled across all products.
"""

from collections import Counter
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from ordertide.functions.events import is_creation, all_not_null
from ordertide.functions.times import (
    DAY,
    HOUR,
    midnight,
    shift_time,
    utc_date,
    utc_hour,
)
from ordertide.model import ARCHIVE_ORDER
from ordertide.operators.dedup import deduplicate_events
from ordertide.sources.inputs import read_archive
from ordertide.sources.workspace import materialize

_HOURS = range(24)


def _is_weekend(day: date) -> bool:
    return day.isoweekday() > 5


def _hourly_seasonality(
    demand: DataFrame, days: list[date], target: date
) -> list[float]:
    """Return the target day's hourly seasonal factors, relative to the mean training hour."""
    by_day, by_hour = Counter(), Counter()
    for day, hour, count in (
        demand.groupBy("date", "hour").agg(F.sum("count")).collect()
    ):
        by_day[day] += count
        by_hour[hour] += count
    total = by_day.total()
    if not total:
        return [1.0 for _ in _HOURS]
    similar_days = [
        day for day in days if _is_weekend(day) == _is_weekend(target)
    ] or days
    day_factor = fmean(by_day[day] for day in similar_days) * len(days) / total
    return [day_factor * by_hour[hour] * len(_HOURS) / total for hour in _HOURS]


def forecast_product_demand(
    archive: DataFrame, train_start: date, target: date
) -> DataFrame:
    """Forecast the CREATED events per product and hour of `target` from the days before it.

    `actual` is the observed count, and `baseline` is the flat hourly mean used as a benchmark.
    """
    days = [train_start + n * DAY for n in range((target - train_start).days)]
    time = col("event_time")
    events = archive.filter(
        (time >= midnight(train_start)) & (time < midnight(target + DAY))
    )
    demand = materialize(
        deduplicate_events(events, ARCHIVE_ORDER, ["product_id", "event_type"])
        .filter(is_creation() & all_not_null("product_id"))
        .groupBy(
            "product_id", utc_date(time).alias("date"), utc_hour(time).alias("hour")
        )
        .count()
    )
    is_train = col("date") < target
    factors = _hourly_seasonality(demand.filter(is_train), days, target)

    filters = {f"hour_{h}": ~is_train & (col("hour") == h) for h in _HOURS} | {
        "past": is_train
    }
    products = demand.groupBy("product_id").agg(
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(n)
            for n, cond in filters.items()
        )
    )
    baseline = col("past") / (len(days) * len(_HOURS))
    forecasts = (
        struct(
            shift_time(midnight(target), hour * HOUR).alias("hour_start"),
            col(f"hour_{hour}").alias("actual"),
            baseline.alias("baseline"),
            (baseline * factor).alias("forecast"),
        )
        for hour, factor in enumerate(factors)
    )
    return products.filter(col("past") > 0).select(
        "product_id", inline(array(*forecasts))
    )


def run_forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2025, 2, 25),
    target: date = date(2025, 3, 9),
) -> DataFrame:
    """Forecast one archived day, by default from the twelve days before it."""
    return forecast_product_demand(read_archive(spark, data_dir), train_start, target)
