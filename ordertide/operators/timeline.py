"""Lag, lead and running totals over window partitions that are too large for one task.

A window function sorts all rows of a key in a single task. A `Timeline` can split each key's
rows into consecutive slices instead: the window runs within each slice, and values carried over
from other slices are computed from one summary row per slice and joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from ordertide.sources.workspace import materialize

# Small enough that each task gets many slices, which balances the load, and large enough that
# one task can handle the summary rows of all slices.
ROWS_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _offset_measure(
    columns: Sequence[Column | str], offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    row = struct(*columns)
    return WindowMeasure(
        inside=lambda window: offset_fn(row).over(window),
        summarize=lambda sort_key: boundary_fn(row, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
    )


def _cumulative_measure(
    value: Column | str, agg_fn: Callable, combine_fn: Callable
) -> WindowMeasure:
    start = Window.unboundedPreceding
    return WindowMeasure(
        inside=lambda window: agg_fn(value).over(window.rowsBetween(start, 0)),
        summarize=lambda sort_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine_fn,
    )


def lag_struct(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's `columns` as a struct; null for the first row."""
    return _offset_measure(columns, lag, max_by)


def lead_struct(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's `columns` as a struct; null for the last row."""
    return _offset_measure(columns, lead, min_by)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum through the current row. `value` must never be null."""
    return _cumulative_measure(
        value, F.sum, lambda local, carried: local + coalesce(carried, lit(0))
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum non-null value through the current row."""
    return _cumulative_measure(value, F.max, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the minimum non-null value through the current row."""
    return _cumulative_measure(value, F.min, least)


def total(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of `value` over all rows with the same key."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*frame)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(window.rowsBetween(*frame)),
        combine=lambda local, carried: carried,
    )


@dataclass(frozen=True, eq=False)
class Timeline:
    """A window specification partitioned by non-null `keys` and sorted ascending by `order`.

    `slices` is the slice ID, which must be non-null and non-decreasing in `order`. If omitted,
    each key is processed as one window partition, which is cheaper for keys known to be small.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slices: Column | None = None

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if self.slices is None:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: m.inside(key_window) for name, m in measures.items()}
            )

        slice_keys = [*self.keys, "_slice"]
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        summary_cols, carry_cols, results = [], [], {}
        for name, measure in measures.items():
            summary_cols.append(measure.summarize(struct(*self.order)).alias(name))
            carry_cols.append(measure.carry(col(name), summary_window).alias(name))
            results[name] = measure.combine(
                measure.inside(slice_window), col("_carried")[name]
            )

        sliced = df.withColumn("_slice", self.slices)
        summary = sliced.groupBy(*slice_keys).agg(*summary_cols)
        carried = summary.select(*slice_keys, struct(*carry_cols).alias("_carried"))
        return (
            sliced.join(carried, slice_keys)
            .withColumns(results)
            .drop("_slice", "_carried")
        )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, Timeline]:
    """Split `df` into slices of bounded size, regardless of key and value distribution.

    The result is materialized because Spark resamples range boundaries each time it runs a plan.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # The generated row ID increases across range partitions and is consecutive within each one.
    slice_id = call_function("div", monotonically_increasing_id(), lit(ROWS_PER_SLICE))
    return materialize(sorted_df.withColumn("_range", slice_id)), Timeline(
        keys, order_by, col("_range")
    )
