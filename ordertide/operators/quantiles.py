"""Exact quantiles per group, without shuffling all of a group's values to one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, nanvl, when

from ordertide.operators.timeline import Timeline, running_sum, total


@dataclass(frozen=True)
class Distribution:
    """A frequency table: one row per group and distinct `value`, with its count in `weight`.

    Values are ranked in buckets of `bucket_width`, so a task sorts only the distinct values of
    a bucket. A row with a null value must have weight 0. Call `rank` first; the other methods
    return aggregate expressions to apply to its result, grouped by `keys`.
    """

    keys: Sequence[str]
    value: str
    weight: str
    bucket_width: float

    def rank(self, frequencies: DataFrame) -> DataFrame:
        """Add each value's cumulative weight and its group's total weight."""
        # Spark sorts null below and NaN above all numbers; their buckets must sort the same way.
        scaled = nanvl(col(self.value) / self.bucket_width, lit(inf))
        bucket = floor(coalesce(scaled, lit(-inf)))
        return Timeline(self.keys, [self.value], bucket).annotate(
            frequencies, _up_to=running_sum(self.weight), _all=total(self.weight)
        )

    def percentile(self, percent: int) -> Column:
        """Return the smallest value whose cumulative weight is at least `percent` of the total."""
        return F.min(
            when(col("_up_to") * 100 >= col("_all") * percent, col(self.value))
        )

    def median(self) -> Column:
        """Return the middle value, or the mean of the two middle values."""
        upper = F.min(when(col("_up_to") * 2 > col("_all"), col(self.value)))
        return (self.percentile(50) + upper) / 2
