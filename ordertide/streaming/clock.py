"""Watermark tracking for `foreachBatch` handlers, which cannot access Spark's own watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from ordertide.functions.times import watermark_cutoff
from ordertide.sources.commits import CommitTable


class EventClock:
    """Tracks the maximum event time as of each of the last two batches. It never decreases."""

    def __init__(self, spark: SparkSession, path: str):
        self._readings = CommitTable(spark, path, "event_time timestamp")

    def _before(self, batch_id: int) -> DataFrame:
        return self._readings.read(
            [c for c in self._readings.commits() if c.number < batch_id]
        )

    def cutoff(self, batch_id: int, delay: timedelta) -> Column:
        """Return a batch's inclusive late-event cutoff, or null if there is no prior event time."""
        max_event_micros = (
            self._before(batch_id).agg(unix_micros(F.max("event_time"))).first()[0]
        )
        return watermark_cutoff(
            timestamp_micros(lit(max_event_micros).cast("bigint")), delay
        )

    def advance(self, batch_id: int, events: DataFrame) -> None:
        """Update the maximum event time with the events of a batch."""
        event_times = events.select("event_time").union(self._before(batch_id))
        self._readings.commit(
            batch_id, event_times.agg(F.max("event_time").alias("event_time"))
        )
        self._readings.release(self._readings.commits()[:-2])
