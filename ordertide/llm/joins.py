"""Joins against a materialized lookup table, which is broadcast only after a size check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from ordertide.operators.skew import skew_aware_join

BROADCAST_SETTING = "spark.ordertide.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast at once."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return total_bytes < get_broadcast_limit(df.sparkSession)


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if the sum of `row_bytes` is below the broadcast limit."""
    return broadcast(df) if _fits_broadcast(df, row_bytes) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join a possibly skewed `df`, broadcasting `lookup_df` if it fits or else salting hot keys."""
    if _fits_broadcast(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return skew_aware_join(df, lookup_df, join_keys, how)
