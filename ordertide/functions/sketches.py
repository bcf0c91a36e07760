"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_LOG_REGISTERS = 14


def hll_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise skip empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _LOG_REGISTERS)
