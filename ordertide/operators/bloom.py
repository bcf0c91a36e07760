"""A Bloom filter stored as a table, so it never has to fit in memory on one machine.

All bits for a key fall in one 64-bit word (a blocked filter; Putze, Sanders and Singler, 2007).
The filter is built by aggregating by word and probed by joining on the word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ordertide.operators.skew import skew_aware_join
from ordertide.sources.paths import StoragePath

# Two bytes per key, which gives a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _with_word_and_mask(rows: DataFrame, keys: Sequence[str], words: int) -> DataFrame:
    """Add each key's `word` index and bit `mask`, derived from two independent hashes."""
    bit_hash = xxhash64(lit("bits"), *keys)
    positions = [
        shiftright(bit_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    word_index = pmod(xxhash64(*keys), lit(words))
    return rows.withColumns(
        {"word": word_index, "mask": reduce(Column.bitwiseOR, bits)}
    )


class BloomTable:
    """A persisted Bloom filter over a set of keys, with no false negatives."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    @classmethod
    def build(cls, rows: DataFrame, keys: Sequence[str], path: str) -> BloomTable:
        """Build a filter from the non-null `keys` of `rows` and write it to a new path."""
        num_words = rows.count() // _KEYS_PER_WORD + 1
        hashed = _with_word_and_mask(rows, keys, num_words)
        hashed.groupBy("word").agg(bit_or("mask").alias("bits")).write.parquet(path)
        bloom = cls(rows.sparkSession, path)
        (bloom.path / "_layout.json").write_json(
            {"keys": list(keys), "words": num_words}
        )
        return bloom

    def screen(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if the key is definitely not in the set."""
        hashed = _with_word_and_mask(rows, **(self.path / "_layout.json").read_json())
        bloom_df = self.spark.read.schema("word bigint, bits bigint").parquet(
            str(self.path)
        )
        might_contain = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        joined = skew_aware_join(hashed, bloom_df, ["word"], "left")
        return joined.select(*rows.columns, might_contain.alias(output_col))
