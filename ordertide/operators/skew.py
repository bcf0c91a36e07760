"""Hot key detection and skew handling for joins and aggregations.

Classifying a key as hot only affects the query plan. Every row is processed either way, and the
result is the same.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, when, xxhash64

Transform = Callable[[DataFrame], DataFrame]

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in `df`, or None if there are none.

    A key is hot if it has over half the rows of an average shuffle partition, estimated from a
    sample. Keys are collected only as 64-bit hashes, and fewer than two per partition can qualify.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    sample = df.sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.select(key_hash.alias("token")).rollup("token").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(max_hot_keys + 1).collect())
    threshold = max(_MIN_SAMPLE_HITS, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = [value for value, count in top_counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Transform,
    sift: Transform = lambda df: df,
) -> DataFrame:
    """Apply `agg_fn`, a chain of aggregations whose grouping columns all include `keys`.

    Non-skewed keys are repartitioned once for the whole chain; `sift` is a prefilter for them
    that may use window functions to drop data `agg_fn` does not need. Hot keys go through the
    chain's own shuffles, which aggregate map-side and partition by the finer grouping keys.
    """
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return agg_fn(sift(df.repartition(*keys)))
    return agg_fn(sift(df.filter(~is_hot).repartition(*keys))).unionByName(
        agg_fn(df.filter(is_hot))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their `df` rows across all tasks.

    Only the `lookup` rows of hot keys are replicated. The salt is a hash of the row, so a
    retried task sends each row to the same partition.
    """
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = when(is_hot, 4 * get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys in `df` and apply `salted_join`. `df` should be cheap to read twice."""
    return salted_join(df, lookup, keys, find_hot_keys(df, keys), how)
