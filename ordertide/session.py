"""Spark session helpers with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics that enable timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Together, the three streams exceed the default codegen cache size of 100 classes, which would
    # force recompilation on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Options for checkpoints on local disk, where Spark's default checkpoint file manager spawns
# several processes per file rename and Hadoop already maintains its own checksums.
LOCAL_DISK_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_STATE_PARTITIONS_KEY = "spark.ordertide.statePartitions"

# Maximum number of shuffle partitions coalesced into one state partition for a backlog.
_MAX_MERGED = 8

# Lower bound on the core count, since a cluster underreports cores while executors are starting.
_MIN_CORES = 8


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ordertide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()
    # Spark's default of 200 would give each local stream hundreds of tiny state stores.
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Check whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def state_partitions(spark: SparkSession) -> int:
    """Return the default number of partitions for state persisted across jobs.

    Uses `spark.ordertide.statePartitions` if set, then `spark.sql.shuffle.partitions` if set,
    and otherwise one partition per core.
    """
    config_keys = (_STATE_PARTITIONS_KEY, "spark.sql.shuffle.partitions")
    configured_values = filter(None, (spark.conf.get(key, None) for key in config_keys))
    return int(next(configured_values, spark.sparkContext.defaultParallelism))


def backlog_partitions(spark: SparkSession) -> int:
    """Like `state_partitions`, but reduce shuffle partitions to a multiple of the core count.

    Sessions often set a high count and rely on adaptive coalescing, which Spark never applies to
    state. Each partition, however small, would cost one snapshot per operator and one file per
    date in every backlog batch.
    """
    num_partitions = state_partitions(spark)
    if spark.conf.get(_STATE_PARTITIONS_KEY, None):
        return num_partitions
    num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    return min(
        num_partitions, num_cores * ceil(num_partitions / (num_cores * _MAX_MERGED))
    )


@contextmanager
def temporary_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Override session options within the block. Queries keep the options they started with."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
