"""Working folders under `spark.checkpoint.dir`, which every executor can reach."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ordertide.session import is_local
from ordertide.sources.paths import ManagedDirectory, StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_MATERIALIZER: ContextVar[Materializer | None] = ContextVar("keep_step", default=None)


def get_shared_dir(spark: SparkSession) -> StoragePath:
    """Return the configured checkpoint directory.

    The setting is required on a cluster, because executors cannot access each other's disks.
    In local mode it defaults to the session's temporary directory, which Spark deletes when the
    session stops.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return StoragePath(spark, checkpoint_dir or f"file:{SparkFiles.getRootDirectory()}")


def new_managed_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Return a unique subdirectory of the shared directory, which the caller may delete."""
    return ManagedDirectory(get_shared_dir(spark), f"{prefix}-")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the tables of one run."""
    return str(new_managed_dir(spark, prefix))


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[StoragePath]:
    """Yield a temporary directory and delete it on exit."""
    temp_dir = new_managed_dir(spark, prefix)
    try:
        yield temp_dir
    finally:
        temp_dir.discard()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result survives executor loss."""
    if materializer := _MATERIALIZER.get():
        return materializer(df)
    return write_and_reload(df, new_workspace(df.sparkSession, "step"))


def frees_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `job` to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_tables() as materializer:
            job_context = copy_context()
            job_context.run(_MATERIALIZER.set, materializer)
            return materialize(job_context.run(job, *args, **kwargs))

    return wrapper


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` as a temporary table that is deleted on exit."""
    with scratch_folder(df.sparkSession, "step") as temp_dir:
        yield write_and_reload(df, str(temp_dir))


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a materializer whose tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
