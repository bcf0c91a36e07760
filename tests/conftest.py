"""Shared Spark session and dataset fixtures."""

import os

import pytest

from ordertide.session import LOCAL_DISK_CHECKPOINTS, build_session
from tests.builders import StreamHarness, write_data_folder
from tests.odd_tables import generate_edge_case_tables

# The tests run thousands of tiny jobs, so favor fast JIT compilation over full optimization.
_SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            **LOCAL_DISK_CHECKPOINTS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": _SHORT_RUN_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.ordertide.statePartitions": "2",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_data():
    """Return the path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_shop_data():
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write tables with nulls, ties, conflicting duplicates and hot keys (a third of the rows)."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write the five input tables with no rows."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a stream harness with an empty file-backed topic and an output root."""
    return StreamHarness(spark, tmp_path)
