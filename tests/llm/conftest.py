"""Fixtures for the corpus operators."""

import pytest

from ordertide.llm.joins import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the code path for large lookup tables."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
