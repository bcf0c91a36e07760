"""Compare every report that has a SQL equivalent against that reference query, run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ordertide.catalog import discover_reports
from tests.compare import assert_matches_sql

REPORTS = discover_reports()


@pytest.fixture(autouse=True)
def short_slices(monkeypatch):
    """Reduce the slice size so that even small tables exercise logic across slice boundaries."""
    monkeypatch.setattr("ordertide.operators.timeline.ROWS_PER_SLICE", 7)


def get_reference_sql(report_name: str) -> str | None:
    """Return the query named after the report in its sibling `_sql` module, or None if absent."""
    module_name = f"{REPORTS[report_name].__module__}_sql"
    return (
        getattr(import_module(module_name), report_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in REPORTS if get_reference_sql(name)])
@pytest.mark.parametrize("data", ["shop_data", "odd_data"])
def test_report_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        REPORTS[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_data, name):
    result_df = REPORTS[name](spark, empty_data)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), empty_data)
    else:
        assert result_df.count() == 0
