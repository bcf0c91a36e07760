"""Compare the corpus queries that are expressible in SQL with their DuckDB reference queries."""

import os

import duckdb
import pytest

from ordertide.llm import queries, queries_sql
from tests.compare import assert_rows, to_sorted_tuples

REPORTS_WITH_SQL = (
    "embedding_near_dedup",
    "url_filter",
    "decontamination",
    "minhash_near_dedup",
)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, f"run_{name}")(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, to_sorted_tuples(expected))
