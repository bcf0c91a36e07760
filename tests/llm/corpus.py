"""Helpers for building small corpus tables and reading sample data without Spark."""

from collections.abc import Iterable
from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row node label score words word start length hash table host path rule verdict page "
    "fingerprint kept component component_id items hit_words spans token_ids vector count _salt"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a two-partition DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, arrow_schema)
    ).repartition(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (i, text, None, next(iter(rest), None), len(text or ""))
        for i, text, *rest in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, which operators must ignore without failing."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text made of random alphabetic words."""
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def digest(items: Iterable) -> str:
    """Return the SHA-256 hex digest of the comma-joined items."""
    return sha256(",".join(map(str, items)).encode()).hexdigest()


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each node's connected component. Edges index `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
