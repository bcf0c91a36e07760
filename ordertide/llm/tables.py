"""Read corpus tables from a data directory and locate tokenizer vocabulary files.

| Table      | Columns                               |
| documents  | doc_id, text, lang, source, n_chars   |
| labels     | doc_id, quality, toxic                |
| benchmark  | item_id, text                         |
| pages      | page_id, url, html                    |
| embeddings | vec_id, embedding, label              |
"""

import os

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table using its stored Parquet schema."""
    return spark.read.parquet(input_path(data_dir, table))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
