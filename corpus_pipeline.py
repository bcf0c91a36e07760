"""Corpus preparation pipeline: filter, deduplicate, redact and tokenise documents for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir`
is the data directory containing the labels and benchmark tables. All stages except the last
preserve the input columns. Rows with null or empty text pass every filter and produce no tokens,
and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ordertide.llm.byte_bpe import decode_documents, encode_documents
from ordertide.llm.columns import text_or_empty
from ordertide.llm.decontamination import drop_contaminated
from ordertide.llm.near_dedup import drop_near_duplicates
from ordertide.llm.odd_sketch import SimilarityConfig
from ordertide.llm.pii import redact_pii, starter_model
from ordertide.llm.queries import byte_vocabulary, toxicity_model
from ordertide.llm.tables import read_table
from ordertide.llm.toxicity import drop_toxic
from ordertide.session import build_session
from ordertide.sources.workspace import new_managed_dir, write_and_reload


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each group's lowest id."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as <EMAIL>. No documents are dropped."""
    return redact_pii(docs, starter_model(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's doc_id, token_ids, n_tokens and whether the ids decode to its text."""
    vocabulary = byte_vocabulary()
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_per_group),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to shared storage as Parquet and reloaded, so losing an executor
    never recomputes an earlier stage. Each output is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_managed_dir(spark, name)
        with stage_dir.discarded_on_failure():
            docs = write_and_reload(stage(spark, docs, sf_dir), str(stage_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
