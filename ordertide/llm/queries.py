"""Queries that run each operator on its full input table with production parameters.

Large outputs such as spans and token ids are reduced to counts and digests, so that two runs, or
two implementations, can be compared row by row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from ordertide.llm import (
    decontamination,
    secret_scan,
    token_output,
    toxicity,
    url_filter,
)
from ordertide.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from ordertide.llm.embedding_dedup import find_embedding_duplicates
from ordertide.llm.html_extraction import extract_main_text
from ordertide.llm.near_dedup import find_near_duplicate_groups
from ordertide.llm.odd_sketch import SimilarityConfig
from ordertide.llm.pii import starter_model
from ordertide.llm.pii_candidates import BASE_GENERATORS
from ordertide.llm.spans import format_spans
from ordertide.llm.tables import read_table, get_tokenizer_path
from ordertide.llm.url_filter import ALLOW, BLOCK
from ordertide.sources.workspace import new_workspace

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _count(items: Column, field: str, value: str) -> Column:
    return size(F.filter(items, lambda item: item[field] == value)).cast("bigint")


def _span_summary(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return base span counts per kind, a digest of the base spans, and all spans as a string."""
    base_spans = F.filter(spans, lambda span: span["base"])
    return [
        *(_count(base_spans, "kind", kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _held_out() -> Column:
    """Return a predicate for the 25% holdout split used to evaluate the toxicity model."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the labelled documents, excluding the holdout split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.filter(~_held_out()))


def byte_vocabulary() -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary used to encode documents."""
    return Vocabulary.from_file(get_tokenizer_path(BYTE_RANKS))


def run_embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and duplicate group at cosine similarity >= 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each source as an owner and each document as a repository."""
    secrets = col("secrets")
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary(
            secrets, (detector.kind for detector in secret_scan.BASE_DETECTORS)
        ),
        _count(secrets, "verdict", secret_scan.LIVE).alias("n_live"),
        _count(secrets, "verdict", secret_scan.EXAMPLE).alias("n_examples"),
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(spark, data_dir).score("text")
    scored = docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its ids and decoded bytes."""
    vocabulary = byte_vocabulary()
    token_ids = col("token_ids")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json(token_ids), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and summarise the PII spans in each document."""
    spans = starter_model(spark).spans("text")
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", spans.alias("found")
    )
    kinds = (generator.kind for generator in BASE_GENERATORS)
    return detections.select("doc_id", *_span_summary(col("found"), kinds))


def run_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write packed token ids, then read back each document's offset, length and checksum."""
    output_dir = new_workspace(spark, "tokens")
    config = token_output.EncodingConfig(
        get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    token_output.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, config
    )
    stored_docs = token_output.read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def run_minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a word-bigram Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(words=2, percent=80))
