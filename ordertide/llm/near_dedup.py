"""Near-duplicate document detection using banded MinHash (LSH) and odd sketches.

1. Collapse documents with the same shingle set into one node, so exact duplicates add no work.
2. Assign nodes that match on a band of their MinHash signatures to the same bucket.
3. Within buckets, use odd sketches to select up to two likely partners per node. Verifying these
   on the full shingle sets connects most of each group, at a cost linear in the group's size.
4. Filter by sketch and verify every pair that still spans two components. No bucket is capped, so
   the components are those formed by all true matches among the candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnull,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from ordertide.llm.batches import to_list_array, split_text_batches
from ordertide.llm.columns import text_or_empty, row_key
from ordertide.llm.graph import connected_components, with_component_ids
from ordertide.llm.joins import NARROW_ROW_BYTES, broadcast_if_small, lookup_join
from ordertide.llm.near_candidates import (
    verify_candidates,
    find_likely_candidates,
    find_remaining_candidates,
)
from ordertide.llm.odd_sketch import (
    SimilarityConfig,
    band_keys,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
)
from ordertide.sources.workspace import Materializer, materialize, scratch_tables

BLOCK_ROWS = 512


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.view(np.int64).ravel(), np.full(len(matrix), matrix.shape[1])
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's key and size, and the fingerprint, bands and sketch of its shingle set."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.words)
            signatures = minhash_signatures(sets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_bytes": batch["n_bytes"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "bands": _matrix_to_list_array(
                        band_keys(signatures, *similarity.banding)
                    ),
                    "sketch": _matrix_to_list_array(odd_sketches(signatures)),
                }
            )

    text = text_or_empty("text")
    n_bytes = octet_length(text).cast("bigint")
    texts = docs.select(
        row_key().alias("key"), n_bytes.alias("n_bytes"), text.alias("text")
    )
    signature_schema = "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch array<bigint>"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"{texts.drop('text').schema.toDDL()}, {signature_schema}",
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last, breaking ties by text hash."""
    return struct(isnull("key.doc_id").alias("unnamed"), "key")


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with a representative row's key."""
    representative_cols = ("key", "n_bytes", "n_shingles", "bands", "sketch")
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(_dedup_sort_key()).alias("first_id"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in representative_cols),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the members of multi-node buckets. Sketches are joined only to these few rows."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    members = lookup_join(node_buckets, materializer(shared_buckets), ["bucket"])
    return members.join(nodes.select("node", "sketch", "n_shingles", "n_bytes"), "node")


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, materializer: Materializer
) -> DataFrame:
    member_keys = materializer(
        nodes.select("node", "key").join(members.select("node").distinct(), "node")
    )
    texts = docs.select(row_key().alias("key"), text_or_empty("text").alias("text"))
    return (
        texts.join(broadcast_if_small(member_keys), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, and the key of its group's canonical row as `first`."""
    signatures = materializer(_compute_signatures(docs, similarity))
    nodes = materializer(_distinct_shingle_sets(signatures))
    members = materializer(_bucket_members(nodes, materializer))
    texts = materializer(_get_member_texts(members, nodes, docs, materializer))

    likely = materializer(find_likely_candidates(members, similarity, block_rows))
    edges = materializer(verify_candidates(likely, texts, similarity))
    labels = connected_components(edges, materializer)
    remaining = materializer(
        find_remaining_candidates(members, labels, similarity, block_rows, materializer)
    )
    labels = connected_components(
        edges.union(materializer(verify_candidates(remaining, texts, similarity))),
        materializer,
    )

    node_metadata = nodes.select("node", "fingerprint", "first_id", "copies")
    is_own_canonical = (col("copies") == 1) & (col("component_id") == col("first_id"))
    duplicate_nodes = with_component_ids(node_metadata, labels, materializer).filter(
        ~is_own_canonical
    )
    component_lookup = materializer(
        duplicate_nodes.select("fingerprint", "component_id")
    )
    doc_fingerprints = signatures.select("key", "n_shingles", "fingerprint")
    labelled = lookup_join(
        doc_fingerprints,
        component_lookup,
        ["fingerprint"],
        "left",
        2 * NARROW_ROW_BYTES,
    )
    return labelled.select(
        "key", "n_shingles", coalesce("component_id.key", "key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest doc_id reachable through near duplicates, and `kept` flags the
    rows with that id. Texts that are null or contain no words never match. Each row is treated as
    a separate document regardless of its id; `component_id` is null only if every id in the
    component is null. `block_rows` bounds how many members of a bucket one task compares and does
    not affect the result.
    """
    with scratch_tables() as materializer:
        groups = _assign_duplicate_groups(docs, similarity, block_rows, materializer)
        canonical_id = col("first.doc_id")
        labelled = groups.select(
            "key.doc_id", "n_shingles", canonical_id.alias("component_id")
        )
        return materialize(
            labelled.withColumn("kept", equal_null("doc_id", "component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, unchanged.

    If several rows in a group share that id, only one is kept. Texts with no words are all kept.
    """
    with scratch_tables() as materializer:
        groups = _assign_duplicate_groups(
            docs, similarity, block_rows, materializer
        ).filter("n_shingles > 0")
        key_counts = groups.groupBy(
            "key", (col("key") == col("first")).alias("kept")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter("not kept or count > 1").drop("count")
        )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if not (tied_keys := duplicate_keys.filter("kept")).isEmpty():
        tied_docs = keyed_docs.join(broadcast_if_small(tied_keys), "key", "left_semi")
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(tied_docs.groupBy("key").agg(canonical_row))
    return deduplicated.select("row.*")
