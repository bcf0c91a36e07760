"""Connected components over edges between integer nodes, used to cluster duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, stack, struct, xxhash64

from ordertide.llm.joins import lookup_join
from ordertide.sources.workspace import Materializer

EDGE_SCHEMA = "node bigint, other bigint"

# A task needs about 100 MB of memory to label this many edges.
_MAX_EDGES_PER_TASK = 1_000_000


def merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left[i]` and `right[i]`; `labels` maps each item to its set's minimum."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        labels = merge(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def connected_components(
    edges: DataFrame,
    persist: Materializer,
    max_edges_per_task: int = _MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label each `node` in the materialized `edges` with a representative of its `component`.

    Each iteration contracts every node into its neighbour with the lowest hash, which shrinks any
    graph by a constant factor on average. Once at most `max_edges_per_task` edges remain, they are
    labelled in a single task.
    """
    contractions = []
    while edges.count() > max_edges_per_task:
        symmetric_edges = stack(lit(2), "node", "other", "other", "node").alias(
            "node", "other"
        )
        candidates = (
            struct(xxhash64(col, lit(len(contractions))), col)
            for col in ("node", "other")
        )
        min_candidate = F.min(
            least(*(c.cast("struct<hash:bigint,id:bigint>") for c in candidates))
        )
        targets = persist(
            edges.select(symmetric_edges)
            .groupBy("node")
            .agg(min_candidate["id"].alias("target"))
        )
        for _ in range(2):
            remapped_df = lookup_join(edges, targets, ["node"])
            edges = remapped_df.select(
                F.col("other").alias("node"), F.col("target").alias("other")
            )
        edges = persist(edges.filter("node != other").distinct())
        contractions.append(targets)

    remaining_edges = edges.select("node", "other").coalesce(1)
    labels = persist(
        remaining_edges.mapInArrow(
            _label_local_components, "node bigint, component bigint"
        )
    )
    for targets in reversed(contractions):
        joined_df = lookup_join(
            targets, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = persist(
            joined_df.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's `component`; an unlabelled node forms its own component."""
    joined_df = lookup_join(nodes, labels, ["node"], "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def with_component_ids(
    nodes: DataFrame, labels: DataFrame, persist: Materializer
) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each node's component."""
    labelled_nodes = lookup_join(nodes.select("node", "first_id"), labels, ["node"])
    component_ids = persist(
        labelled_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    joined_df = lookup_join(
        with_components(nodes, labels), component_ids, ["component"], "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))
