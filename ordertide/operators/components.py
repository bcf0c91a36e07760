"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018).

Each iteration merges every node into its neighbour with the lowest hash. The graph shrinks by a
constant factor on average regardless of its shape, so long chains take a logarithmic number of
iterations and the total cost is a small multiple of the first iteration's.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    stack,
    struct,
    xxhash64,
)

from ordertide.operators.skew import find_hot_keys, salted_join
from ordertide.sources.workspace import frees_its_steps, materialize


def _symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges in both directions, without self-loops, materialized to cut lineage."""
    both_directions = stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    return materialize(
        edges.filter(col(src) != col(dst)).select(both_directions).distinct()
    )


def _find_merge_targets(
    edges: DataFrame, is_hub: Column | None, seed: int
) -> DataFrame:
    """Find each node's merge target. Hubs take priority, so a star contracts in one iteration."""
    is_not_hub = lit(True) if is_hub is None else ~is_hub
    candidate = struct(is_not_hub, xxhash64(lit(seed), "node"), "node").alias("offer")
    candidates = edges.select(
        candidate, explode(array("node", "neighbour")).alias("taker")
    )
    target = F.min("offer")["node"].alias("component")
    return candidates.groupBy(col("taker").alias("node")).agg(target)


def _contract_edges(
    edges: DataFrame, targets: DataFrame, is_hub: Column | None
) -> DataFrame:
    joined = salted_join(
        edges.filter(col("node") < col("neighbour")), targets, ["node"], is_hub
    )
    swapped = joined.select(
        col("neighbour").alias("node"), col("component").alias("other")
    )
    return _symmetrize_edges(
        salted_join(swapped.distinct(), targets, ["node"], is_hub), "component", "other"
    )


@frees_its_steps
def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each `node` that is connected to another with a representative of its `component`."""
    edges = _symmetrize_edges(input_edges, src, dst)
    contractions = []
    for seed in count():
        is_hub = find_hot_keys(edges, ["node"])
        targets = materialize(_find_merge_targets(edges, is_hub, seed))
        edges = _contract_edges(edges, targets, is_hub)
        if edges.isEmpty():
            break
        contractions.append((targets, is_hub))

    labels = targets
    for targets, is_hub in reversed(contractions):
        members = targets.toDF("member", "node")
        labels = salted_join(members, labels, ["node"], is_hub, "left").select(
            col("member").alias("node"),
            coalesce("component", "node").alias("component"),
        )
    return labels
