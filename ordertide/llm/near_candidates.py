"""Filter MinHash bucket members by odd sketch, then verify candidate pairs on full shingle sets.

A member is a `node` in a `bucket`, with its `sketch`, `n_shingles` and `n_bytes`. A candidate row
holds a `node`, its `n_bytes` and a list of `partners`; every partner also has its own row.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from ordertide.llm.batches import (
    slice_by_weight,
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    split_text_batches,
)
from ordertide.llm.graph import EDGE_SCHEMA, merge, with_components
from ordertide.llm.joins import lookup_join
from ordertide.llm.odd_sketch import SimilarityConfig, shingle_sets, sketch_distance
from ordertide.llm.tiles import replicate_to_tiles, run_ends, rebatch_by_tile
from ordertide.sources.workspace import Materializer

_PAIRS_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 1 << 20
_CELL_BYTES = 8 << 20
_CELL_PAIRS = 1 << 19
_BLOCKS_PER_LIST = 32


def _build_sorted_tiles(members: DataFrame, **columns: Column) -> DataFrame:
    """Repartition members by `tile` and sort each partition by `tile` and `party`.

    Within a tile, rows are compared only if they differ in both `party` and `component`.
    """
    tiled_df = members.withColumns(columns).select(
        *columns, "node", "sketch", "n_shingles", "n_bytes"
    )
    return tiled_df.repartition("tile").sortWithinPartitions("tile", "party")


def _prefilter_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and sketch distances of pairs that pass the size and sketch filters."""
    tile, party, component, sizes = (
        batch[name].to_numpy() for name in ("tile", "party", "component", "n_shingles")
    )
    sketches = (
        batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    )
    first_partner = run_ends(tile, party)
    n_partners = run_ends(tile) - first_partner
    for rows in slice_by_weight(n_partners, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(rows.start, rows.stop), n_partners[rows])
        right = expand_ranges(first_partner[rows], n_partners[rows])
        size_compatible = similarity.holds(
            np.minimum(sizes[left], sizes[right]), sizes[left] + sizes[right]
        )
        should_compare = size_compatible & (component[left] != component[right])
        left = left[should_compare]
        right = right[should_compare]
        distance = sketch_distance(sketches[left], sketches[right])
        within_cutoff = distance <= similarity.greatest_distance
        yield left[within_cutoff], right[within_cutoff], distance[within_cutoff]


def find_likely_candidates(
    members: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Select up to two partners per node, to connect near-duplicate groups at linear cost.

    The partners are the node with the nearest sketch, which is the most likely to pass
    verification, and the smallest node estimated to be a near duplicate, which most of the group
    also selects.
    """

    def propose_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            sentinel = np.iinfo(np.int64).max
            nearest = np.full(len(nodes), sentinel)
            lowest = nodes.copy()
            for left, right, distance in _prefilter_pairs(batch, similarity):
                is_likely = distance <= similarity.typical_distance
                for src, dst in ((left, right), (right, left)):
                    np.minimum.at(nearest, src, distance * len(nodes) + dst)
                    np.minimum.at(lowest, src[is_likely], nodes[dst[is_likely]])
            distance, nearest_row = np.divmod(nearest, len(nodes))
            partner_cols = {
                "distance": distance,
                "nearest": nodes[nearest_row],
                "lowest": lowest,
            }
            node_cols = {"node": nodes, "n_bytes": batch["n_bytes"]}
            yield pa.record_batch(node_cols | partner_cols).filter(nearest != sentinel)

    block = pmod(xxhash64("bucket", "node"), F.ceil(col("n_members") / block_rows))
    node = col("node")
    tiles = _build_sorted_tiles(
        members, tile=xxhash64("bucket", block), party=node, component=node
    )
    proposals = tiles.mapInArrow(
        propose_partners,
        "node bigint, n_bytes bigint, distance bigint, nearest bigint, lowest bigint",
    )
    best_matches = array(min_by("nearest", "distance"), F.min("lowest"))
    partners = array_except(best_matches, array("node"))
    return proposals.groupBy("node", "n_bytes").agg(partners.alias("partners"))


def find_remaining_candidates(
    members: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Return all pairs that share a bucket, pass the sketch filter and span two components.

    Members of a bucket's largest component are not compared with each other, so a group that is
    already connected needs no comparisons.
    """

    def list_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            node_cols = batch.select(["node", "n_bytes", "stripe"])
            is_partner = np.zeros(len(nodes), bool)
            for left, right, _ in _prefilter_pairs(batch, similarity):
                rows, counts = np.unique(left, return_counts=True)
                is_partner[right] = True
                yield node_cols.take(rows).append_column(
                    "partners", to_list_array(nodes[right], counts)
                )
            empty_partners = to_list_array(nodes[:0], np.zeros(len(nodes), np.int64))
            yield node_cols.append_column("partners", empty_partners).filter(is_partner)

    labelled = with_components(members, labels)
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        F.max("count").alias("n_passive"),
        (F.sum("count") - F.max("count")).alias("n_active"),
    )
    members_with_stats = lookup_join(
        labelled, materializer(bucket_stats.filter("n_active > 0")), ["bucket"]
    )
    replicated = replicate_to_tiles(
        members_with_stats, col("component") != col("largest"), block_rows
    )
    party = when(col("low") == col("high"), col("component")).otherwise(
        col("second").cast("bigint")
    )
    tiles = _build_sorted_tiles(
        replicated,
        tile=xxhash64("bucket", "low", "high"),
        party=party,
        component=col("component"),
        stripe=floor(col("high") / _BLOCKS_PER_LIST),
    )
    partner_lists = tiles.mapInArrow(
        list_partners,
        "node bigint, n_bytes bigint, stripe bigint, partners array<bigint>",
    )
    # Near duplicates share many buckets, so merge their lists. Grouping by stripe bounds the length.
    merged = array_distinct(flatten(collect_list("partners")))
    return (
        partner_lists.groupBy("node", "n_bytes", "stripe")
        .agg(merged.alias("partners"))
        .drop("stripe")
    )


def _verify_cell_pairs(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the verified near-duplicate pairs in one grid cell."""
    texts = cell.filter(pc.field("text").is_valid()).sort_by("node")
    nodes = texts["node"].to_numpy()
    batches = split_text_batches(texts.to_batches(), "text")
    sets = [
        shingle_set
        for batch in batches
        for shingle_set in shingle_sets(batch["text"], similarity.words)
    ]
    sizes = np.fromiter(map(len, sets), np.int64)
    offsets = sizes_to_offsets(sizes)
    shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    in_src_set = np.zeros(len(shingles), bool)
    match_masks = []

    candidates = cell.filter(pc.field("text").is_null())
    partners = candidates["partners"].combine_chunks()
    src_rows = np.repeat(
        nodes.searchsorted(candidates["node"].to_numpy()), partners.value_lengths()
    )
    pairs = np.unique(
        src_rows * len(nodes) + nodes.searchsorted(partners.flatten().to_numpy())
    )
    left, right = np.divmod(pairs, len(nodes))
    unique_src_rows, group_starts = np.unique(left, return_index=True)
    for src, all_dst_rows in zip(unique_src_rows, np.split(right, group_starts[1:])):
        in_src_set[shingle_ids[offsets[src] : offsets[src + 1]]] = True
        for chunk in slice_by_weight(sizes[all_dst_rows], _SHINGLES_PER_BATCH):
            dst_rows = all_dst_rows[chunk]
            is_shared = in_src_set[
                shingle_ids[expand_ranges(offsets[dst_rows], sizes[dst_rows])]
            ]
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[dst_rows])[:-1], dtype=np.int64
            )
            match_masks.append(similarity.holds(n_shared, sizes[src] + sizes[dst_rows]))
        in_src_set[shingle_ids[offsets[src] : offsets[src + 1]]] = False

    is_match = np.concatenate(match_masks)
    roots = nodes[merge(np.arange(len(nodes)), left[is_match], right[is_match])]
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def _compute_grid_size(candidates: DataFrame) -> int:
    """Return the side length of the smallest grid that bounds the pairs and bytes per cell."""
    per_node = candidates.groupBy("node", "n_bytes").agg(
        F.sum(size("partners")).alias("pairs")
    )
    n_bytes = col("n_bytes").cast("double")
    totals = F.sum("pairs"), F.sum(n_bytes), F.sum(col("pairs") * n_bytes)
    n_pairs, text_bytes, paired_bytes = (
        total or 0 for total in per_node.agg(*totals).first()
    )
    # A cell holds at most the texts of two hash partitions, and at most two texts per pair.
    side_for_bytes = min(
        2 * text_bytes / _CELL_BYTES, sqrt(2 * paired_bytes / _CELL_BYTES)
    )
    return ceil(max(side_for_bytes, sqrt(n_pairs / _CELL_PAIRS), 3))


def verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify materialized candidates and return edges with the same connectivity as the true matches.

    Pairs are assigned to grid cells by the hashes of their two nodes. Each text is shuffled once
    per cell that needs it rather than once per pair, and the pairs of a high-degree node are
    spread over a row of cells to limit skew.
    """
    grid_size = _compute_grid_size(candidates)

    def grid_index(node: Column) -> Column:
        return pmod(xxhash64(lit("lane"), node), grid_size)

    def verify_cell(cell: pa.Table) -> pa.Table:
        return _verify_cell_pairs(cell, similarity)

    grid_columns = array_distinct(transform("partners", grid_index))
    cell_candidates = candidates.withColumn("column", explode(grid_columns)).select(
        (grid_index(col("node")) * grid_size + col("column")).alias("cell"),
        "node",
        F.filter(
            "partners", lambda partner: grid_index(partner) == col("column")
        ).alias("partners"),
    )
    referenced_nodes = flatten(collect_list(array_append("partners", col("node"))))
    cell_nodes = cell_candidates.groupBy("cell").agg(
        explode(array_distinct(referenced_nodes)).alias("node")
    )
    cells = cell_candidates.unionByName(
        cell_nodes.join(texts, "node"), allowMissingColumns=True
    )
    return cells.groupBy("cell").applyInArrow(verify_cell, EDGE_SCHEMA)
