"""Find near-duplicate embeddings with an exact range join in a metric space.

On the unit sphere, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Pivots partition the sphere into Voronoi cells, and a vector's home cell is that of its nearest
pivot. If x has home pivot p and is within r of a vector with home pivot q, the triangle inequality
gives d(x, q) <= d(x, p) + 2r. So x is replicated only to cells within that bound, and each cell is
joined independently. No matching pair is missed, regardless of which pivots are chosen.

Identical vectors are deduplicated before the join, and large cells are split into tiles. A tile
returns link counts and a spanning forest instead of pairs, so its output is linear in its input.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from ordertide.llm.batches import to_list_array
from ordertide.llm.graph import connected_components, merge, with_component_ids
from ordertide.llm.joins import lookup_join
from ordertide.llm.tiles import replicate_to_tiles
from ordertide.sources.workspace import Materializer, materialize, scratch_tables

_LEAST_PIVOTS, _MOST_PIVOTS = 4, 2048
_ROWS_PER_BATCH = 256
# Well above double-precision rounding error. Only used to loosen bounds, so it never drops a pair.
_TOLERANCE = 1e-6


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to rows of doubles, each scaled by a power of two so squares stay finite."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between unit vectors, treating shorter ones as zero-padded."""
    n_dims = min(left.shape[1], right.shape[1])
    return np.sqrt(np.maximum(0, 2 - 2 * left[:, :n_dims] @ right[:, :n_dims].T))


def assign_cells(
    vectors: pa.ListArray,
    pivots: np.ndarray,
    pivot_distances: np.ndarray,
    radius: float,
) -> pa.ListArray:
    """Return the cells each vector is replicated to, followed by its home cell.

    `pivot_distances` holds the pairwise distances between pivots. Vectors are only replicated to
    cells with a lower index than their home cell, so each pair is found once.
    """
    distances = _pairwise_distances(_normalise_vectors(vectors), pivots)
    home_cells = distances.argmin(axis=1)
    home_distances = distances.min(axis=1)
    in_range = distances <= home_distances[:, None] + 2 * radius + _TOLERANCE
    rows, cells = np.nonzero(in_range & (np.arange(len(pivots)) <= home_cells[:, None]))
    # To match in another cell, a vector must also be within `radius` of the pivots' bisector.
    squared_diff = distances[rows, cells] ** 2 - home_distances[rows] ** 2
    near_boundary = (
        squared_diff
        <= 2 * radius * pivot_distances[home_cells[rows], cells] + _TOLERANCE
    )
    return to_list_array(
        cells[near_boundary], np.bincount(rows[near_boundary], minlength=len(vectors))
    )


def _with_cells(points: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    n_pivots = min(max(ceil(points.count() / cell_rows), _LEAST_PIVOTS), _MOST_PIVOTS)
    sample = points.orderBy("fingerprint").limit(n_pivots).select("vector").toArrow()
    pivots = points.sparkSession.sparkContext.broadcast(
        _normalise_vectors(sample[0].combine_chunks())
    )
    radius = sqrt(2 - 2 * threshold)

    @arrow_udf("array<bigint>")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivot_distances = _pairwise_distances(pivots.value, pivots.value)
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_PER_BATCH):
                yield assign_cells(
                    vectors.slice(start, _ROWS_PER_BATCH),
                    pivots.value,
                    pivot_distances,
                    radius,
                )

    return points.select(
        "node", "copies", "vector", assign_cells_udf("vector").alias("cells")
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's link count (`n_links`) and component root (`other`) in a tile."""
    tile = tile.sort_by("second")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _scale_vectors(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    n_left = len(nodes) - np.count_nonzero(tile["second"].to_numpy())
    is_self_join = tile["low"][0] == tile["high"][0]
    n_links = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for start in range(0, n_left, _ROWS_PER_BATCH):
        left_rows = slice(start, min(start + _ROWS_PER_BATCH, n_left))
        right_rows = slice(start if is_self_join else n_left, None)
        cosines = vectors[left_rows] @ vectors[right_rows].T
        cosines /= np.outer(norms[left_rows], norms[right_rows])
        left, right = np.divmod(
            np.flatnonzero(cosines >= threshold), max(cosines.shape[1], 1)
        )
        left = left + left_rows.start
        right = right + right_rows.start
        left, right = left[left < right], right[left < right]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        labels = merge(labels, left, right)
    return pa.table({"node": nodes, "other": nodes[labels], "n_links": n_links}).filter(
        n_links > 0
    )


def _range_join(
    points: DataFrame, threshold: float, cell_rows: int, persist: Materializer
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    assignments = persist(_with_cells(points, threshold, cell_rows))
    members = assignments.select(
        "node",
        "copies",
        "vector",
        size("vector").alias("dimensions"),
        element_at("cells", -1).alias("home"),
        explode("cells").alias("cell"),
    )
    cell_keys = ["cell", "dimensions"]
    is_home_cell = col("cell") == col("home")
    cell_sizes = members.groupBy(*cell_keys).agg(
        count_if(is_home_cell).alias("n_active"),
        count_if(~is_home_cell).alias("n_passive"),
    )
    joined_df = lookup_join(
        members, persist(cell_sizes.filter("n_active > 0")), cell_keys
    )
    tiles = (
        replicate_to_tiles(joined_df, is_home_cell, 2 * cell_rows)
        .drop("home")
        .groupBy(*cell_keys, "low", "high")
    )
    return persist(
        tiles.applyInArrow(join_tile, "node bigint, other bigint, n_links bigint")
    )


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, cell_rows: int = 4096
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least
    `threshold`. `n_links` counts the other directly linked rows, `component_id` is the smallest
    vec_id in the connected component, and `kept` flags the rows with that vec_id. Vectors that are
    null, empty or all zeros, or contain a null, NaN or infinity, are never linked. Vectors of
    different lengths are never linked to each other. Duplicate rows are linked like any others.
    `component_id` is null only if every vec_id in the component is null.

    One pivot is chosen per `cell_rows` distinct vectors, up to 2,048 pivots, and a task holds about
    four times `cell_rows` vectors. `cell_rows` affects the execution plan but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = col("embedding")
    hashes = (xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    fingerprinted_df = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        when(_is_valid_vector(vector), struct(*hashes)).alias("fingerprint"),
    )
    with scratch_tables() as persist:
        points = persist(
            fingerprinted_df.filter("fingerprint is not null")
            .groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                any_value("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        edges = _range_join(points, threshold, cell_rows, persist)
        labels = connected_components(
            edges.filter("node != other").drop("n_links"), persist
        )
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        duplicates = persist(
            with_component_ids(points.drop("vector"), labels, persist)
            .join(degrees, "node", "left")
            .select("fingerprint", "component_id", n_links.alias("n_links"))
            .filter("n_links > 0")
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            lookup_join(
                fingerprinted_df.drop("vector"), duplicates, ["fingerprint"], "left"
            ).select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )
