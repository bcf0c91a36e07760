"""Test the embedding range join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm.embedding_dedup import assign_cells, find_embedding_duplicates
from ordertide.llm.queries import run_embedding_near_dedup
from tests.compare import assert_rows
from tests.llm.corpus import (
    read_sample_rows,
    compute_component_ids,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(rows, threshold=0.95):
    ids, vectors = zip(*rows)
    vectors = np.array(vectors, float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = compute_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (i, int(n), component, i == component)
        for i, n, component in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def make_clustered_embeddings(dimensions, count=600):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))
    vectors = centroids[rng.integers(0, 40, count)] + rng.normal(
        0, 0.22, (count, dimensions)
    )
    vectors[: count // 3] = vectors[0]
    return list(zip(rng.permutation(count).tolist(), vectors.tolist()))


@pytest.mark.parametrize("dimensions, threshold", [(3, 0.995), (32, 0.95)])
def test_small_cells_and_tiles_match_brute_force(spark, dimensions, threshold):
    rows = make_clustered_embeddings(dimensions)
    result_df = find_embedding_duplicates(
        table(spark, rows, SCHEMA), threshold, cell_rows=16
    )
    assert_rows(result_df, brute_force_dedup(rows, threshold))


def test_dense_cluster_is_split_across_tiles_without_broadcasts(spark, no_broadcasts):
    vectors = 1 + np.random.default_rng(1).normal(0, 0.2, (300, 16))
    rows = list(enumerate(vectors.tolist()))
    assert_rows(
        find_embedding_duplicates(table(spark, rows, SCHEMA), cell_rows=20),
        brute_force_dedup(rows),
    )


def test_only_vectors_near_cell_boundaries_are_replicated():
    angles = np.linspace(0, 2 * math.pi, 1000, endpoint=False)
    circle = np.column_stack((np.cos(angles), np.sin(angles)))
    pivots = circle[::100]
    pivot_distances = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    cells = assign_cells(
        pa.array(circle.tolist()), pivots, pivot_distances, radius=0.05
    ).to_pylist()
    assert [cells[100 * pivot] for pivot in range(10)] == [
        [pivot] for pivot in range(10)
    ]
    assert cells[155] == [1, 2]
    assert sum(map(len, cells)) < 1100


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2, start=100)]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [-1.0, -1.0]), (None, [1.0, -1.0])]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, rows, SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in (*range(100, 114), 3, 4, None)]
    assert_rows(
        result_df,
        [*singletons, *[(1, 3, 1, True)] * 2, (2, 3, 1, False), (None, 3, 1, False)],
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1, 0, 0, 0, 0]),
        (2, [19, 6, 1, 1, 1]),
        (3, [19, -6, -1, -1, -1.000001]),
    ]
    result_df = find_embedding_duplicates(table(spark, rows, SCHEMA))
    assert_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).count() == 0


def test_sample_embeddings_match_brute_force(spark, shop_data):
    rows = read_sample_rows(shop_data, "embeddings", "vec_id", "embedding")
    assert_rows(run_embedding_near_dedup(spark, shop_data), brute_force_dedup(rows))
