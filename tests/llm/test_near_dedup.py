"""Test near-duplicate grouping against brute force, plus its sketch, graph and tiling helpers."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct

from ordertide.llm import odd_sketch
from ordertide.llm.graph import connected_components
from ordertide.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from ordertide.llm.odd_sketch import SimilarityConfig
from ordertide.llm.queries import run_minhash_near_dedup
from ordertide.llm.tiles import replicate_to_tiles, rebatch_by_tile
from ordertide.sources.workspace import scratch_tables, get_shared_dir
from tests.compare import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    compute_component_ids,
    table,
    with_conflicting_columns,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    )
    component_ids = compute_component_ids(ids, edges)
    return [
        (i, len(s), component, i == component)
        for i, s, component in zip(ids, shingle_sets, component_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a large cluster straddling the threshold, exact duplicates, a long chain and isolated pairs."""
    rng = Random(1)
    base_text = generate_text(rng, 150)
    chain_text = generate_text(rng, 120)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 12)) for _ in range(250)]
    texts += [generate_text(rng, 40)] * 200
    for _ in range(60):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    for num_words in range(8, 70):
        texts += [
            text := generate_text(rng, num_words),
            apply_random_edits(rng, text, 1),
        ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(words=width)
    )
    assert_rows(result_df, brute_force_dedup(rows, width))


def test_small_blocks_and_shuffle_joins_match_brute_force(spark, no_broadcasts):
    rows = make_near_duplicate_corpus()
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), block_rows=8),
        brute_force_dedup(rows, 5),
    )


def test_handles_edge_case_texts_and_ids(spark):
    long_text = generate_text(Random(2), 300_000, vocabulary=10**6)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a\x0bb",
        "a a a a",
    ]
    texts += [
        "a a",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        long_text,
        long_text + " end",
    ]
    rows = [
        *enumerate(texts),
        (4, "One"),
        (4, "other text"),
        (None, "one"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        find_near_duplicate_groups(docs_df, SimilarityConfig(words=2)),
        brute_force_dedup(rows, 2),
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(3), 100)
    rows = [
        (5, text),
        (2, text + " x"),
        (2, text + " x"),
        (2, text + " y"),
        (None, text),
    ]
    rows += [(7, None), (8, ""), (9, "z"), (9, "something else")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_tuples(deduped_df)] == [2, 7, 8, 9, 9]
    assert set(to_sorted_tuples(deduped_df)) <= set(to_sorted_tuples(docs_df))


def test_empty_input_returns_no_rows_and_leaves_only_result_on_disk(spark):
    initial_count = len(get_shared_dir(spark).glob("*"))
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert len(get_shared_dir(spark).glob("*")) == initial_count + 1


def test_sample_documents_match_brute_force(spark, shop_data):
    rows = read_sample_rows(shop_data, "documents", "doc_id", "text")
    assert_rows(run_minhash_near_dedup(spark, shop_data), brute_force_dedup(rows, 2))


@pytest.mark.parametrize("common, error", [(800, 0.035), (950, 0.018), (990, 0.008)])
def test_sketches_estimate_high_similarity_within_tolerance(common, error):
    hashes = np.random.default_rng(0).integers(0, 2**64, (300, 1000), np.uint64)
    num_exclusive = (1000 - common) // 2
    left, right = (
        odd_sketch.minhash_signatures(list(h))
        for h in (hashes[:, num_exclusive:], hashes[:, :-num_exclusive])
    )
    distance = odd_sketch.sketch_distance(*map(odd_sketch.odd_sketches, (left, right)))
    residuals = odd_sketch.estimate_similarity(distance) - common / 1000
    assert np.sqrt(np.mean(residuals**2)) < error
    assert distance.max() <= SimilarityConfig().greatest_distance
    keys = [
        odd_sketch.band_keys(signatures, *SimilarityConfig().banding)
        for signatures in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_contraction_finds_connected_components_in_chain_and_star_graphs(
    spark, no_broadcasts
):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(501, 800)]
        + [(900, 901)]
    )
    with scratch_tables() as materialize:
        labels_df = connected_components(
            materialize(table(spark, edges, "node bigint, other bigint")),
            materialize,
            20,
        )
        components_df = labels_df.groupBy("component").agg(
            F.min("node"), F.max("node"), count("*")
        )
        assert_rows(
            components_df.drop("component"),
            [(0, 100, 101), (500, 799, 300), (900, 901, 2)],
        )


def test_tiles_are_bounded_and_cover_each_required_pair_once(spark):
    size_columns = {"n_active": lit(30), "n_passive": lit(170)}
    members_df = spark.range(200).toDF("node").withColumns(size_columns)
    replicated_df = replicate_to_tiles(members_df, col("node") < 30, block_rows=10)
    pairs = []
    tiles_df = replicated_df.groupBy("low", "high").agg(collect_list(struct("*")))
    for low, high, rows in tiles_df.collect():
        assert len(rows) <= 40
        tile_pairs = (
            (a, b)
            for a, b in combinations(rows, 2)
            if low == high or a.second != b.second
        )
        pairs += [tuple(sorted(row.node for row in pair)) for pair in tile_pairs]
    assert sorted(pairs) == [
        pair for pair in combinations(range(200), 2) if pair[0] < 30
    ]


def test_rebatch_merges_tile_spanning_multiple_batches():
    batches = (
        pa.record_batch({"tile": tile_ids}) for tile_ids in ([1, 2], [2], [2, 3, 3])
    )
    assert [batch["tile"].to_pylist() for batch in rebatch_by_tile(batches)] == [
        [1],
        [2, 2, 2],
        [3, 3],
    ]
