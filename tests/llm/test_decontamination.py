"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict
from random import Random

import pytest

from ordertide.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from ordertide.llm.joins import BROADCAST_SETTING
from ordertide.llm.queries import run_decontamination
from tests.compare import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    digest,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of a quiet city?"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), len(matched_ids), digest(
            sorted(map(str, matched_ids))
        ), bool(matched_positions)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 6000])
def test_edge_cases_match_reference_with_full_or_chunked_benchmark(
    spark, tmp_path, broadcast_bytes
):
    rng = Random(0)
    items = [(n, generate_text(rng, 20, vocabulary=2)) for n in range(12)]
    items += [
        (20, QUESTION),
        (20, QUESTION),
        (21, "Élan_Vital"),
        (22, "?!"),
        (23, None),
        (None, "zz"),
    ]
    texts = [generate_text(rng, rng.randrange(40), vocabulary=2) for _ in range(100)]
    texts += [
        None,
        "",
        "...",
        QUESTION.upper(),
        "ÉLAN, VITAL",
        "élan vital",
        "a zz",
        "Élan",
    ]
    texts += [QUESTION.rpartition(" a ")[0], f"{QUESTION} filler " * 10_000]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, QUESTION),
        (None, QUESTION),
        (None, QUESTION),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with_conflicting_columns(table(spark, items, ITEMS_SCHEMA)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.conf.set(BROADCAST_SETTING, broadcast_bytes)
    try:
        assert_rows(
            run_decontamination(spark, tmp_path),
            list(compute_expected_contamination(rows, items)),
        )
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_removes_contaminated_documents_or_spans_and_preserves_clean_rows(spark):
    rows = [
        (1, f"> Quiz: {QUESTION}\nThe End"),
        (2, "Clean, as it was."),
        (3, None),
        (1, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    clean_rows = [row for row in to_sorted_tuples(docs) if "Quiz" not in (row[1] or "")]
    assert_rows(drop_contaminated(docs, benchmark), clean_rows)
    decontaminated_row = (1, "> Quiz: The End", None, None, 15, *clean_rows[0][5:])
    assert_rows(
        remove_contaminated_spans(docs, benchmark), [*clean_rows, decontaminated_row]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        detect_contamination(
            documents(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert_rows(
        detect_contamination(
            documents(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 2, [], [])],
    )


def test_sample_data_matches_reference(spark, shop_data):
    rows = read_sample_rows(shop_data, "documents", "doc_id", "text")
    expected = list(
        compute_expected_contamination(
            rows, read_sample_rows(shop_data, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert_rows(run_decontamination(spark, shop_data), expected)
