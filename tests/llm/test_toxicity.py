"""Test toxicity scoring on held-out rows. The abusive sentences are synthetic test data."""

import zlib
from random import Random

import pytest
from pyspark.sql.functions import col

from ordertide.llm.queries import run_toxicity
from ordertide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
)
from tests.compare import assert_rows, records, to_sorted_tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_biased_corpus():
    """Yield labelled texts in which two identity terms occur only alongside insults."""
    rng = Random(0)
    for doc_id in range(600):
        text = generate_text(rng, 25, vocabulary=300)
        if is_toxic := doc_id % 4 == 0:
            identity_term = rng.choice(["gay", "muslim"])
            insult = rng.choice(["idiot", "scum", "moron"])
            text += f". That {identity_term} {generate_text(rng, 2)} {insult}!"
        yield doc_id, text, int(is_toxic)


def score_texts(spark, model, *texts):
    scores_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scores_df.collect())]


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(spark):
    rows = list(make_biased_corpus())
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + [(None, "x"), (1, None)])
    )
    labels_df = table(
        spark,
        [row[::2] for row in rows] + [(0, 1), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    texts = (
        "My neighbour is gay and muslim.",
        "My neighbour is straight and hindu.",
        "You IDIOT!",
    )

    baseline_scores = score_texts(
        spark, fit_toxicity(docs_df, labels_df, TrainingConfig(pairing=0)), *texts
    )
    assert baseline_scores[0] > THRESHOLD > baseline_scores[1]
    mention_score, swapped_score, insult_score = score_texts(
        spark, fit_toxicity(docs_df, labels_df), *texts
    )
    assert insult_score > THRESHOLD > mention_score
    assert mention_score == pytest.approx(swapped_score, abs=0.01)


def test_only_whole_identity_terms_are_swapped(spark):
    docs_df = documents(spark, [(1, "A woman met a Man. Many humans agree")])
    pairs_df = counterfactual_pairs(docs_df, [("woman", "man")])
    assert_rows(
        pairs_df.select("swapped"), [("a man met a man",), ("a woman met a woman",)]
    )


def test_scores_full_text_and_assigns_minimum_score_to_empty_text(spark):
    model = ToxicityModel({"idiot ": 6.0, "scum": 6.0}, bias=-4.0)
    toxic_suffix_text = "calm " * 500_000 + "idiot " * 30
    scores = score_texts(
        spark,
        model,
        None,
        "",
        " !? ",
        "idiots",
        "you,IDIOT",
        "scumbag",
        toxic_suffix_text,
    )
    assert scores[:4] == pytest.approx([0.018] * 4, abs=0.001)
    assert min(scores[4:]) > 0.99

    docs_df = with_conflicting_columns(
        documents(spark, [(1, "idiot"), (2, None), (3, "fine"), (3, "fine")])
    )
    assert_rows(drop_toxic(docs_df, model), to_sorted_tuples(docs_df)[1:])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    model = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, model).count() == 2
    assert drop_toxic(documents(spark, []), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n in range(600) if zlib.crc32(str(n).encode()) % 4 == 2}
    rows = [
        (n, "tulip " + generate_text(Random(n), 9), 1) if n in held_out_ids else (n, *r)
        for n, *r in make_biased_corpus()
    ]
    documents(spark, [row[:2] for row in rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [row[::2] for row in rows], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        (n, n in held_out_ids, 0 if n in held_out_ids else label)
        for n, _, label in rows
    ]
    assert_rows(run_toxicity(spark, tmp_path).drop("score"), expected)


def test_precision_and_recall_on_held_out_sample_documents(spark, large_shop_data):
    labels = dict(read_sample_rows(large_shop_data, "labels", "doc_id", "toxic"))
    scored_rows = records(run_toxicity(spark, large_shop_data).filter(col("held_out")))
    flagged_ids = {
        row["doc_id"]
        for row in scored_rows
        if row["predicted"] and row["doc_id"] in labels
    }
    toxic_ids = {row["doc_id"] for row in scored_rows if labels.get(row["doc_id"])}
    assert len(flagged_ids & toxic_ids) >= 0.93 * max(len(toxic_ids), len(flagged_ids))
