"""Test PII detection and redaction. All personal data here is synthetic."""

import re
from dataclasses import replace
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, sin

from ordertide.llm.pii import fit_pii_model, redact_pii, ensemble_to_sql
from ordertide.llm.pii_examples import create_seed_examples
from ordertide.llm.queries import run_pii
from tests.compare import assert_rows, records
from tests.llm.corpus import (
    digest,
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
)


def find_baseline_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for _, _, span in matches]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(create_seed_examples(spark))


def redact_texts(spark, model, *texts):
    redacted_df = redact_pii(documents(spark, enumerate(texts)), model)
    return [row.text for row in sorted(redacted_df.collect())]


def test_base_spans_match_baseline_on_adversarial_texts(spark, model):
    rng = Random(0)
    fragments = [
        *"@@..  -+_()a17\n",
        "b.org",
        "255.",
        "256",
        "0000000000001",
        "😀",
        "é",
        "٣",
        "+49 ",
    ]
    fragments += ["4111111111111111", "4111 1111 ", "1.2.3.4", "x@y.z", "555-0100"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(800)
    ] + [None]
    result_df = documents(spark, enumerate(texts)).select(
        "text", model.spans("text").alias("spans")
    )
    for row in records(result_df):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in row["spans"]
            if span["base"]
        ]
        assert spans == find_baseline_spans(row["text"]), row["text"]


def test_context_distinguishes_pii_from_similar_values(spark, model):
    pii_cases = {
        "Please call me on 030 555 0142 today": "Please call me on <PHONE> today",
        "It is (415) 555-0134.": "It is <PHONE>.",
        "She was born on 12.03.1984 in Graz": "She was born on <BIRTH_DATE> in Graz",
        "my card: 4111 1111 1111 1112": "my card: <CARD>",
        "ask jo [at] example [dot] org": "ask <EMAIL>",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        "so +1 (415) 555-0134 4111111111111111 it": "so <PHONE> <CARD> it",
        "SSN 219-09-9999": "SSN <NATIONAL_ID>",
    }
    non_pii = [
        "Order 0305550142 shipped",
        "Published 12.03.1984",
        "serial 4111111111111112",
    ]
    non_pii += [
        "version 10.0.19041.1",
        "at 12:30:45",
        "from 1990-2005",
        "It costs 12 500 000 EUR",
    ]
    assert redact_texts(spark, model, *pii_cases, *non_pii) == [
        *pii_cases.values(),
        *non_pii,
    ]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out_df = create_seed_examples(spark, 1500, seed=1).withColumn(
        "found", model.spans("text")
    )
    expected, predicted = (
        {
            (row["text"], s["kind"], s["start"], s["end"])
            for row in rows
            for s in row[column]
        }
        for rows in [records(held_out_df)]
        for column in ("spans", "found")
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_base_spans_are_redacted_regardless_of_confidence_threshold(spark, model):
    strict_model = replace(model, confidence_by_kind={"phone": 1.1})
    text = "call (415) 555-0134 or +1 415 555 0134"
    assert redact_texts(spark, strict_model, text) == ["call (415) 555-0134 or <PHONE>"]


def test_handles_overlapping_spans_multibyte_characters_and_long_texts(spark, model):
    cases = {
        "\ufeff😀 a@b.co\ufeffé 10.0.0.1": "\ufeff😀 <EMAIL>\ufeffé <IP>",
        "root@10.0.0.1!": "<EMAIL>!",
        "é a@b.co" * 20_000: "é <EMAIL>" * 20_000,
    }
    unchanged = [None, "", "x" * 300_000 + " @", "1" * 300_000 + ".5", "1 " * 100_000]
    assert redact_texts(spark, model, *cases, *unchanged) == [
        *cases.values(),
        *unchanged,
    ]


def test_redaction_preserves_rows_and_columns_without_python_udfs(spark, model):
    docs_df = with_conflicting_columns(documents(spark, [(None, "to a@b.co")] * 2))
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("text", "n_chars", "spans"),
        [("to <EMAIL>", 10, "extra")] * 2,
    )
    assert "Python" not in get_physical_plan(redacted_df)
    assert_rows(redact_pii(documents(spark, []), model), [])


def test_ensemble_sql_matches_model_margin(spark):
    train_df = spark.range(300).select(array(col("id") / 7e9, -sin("id")).alias("x"))
    label = (col("x")[0] * 3e7 + col("x")[1] > 0.5).cast("double")
    train_df = train_df.withColumns({"label": label, "features": array_to_vector("x")})
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    abs_error = F.abs(
        vector_to_array("rawPrediction")[1] - expr(ensemble_to_sql(gbt_model))
    )
    assert gbt_model.transform(train_df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_sample_documents_match_baseline(spark, shop_data):
    expected = [
        (
            doc_id,
            *(sum(s.startswith(kind) for s in spans) for kind, *_ in RULES),
            digest(spans),
        )
        for doc_id, text in read_sample_rows(shop_data, "documents", "doc_id", "text")
        for spans in [find_baseline_spans(text)]
    ]
    assert_rows(run_pii(spark, shop_data).drop("spans"), expected)
