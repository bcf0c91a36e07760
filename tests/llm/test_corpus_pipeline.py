"""End-to-end pipeline tests on a synthetic corpus. Toxic text and email addresses are made up."""

from random import Random

import corpus_pipeline
from ordertide.llm.queries import byte_vocabulary
from ordertide.sources.workspace import materialize
from tests.compare import assert_rows, records
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns


def write_corpus_inputs(spark, data_dir, docs, labels=(), benchmark=()):
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(0)
    question = generate_text(rng, 15)
    clean = [(n, generate_text(rng, 80)) for n in range(100)] + [
        (100, None),
        (101, ""),
        (None, "no id"),
    ]
    toxic = [
        (200 + n, f"{generate_text(rng, 20)} idiot {generate_text(rng, 20)}")
        for n in range(30)
    ]
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[2][1] + " more")]
    contaminated = [(400, f"{generate_text(rng, 50)} {question}")]
    with_pii = [(500, "write to jo@example.org")]
    redacted = [(500, "write to <EMAIL>")]
    labels = [(n, 0) for n in range(80)] + [(200 + n, 1) for n in range(20)]
    all_docs = clean + toxic + duplicates + contaminated + with_pii
    data_dir = write_corpus_inputs(spark, tmp_path, all_docs, labels, [(1, question)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    expected_by_stage = (
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    )
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert_rows(docs.select("doc_id", "text"), clean + expected)

    id_to_token = {rank: token for token, rank in byte_vocabulary().ranks.items()}
    tokenized = records(tokenize(spark, docs, data_dir))
    decoded_texts = {
        row["doc_id"]: b"".join(map(id_to_token.get, row["token_ids"])).decode()
        for row in tokenized
    }
    assert decoded_texts == {doc_id: text or "" for doc_id, text in clean + redacted}
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized
    )


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    tokenized = corpus_pipeline.run(spark, write_corpus_inputs(spark, tmp_path, []))
    assert tokenized.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
    assert tokenized.count() == 0
