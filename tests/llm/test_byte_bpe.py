"""Test byte-level BPE encoding against tiktoken, and round-trip decoding."""

import re
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from ordertide.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from ordertide.llm.queries import byte_vocabulary, run_byte_bpe
from ordertide.llm.tables import get_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import (
    digest,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def make_reference_encoder(vocabulary):
    options = {"pat_str": GPT2_SPLIT_PATTERN, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def make_edge_case_texts():
    rng = Random(0)
    fragments = [
        *"aab  \n\t'.1",
        "'s",
        "'LL",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\x1c",
        "\u2028",
        "\x00",
    ]
    fragments += ["e\u0301", "世界", "😀", "ß", "٣", "½", "Привет", "<|endoftext|>"]
    fragments += ["é", "\ufeff", "\U0001e4d0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(500)]
    texts += [
        char * length for char in "a.世 " for length in (2, 3, 7, 63, 64, 65, 66, 301)
    ]
    texts += [None, "", "ab" * 20_000, "".join(rng.choices("etaoinsh", k=3000))]
    return [*texts, generate_text(rng, 100_000, vocabulary=500)]


@pytest.mark.parametrize(
    "ranks, table_words",
    [("byte_bpe_multi_50k.tiktoken", 10_000), ("byte_bpe_50k.tiktoken", 0)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, table_words):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(ranks))
    rows = [
        *enumerate(make_edge_case_texts()),
        (1, "again"),
        (1, "again"),
        (None, "no id"),
    ]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, table_words
    )
    encode = make_reference_encoder(vocabulary)
    assert_rows(
        decode_documents(encoded, vocabulary).select("doc_id", "decoded", "token_ids"),
        [(doc_id, (text or "").encode(), encode(text or "")) for doc_id, text in rows],
    )


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    vocabulary = byte_vocabulary()

    def decode_ids(ids):
        return decode_documents(
            spark.range(1).withColumn("token_ids", lit(ids)), vocabulary
        )

    ids = [vocabulary.ranks[token] for token in (b"\xff", b"\xc3", b"a")]
    assert decode_ids(ids).first().decoded == b"\xff\xc3a"
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids([10**6]).first()


def test_empty_input_returns_no_rows(spark):
    assert_rows(encode_documents(documents(spark, []), byte_vocabulary()), [])


def test_encodes_sample_data_with_one_lookup_and_no_shuffle(spark, shop_data):
    encode = make_reference_encoder(byte_vocabulary())
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            digest(ids),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_sample_rows(shop_data, "documents", "doc_id", "text")
    ]
    actual = run_byte_bpe(spark, shop_data)
    assert re.findall(r"Exchange|look_up\(", get_physical_plan(actual)) == ["look_up("]
    assert_rows(actual, expected)
