"""Test packed token files for lossless round trips, random access and tokenizer parity."""

import zlib
from io import BytesIO
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertide.llm.packed_format import (
    PackedReader,
    PackedWriter,
    min_bit_width,
    pack,
    unpack,
)
from ordertide.llm.queries import WORD_TOKENIZER, run_packed_tokens
from ordertide.llm.tables import get_tokenizer_path
from ordertide.llm.token_output import (
    EncodingConfig,
    read_token_files,
    read_shard_manifest,
    write_token_files,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def generate_expected_tokens(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("bits", range(1, 33))
def test_every_bit_width_round_trips_with_minimal_size(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 77, np.uint32)
    ids[-1] = 2**bits - 1
    packed = pack(ids, bits)
    expected_int = sum(int(i) << n * bits for n, i in enumerate(ids))
    assert packed == expected_int.to_bytes(10 * bits, "little")
    assert unpack(packed, bits)[:77].tolist() == ids.tolist()


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_reads_ranges_across_blocks_and_rejects_truncated_file():
    ids = np.arange(100, dtype=np.uint32) * 20
    buffer = BytesIO()
    writer = PackedWriter(buffer, bits=11, block_ids=16)
    writer.add([None, -5], np.array([1, 40]), ids[:41])
    writer.add([0], np.array([59]), ids[41:])
    assert writer.finish() == (3, 100)

    reader = PackedReader(buffer)
    assert reader.doc_ids == [None, -5, 0]
    assert reader.document(1).tolist() == ids[1:41].tolist()
    for start in range(0, 101, 3):
        for stop in range(start, 101, 5):
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(BytesIO(buffer.getvalue()[:-1]))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, name, by_word
):
    rng = Random(0)
    fragments = [
        *"aB  \n\t'.1",
        "'s",
        "\u00a0",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "世界",
        "😀",
        "<|endoftext|>",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "  ", generate_text(rng, 400_000)]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *[(999, "twice")] * 2,
        (None, "x"),
    ]
    output_dir = tmp_path / "token ids"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        docs_df = with_conflicting_columns(documents(spark, rows))
        write_token_files(
            docs_df,
            str(output_dir),
            EncodingConfig(get_tokenizer_path(name), 2, by_word),
            1024,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    (output_dir / "shard-000000-lost.tokens").write_bytes(b"left by a failed attempt")
    assert read_shard_manifest(spark, str(output_dir)).count() > 1
    assert_rows(
        read_token_files(spark, str(output_dir)),
        list(generate_expected_tokens(rows, name)),
    )


def test_empty_input_writes_no_shards_and_existing_directory_is_rejected(
    spark, tmp_path
):
    output_dir = str(tmp_path / "ids")
    encoding = EncodingConfig(get_tokenizer_path(WORD_TOKENIZER), 2)
    write_token_files(documents(spark, []), output_dir, encoding)
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, encoding)


def test_sample_documents_match_tokenizer_output(spark, shop_data):
    expected_tokens = generate_expected_tokens(
        read_sample_rows(shop_data, "documents", "doc_id", "text"), WORD_TOKENIZER
    )
    assert_rows(
        run_packed_tokens(spark, shop_data),
        [(*row, zlib.crc32(ids)) for *row, ids in expected_tokens],
    )
