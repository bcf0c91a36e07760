"""Write and read a corpus as bit-packed token ids.

Documents are range-partitioned by id, and each task tokenises its range into one shard in the
format of `packed_format`. Each task attempt writes to a unique file name, and only files listed in
the manifest, which Spark commits, belong to the dataset. A lost executor or a speculative task can
thus leave an orphaned file, but never an incorrect or partial dataset.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import AddedToken, Tokenizer

from ordertide.llm.batches import (
    slice_by_weight,
    dictionary_encode_words,
    to_list_array,
    sizes_to_offsets,
    split_text_batches,
)
from ordertide.llm.columns import text_or_empty
from ordertide.llm.packed_format import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    min_bit_width,
)
from ordertide.operators.skew import get_shuffle_partitions
from ordertide.sources.paths import StoragePath

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_WORD_CACHE_BYTES = 6 << 20
# An uncached word is encoded once per slice of texts.
_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 512
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class EncodingConfig:
    """Encoding settings: the path to a `tokenizers` file and the end-of-document token id.

    Set `by_word` for a tokenizer that drops whitespace and encodes each word independently. Each
    worker then caches word encodings, which produces the same ids faster.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False


class _TextEncoder:
    """Encodes each text in a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        ids = [self._encode(text) for text in texts.to_pylist()]
        return np.fromiter(map(len, ids), np.int64), np.concatenate(ids)


class _WordEncoder(_TextEncoder):
    """Encodes texts word by word, caching the first few megabytes of distinct words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # Words are encoded in batches, so add a dedicated space token to mark word boundaries.
        tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = tokenizer.token_to_id(" ")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for offset in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words.slice(offset, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            ids = self._encode(" ".join(word_batch) + " ")
            word_ends = np.flatnonzero(ids == self._space)
            yield to_list_array(
                np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words, word_indices, row_indices = dictionary_encode_words(word_lists)
        vocab = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_entries = slice(len(self._words), None)
        ids_by_word = pa.concat_arrays(
            [self._ids, *self._encode_words(vocab.dictionary[new_entries])]
        )
        n_cached = np.cumsum(pc.binary_length(vocab.dictionary)).searchsorted(
            _WORD_CACHE_BYTES
        )
        self._words, self._ids = vocab.dictionary[:n_cached], ids_by_word[:n_cached]
        ids = ids_by_word.take(vocab.indices[new_entries]).take(word_indices)
        token_counts = np.bincount(
            row_indices, ids.value_lengths().to_numpy(), len(texts)
        )
        return token_counts.astype(np.int64), ids.flatten().to_numpy()


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    config: EncodingConfig,
    ids_per_block: int = BLOCK_IDS,
) -> None:
    """Encode all `docs` into shards in a new `output_dir`, in ascending order of doc_id.

    The end-of-document id is the only special token added, and the only token for a null or empty
    text. Rows with a null id come first. Rows with duplicate ids are all written, ordered by a
    hash of their text. Each non-empty shuffle partition produces one shard.
    """
    spark = docs.sparkSession
    root = StoragePath(spark, output_dir)
    if root.exists():
        raise FileExistsError(output_dir)
    root.make_folder()
    uri = root.uri
    tokenizer = Tokenizer.from_file(config.tokenizer_path)
    bit_width = min_bit_width(max(config.end_id, *tokenizer.get_vocab().values()) + 1)
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_text_batches(batches, "text", _SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            encoder_cls = _WordEncoder if config.by_word else _TextEncoder
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["tokenizer"]
            )
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid4().hex}.tokens"
        fs, path = FileSystem.from_uri(f"{uri}/{file_name}")
        with fs.open_output_stream(path) as file:
            writer = PackedWriter(file, bit_width, ids_per_block)
            for batch in chain([first_slice], slices):
                token_counts, ids = broadcast_state.value["encoder"](batch["text"])
                terminated_ids = np.insert(
                    ids, sizes_to_offsets(token_counts)[1:], config.end_id
                )
                writer.add(
                    batch["doc_id"].to_pylist(), token_counts + 1, terminated_ids
                )
            n_documents, n_tokens = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard_id,
                    "file": file_name,
                    "n_documents": n_documents,
                    "n_tokens": n_tokens,
                }
            ]
        )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        str(root / _MANIFEST)
    )


def read_shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per shard with its file, counts and global token offset (`start`)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/{_MANIFEST}")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's doc_id, start, n_tokens and `ids` (little-endian 32-bit integers).

    `start` is the document's global token offset across all shards.
    """
    uri = StoragePath(spark, input_dir).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(f"{uri}/{shard['file']}")
            with fs.open_input_file(path) as file:
                yield from _read_document_batches(PackedReader(file), shard["start"])

    shards = read_shard_manifest(spark, input_dir).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    return shards.mapInArrow(read_shards, _DOCUMENT_SCHEMA)


def _read_document_batches(
    reader: PackedReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    token_counts = np.diff(reader.starts)
    for doc_slice in slice_by_weight(token_counts, _IDS_PER_BATCH):
        ids = reader.ids(
            int(reader.starts[doc_slice.start]), int(reader.starts[doc_slice.stop])
        )
        ids_by_doc = np.split(
            ids.astype("<u4"), sizes_to_offsets(token_counts[doc_slice])[1:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[doc_slice], pa.int64()),
                "start": shard_start + reader.starts[doc_slice],
                "n_tokens": token_counts[doc_slice],
                "ids": pa.array(
                    [token_ids.tobytes() for token_ids in ids_by_doc], pa.binary()
                ),
            }
        )
