"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

A word starts as one part per byte. An `aggregate` then repeatedly merges the adjacent pair whose
concatenation has the lowest rank in a literal map, until no pair has a rank. The ranks of the
remaining parts are the token ids, and decoding concatenates the bytes of each id.

Merging is the expensive step, so words that are frequent in the corpus are encoded once and
stored in a bounded lookup table that is broadcast to all tasks.
The long tail of rare words is encoded inline, which is cheaper than shuffling the corpus by word
and then back by document.
"""

from __future__ import annotations

import unicodedata
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    flatten,
    floor,
    get,
    length,
    lit,
    log,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    substring,
    transform,
    when,
    zip_with,
)

from ordertide.llm.batches import slice_by_weight, to_list_array, sizes_to_offsets
from ordertide.llm.columns import let
from ordertide.session import temporary_options
from ordertide.sources.workspace import materialized

# Matches letters, contractions, numbers, symbols and whitespace, as byte-level vocabularies expect.
# No contraction starts with a letter or a space, so the most common case can be tried first.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_LOOKUP_WORDS = 400_000

_RANK_BUCKETS = 1 << 14
_SHORT_WORD_BYTES = 64
_RANK_UNIT = 1 << 32
_UNRANKED = 1 << 62
_WORDS_PER_BATCH = 1 << 19

RankLookup = Callable[[Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (in training order) and a pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def words(self, text: Column | str) -> Column:
        """Pre-tokenise `text` into pattern matches that concatenate back to the original text.

        The JVM may support an older Unicode version than Python. The rare texts with code points it
        considers unassigned use a slower pattern that lists the newer code points explicitly.
        """
        extended_pattern = self.pattern
        for category in "LN":
            jvm_class = rf"\p{{{category}}}"
            extra_class = rf"[\p{{Cn}}&&[{_code_point_ranges(category)}]]"
            extended_pattern = extended_pattern.replace(
                jvm_class, f"[{jvm_class}{extra_class}]"
            )
        has_unassigned = rlike(text, lit(r"\p{Cn}"))
        return when(has_unassigned, _pretokenize(text, extended_pattern)).otherwise(
            _pretokenize(text, self.pattern)
        )

    def with_ranks(
        self, spark: SparkSession, body: Callable[[RankLookup], Column]
    ) -> Column:
        """Return `body(rank)`, where `rank(bytes)` gives a token's rank, or null if it is unknown.

        Spark map lookups are linear scans, so the literal is an array of small hash-bucketed maps.
        """
        buckets: list[list] = [[] for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            buckets[zlib.crc32(token) % _RANK_BUCKETS].append((token, rank))
        maps = _constant_array_df(
            spark, buckets, pa.map_(pa.binary(), pa.int32())
        ).scalar()
        return let(
            maps, lambda m: body(lambda part: m[crc32(part) % _RANK_BUCKETS][part])
        )

    def pieces(self, spark: SparkSession) -> Column:
        """Return an array of token bytes indexed by id, cast to strings for `array_join`.

        Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
        """
        tokens = {rank: token for token, rank in self.ranks.items()}
        pieces = _constant_array_df(
            spark, [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        return pieces.select(col("cell").cast("array<string>")).scalar()


def _constant_array_df(
    spark: SparkSession, values: list, element_type: pa.DataType
) -> DataFrame:
    """Wrap a large constant array in a single-cell DataFrame to keep it out of printed plans."""
    return spark.createDataFrame(
        pa.table({"cell": pa.array([values], pa.list_(element_type))})
    )


def _select_with_subqueries(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns that pass a scalar subquery to a higher-order function.

    Spark disallows this by default to guard against subqueries that reference lambda variables.
    """
    config_key = (
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
    )
    with temporary_options(df.sparkSession, {config_key: "true"}):
        return df.select(*columns)


def _pretokenize(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(f"(?U){pattern}"), 0)


@cache
def _code_point_ranges(category: str) -> str:
    """Return regex character class ranges, without brackets, for a major Unicode category."""
    code_points = range(0x40000)
    runs = groupby(
        code_points, lambda code: unicodedata.category(chr(code)).startswith(category)
    )
    matching_runs = (list(run) for in_category, run in runs if in_category)
    return "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in matching_runs)


def _part_start(part: Column) -> Column:
    return part.bitwiseAND(_RANK_UNIT - 1).cast("int")


@dataclass(frozen=True)
class _BpeMerger:
    """Applies BPE merges to a single binary `word`.

    The state is one packed integer per part, plus an end-of-word sentinel. The low bits hold the
    part's start position, and the high bits hold the rank of the pair it forms with the next part.
    The minimum value is therefore the next pair to merge, with ties going to the leftmost pair.
    """

    word: Column
    rank: RankLookup

    def _rank_of(self, start: Column, end: Column) -> Column:
        return let(substring(self.word, start, end - start), self.rank)

    def _part(self, start: Column, pair_end: Column) -> Column:
        return (
            coalesce(self._rank_of(start, pair_end) * _RANK_UNIT, lit(_UNRANKED))
            + start
        )

    def _merge_one(self, parts: Column, best_pair: Column) -> Column:
        """Merge the lowest-ranked pair, recomputing ranks only for the two affected pairs."""

        def merge(right_index: Column, previous: Column) -> Column:
            def update_rank(part: Column) -> Column:
                merged = self._part(
                    _part_start(part), _part_start(get(parts, right_index + 2))
                )
                new_previous = self._part(
                    _part_start(part), _part_start(parts[right_index + 1])
                )
                return (
                    when(part == best_pair, merged)
                    .when(part == previous, new_previous)
                    .otherwise(part)
                )

            return transform(array_remove(parts, parts[right_index]), update_rank)

        position = array_position(parts, best_pair).cast("int")
        return let(
            position,
            lambda i: let(get(parts, i - 2), lambda previous: merge(i, previous)),
        )

    def _merge_all(self, parts: Column, best_pair: Column) -> Column:
        """Merge all pairs with the lowest rank from left to right, so long words take fewer steps.

        This is equivalent to merging one at a time, since a token never ranks below its components.
        """

        def drop_merged_parts(mask: Column) -> Column:
            return F.filter(parts, lambda _, i: substring(mask, i + 1, lit(1)) != b"x")

        def update_ranks(remaining: Column) -> Column:
            return transform(
                remaining,
                lambda p, i: self._part(
                    _part_start(p), _part_start(get(remaining, i + 2))
                ),
            )

        match_flags = transform(
            parts, lambda p: when(p.bitwiseXOR(best_pair) < _RANK_UNIT, "m")
        )
        mask = regexp_replace(array_join(match_flags, "", "."), "m.", "mx").cast(
            "binary"
        )
        return let(let(mask, drop_merged_parts), update_ranks)

    def _step(self, parts: Column, _: Column) -> Column:
        """Run one merge step. If no merges remain, prepend a null to short-circuit later steps."""

        def merge(best_pair: Column) -> Column:
            return (
                when(
                    best_pair >= _UNRANKED,
                    array_prepend(parts, lit(None).cast("bigint")),
                )
                .when(
                    F.size(parts) <= _SHORT_WORD_BYTES,
                    self._merge_one(parts, best_pair),
                )
                .otherwise(self._merge_all(parts, best_pair))
            )

        return when(parts[0].isNull(), parts).otherwise(let(array_min(parts), merge))

    def _ids(self, parts: Column) -> Column:
        indices = sequence(lit(1), F.size(parts) - 2)
        return transform(
            indices,
            lambda i: self._rank_of(_part_start(parts[i]), _part_start(parts[i + 1])),
        )

    def ids(self) -> Column:
        """Return the token ids of the word, which must be non-empty."""
        size = length(self.word)
        word_rank = self.rank(self.word)

        def run_merges(starts: Column) -> Column:
            initial_parts = transform(
                starts, lambda pos: self._part(pos, when(pos < size, pos + 2))
            )
            return aggregate(starts, initial_parts, self._step, self._ids)

        merged_ids = let(sequence(lit(1), size + 1), run_merges)
        return when(word_rank.isNull(), merged_ids).otherwise(array(word_rank))


def apply_bpe_merges(word: Column, rank: RankLookup) -> Column:
    """Encode a non-empty word as an array of token ids."""
    return let(
        word.cast("binary"), lambda word_bytes: _BpeMerger(word_bytes, rank).ids()
    )


def _frequent_words_filter(counts: DataFrame, max_words: int) -> Column:
    """Build a filter for up to `max_words` most frequent words, using 5% log-scale buckets."""
    count_bucket = floor(log(1.05, "count"))
    min_bucket, total_words = float("inf"), 0
    for bucket, n_words in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + n_words) > max_words:
            break
        min_bucket = bucket
    return count_bucket >= min_bucket


def _build_word_lookup(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Table:
    """Build a `word` to `ids` lookup table for the most frequent short words in the corpus."""
    word = col("word")
    words = docs.select(explode(_pretokenize("text", vocabulary.pattern)).alias("word"))
    counts = words.filter(octet_length(word) <= _SHORT_WORD_BYTES).groupBy(word).count()
    ids = vocabulary.with_ranks(
        docs.sparkSession, lambda rank: apply_bpe_merges(word, rank)
    )
    with materialized(counts.filter("count > 1")) as repeated_words:
        frequent_words = repeated_words.filter(
            _frequent_words_filter(repeated_words, max_words)
        )
        return (
            _select_with_subqueries(frequent_words, word, ids.alias("ids"))
            .toArrow()
            .combine_chunks()
        )


def _lookup_token_ids(word_lists: pa.ListArray, lookup: pa.Table) -> pa.StructArray:
    """Return each word list's lookup misses and the runs of ids before, between and after them."""
    words = word_lists.flatten()
    doc_ends = np.cumsum(word_lists.value_lengths())
    ids = (
        lookup["ids"]
        .take(pc.index_in(words, lookup["word"].combine_chunks()))
        .combine_chunks()
    )
    miss_indices = np.flatnonzero(ids.is_null())
    run_ends = sizes_to_offsets(ids.value_lengths().fill_null(0))[
        np.sort(np.append(miss_indices, doc_ends))
    ]
    runs = to_list_array(ids.flatten(), np.diff(run_ends, prepend=0))
    n_misses = np.diff(miss_indices.searchsorted(doc_ends), prepend=0)
    fields = to_list_array(runs, n_misses + 1), to_list_array(
        words.take(miss_indices), n_misses
    )
    return pa.StructArray.from_arrays(fields, ["runs", "rare"])


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_lookup_words: int = MAX_LOOKUP_WORDS
) -> DataFrame:
    """Return doc_id, text and `token_ids` for each row; null or empty text yields no tokens.

    There are no special tokens, and rank ties merge the leftmost pair first. At most
    `max_lookup_words` words of up to 64 bytes are pre-encoded and broadcast, about 35 bytes each.
    This limit does not affect the token ids. The documents are scanned twice and never shuffled.
    """
    spark = docs.sparkSession
    broadcast_lookup = spark.sparkContext.broadcast(
        _build_word_lookup(docs, vocabulary, max_lookup_words)
    )

    @arrow_udf("struct<runs: array<array<int>>, rare: array<string>>")
    def lookup_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for word_lists in batches:
            for row_slice in slice_by_weight(
                word_lists.value_lengths().to_numpy(), _WORDS_PER_BATCH
            ):
                yield _lookup_token_ids(word_lists[row_slice], broadcast_lookup.value)

    def encode(rank: RankLookup) -> Column:
        def append_rare_word_ids(run: Column, word: Column) -> Column:
            combined_ids = array(run, apply_bpe_merges(word, rank))
            return when(word.isNull(), array(run)).otherwise(combined_ids)

        return flatten(
            flatten(zip_with("found.runs", "found.rare", append_rare_word_ids))
        )

    lookup_results = docs.select(
        "doc_id", "text", lookup_words(vocabulary.words("text")).alias("found")
    )
    return _select_with_subqueries(
        lookup_results,
        "doc_id",
        "text",
        vocabulary.with_ranks(spark, encode).alias("token_ids"),
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column.

    The result is null if `token_ids` is null. A null or out-of-vocabulary id raises an error.
    """

    def concat_pieces(pieces: Column) -> Column:
        unknown_id_error = raise_error(
            "cannot decode an id that is not in the vocabulary"
        )
        parts = transform(
            "token_ids",
            lambda token_id: coalesce(get(pieces, token_id), unknown_id_error),
        )
        return array_join(parts, "").cast("binary")

    decoded = let(vocabulary.pieces(encoded.sparkSession), concat_pieces)
    return _select_with_subqueries(
        encoded.drop("decoded"), "*", decoded.alias("decoded")
    )
