"""Detect and remove benchmark contamination in training documents.

Every n-gram of `window` normalised words in a benchmark item goes into a broadcast hash table.
Each position in each document probes the table with a 64-bit hash, and hits are verified against
the words to rule out collisions. Only the hits are shuffled, not the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
An item with fewer than `window` words forms a single n-gram, and items without words are ignored.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordertide.llm.columns import ascii_lower, let, text_or_empty, row_key, with_text
from ordertide.llm.joins import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    get_broadcast_limit,
)
from ordertide.sources.workspace import materialize, scratch_tables

WINDOW = 10

# Java regexes check listed characters with a single lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"


def normalised_words(text: Column | str) -> Column:
    """Split text into normalised words for matching. Null text yields an empty array."""
    return regexp_extract_all(ascii_lower(text_or_empty(text)), lit(_WORD_PATTERN), 0)


def _ngram_words(window: int) -> list[Column]:
    """Return `length` words from `start`, padded with nulls, which xxhash64 and concat_ws skip."""
    return [
        when(col("length") > offset, get("words", col("start") + offset))
        for offset in range(window)
    ]


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram's `hash`, `length` and `gram`, and the `items` containing it."""
    items = benchmark.select("item_id", normalised_words("text").alias("words"))
    non_empty_items = items.withColumn(
        "length", least(size("words"), lit(window))
    ).filter("length > 0")
    starts = sequence(lit(0), size("words") - col("length"))
    words = _ngram_words(window)
    return (
        non_empty_items.withColumn("start", explode(starts))
        .groupBy(
            xxhash64(*words).alias("hash"),
            "length",
            concat_ws(" ", *words).alias("gram"),
        )
        .agg(collect_set("item_id").alias("items"))
    )


def _find_ngram_hits(
    docs: DataFrame, ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find occurrences of `ngrams` in the documents. `ngrams` must be small enough to broadcast."""
    # An inner explode would make Spark split each text a second time just to check for words.
    positions = (
        docs.select(row_key().alias("key"), normalised_words("text").alias("words"))
        .select("key", "words", posexplode_outer("words").alias("start", "word"))
        .withColumn("length", explode(lit(lengths)))
    )
    words = _ngram_words(max(lengths))
    # A plain equality would become a join key; this form is evaluated only for hash matches.
    is_exact_match = size(array_distinct(array("gram", concat_ws(" ", *words)))) == 1
    ngram_lookup = broadcast(ngrams.withColumnRenamed("length", "n_words"))
    hits = positions.join(
        ngram_lookup, (xxhash64(*words) == col("hash")) & is_exact_match
    )
    hit_positions = sequence("start", col("start") + col("n_words") - 1)
    return hits.select("key", hit_positions.alias("hit_words"), "items")


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    def union_arrays(col_name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(col_name)))).alias(
            col_name
        )

    return hits.groupBy("key").agg(union_arrays("hit_words"), union_arrays("items"))


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the materialized hits for each contaminated document, keyed by `row_key`.

    A benchmark that exceeds the broadcast limit is hash-partitioned into shards that fit, and the
    corpus is scanned once per shard. This is still far cheaper than shuffling one row per word.
    """
    with scratch_tables() as persist:
        ngrams = persist(_build_benchmark_ngrams(benchmark, window))
        row_bytes = NARROW_ROW_BYTES + octet_length("gram") + 8 * size("items")
        total_bytes, lengths = ngrams.agg(
            F.sum(row_bytes), collect_set("length")
        ).first()
        n_shards = ceil((total_bytes or 1) / get_broadcast_limit(docs.sparkSession))
        scans = (
            _find_ngram_hits(
                docs,
                ngrams.filter(pmod("hash", n_shards) == shard),
                lengths or [window],
            )
            for shard in range(n_shards)
        )
        hits = reduce(DataFrame.union, [persist(scan) for scan in scans])
        return materialize(_aggregate_hits_by_document(hits))


def _with_hits(df: DataFrame, hits: DataFrame) -> DataFrame:
    row_bytes = 2 * NARROW_ROW_BYTES + 4 * size("hit_words") + 8 * size("items")
    joined_df = df.join(broadcast_if_small(hits, row_bytes), "key", "left")
    return joined_df.withColumns(
        {name: coalesce(name, array()) for name in hits.columns[1:]}
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `items` for each row of `docs`.

    `hit_words` holds the zero-based positions of words covered by a benchmark n-gram, and `items`
    the distinct ids of the matched benchmark items. Both are sorted, and are empty for clean, empty
    or null text. An item with a null id contributes to `hit_words` but is omitted from `items`.
    """
    n_words = regexp_count(text_or_empty("text"), lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(
        row_key().alias("key"), "doc_id", n_words.alias("n_words")
    )
    return _with_hits(
        word_counts, _find_contaminated_documents(docs, benchmark, window)
    ).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the other rows unchanged."""
    keys = broadcast_if_small(
        _find_contaminated_documents(docs, benchmark, window).select("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(keys, "key", "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove contaminated words and their trailing separators from each document.

    All rows are returned. Clean and null texts are unchanged.
    """
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    text = col("row.text")

    def remove_hits(tokens: Column) -> Column:
        clean_positions = array_except(sequence(lit(0), size(tokens) - 1), "hit_words")
        remaining_text = array_join(transform(clean_positions, lambda i: tokens[i]), "")
        return concat(
            regexp_extract(text, rf"\A{_SEPARATOR_PATTERN}", 0), remaining_text
        )

    clean_text = let(
        regexp_extract_all(text, lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0),
        remove_hits,
    )
    clean_row = col("row").withField(
        "text", when(size("hit_words") > 0, clean_text).otherwise(text)
    )
    joined_df = _with_hits(
        keyed_docs, _find_contaminated_documents(docs, benchmark, window)
    )
    return with_text(
        joined_df.select(clean_row.alias("row")).select("row.*"), col("text")
    )
