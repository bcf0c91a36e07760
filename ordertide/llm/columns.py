"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if the body references it repeatedly.

    Implemented as an aggregate over an empty array, with `value` as the initial value and `body`
    as the finish function.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)


def row_key() -> Column:
    """Build a join key from doc_id and a text hash, so null or duplicate ids join correctly."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", coalesce(length, "n_chars"))
