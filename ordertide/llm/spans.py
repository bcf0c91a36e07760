"""Find regex matches and their offsets using only built-in Spark functions.

Spark extracts matches but does not return their offsets. Splitting the text by the same pattern
gives the gaps between them, and a prefix sum of gap and match lengths gives the offsets. Texts
without a match are scanned once, and no step is quadratic in the number of matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    transform,
    when,
)

from ordertide.llm.columns import let, prefix_scan

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class Match:
    """A regex match with zero-based code point offsets. `end` is exclusive.

    `before` and `after` hold the surrounding context, truncated at the adjacent matches.
    """

    value: Column
    start: Column
    end: Column
    before: Column
    after: Column


def find_matches(
    text: Column,
    pattern: str,
    map_match: Callable[[Match], Column],
    hint: str | None = None,
) -> Column:
    """Return an array of `map_match(match)` for the leftmost, non-overlapping matches of `pattern`.

    Null results are dropped. The pattern must not match the empty string. `hint` is a cheaper
    prefilter regex that must match every text that `pattern` matches; other texts are skipped.
    """

    def map_matches(values: Column, gaps: Column, ends: Column) -> Column:
        def map_with_context(value: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(_CONTEXT_CHARS))
            return map_match(
                Match(value, ends[i] - length(value), ends[i], before, after)
            )

        return F.filter(
            transform(values, map_with_context), lambda result: result.isNotNull()
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            prefix_scan(offset_deltas, add),
            lambda ends: map_matches(values, gaps, ends),
        )

    def build_results(values: Column) -> Column:
        results = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, results).otherwise(array())

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches if hint is None else when(text.rlike(hint), matches), build_results
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as `kind:start:end,kind:start:end`."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
