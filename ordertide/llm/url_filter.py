"""URL allowlist and blocklist filtering by host and path, using equi-joins on hashes.

A rule matches its host and all subdomains, and any path prefixed by its own. To avoid a cross
join of URLs and rules, each URL is expanded into the few `host suffix + path prefix` expressions
that could equal a rule. These are prefiltered by a join on the rules' 32-bit hash prefixes, which
stay small enough to broadcast even when the rules are far too large. Only the remaining
candidates are verified against the full digests.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    from_json,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
)

from ordertide.llm.columns import ascii_lower, text_or_empty
from ordertide.llm.joins import NARROW_ROW_BYTES, lookup_join
from ordertide.sources.inputs import create_literal_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PREFIX_ROW_BYTES = 16
# The longest host name that DNS permits has 127 labels; browsers accept paths of about 2 KB.
_MAX_RULE_LABELS = 127
_MAX_RULE_PATH_LENGTH = 2048


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    return create_literal_df(
        spark, list(rules), "verdict string, host string, path string"
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _with_hashes(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn("digest", sha2("expression", 256))
    prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return hashed.withColumn("prefix", coalesce(prefix, lit(0)))


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & host.rlike(r"\A[^/?#]+\z")
        & ((path == "") | path.startswith("/"))
        & (_count_host_labels(host) <= _MAX_RULE_LABELS)
        & (length(path) <= _MAX_RULE_PATH_LENGTH)
    )
    if (
        invalid_rule := rules.filter(~is_valid.eqNullSafe(True))
        .select("verdict", "host", "path")
        .first()
    ):
        raise ValueError(f"not a valid URL rule: {tuple(invalid_rule)}")
    return rules.select(verdict, host.alias("host"), path.alias("path"))


def _rule_shapes(rules: DataFrame) -> Column:
    """Collect the distinct rule shapes (host labels, path length, trailing slash) as a literal.

    The limits on rule size bound the number of shapes.
    """
    shapes = rules.select(
        _count_host_labels(col("host")).alias("labels"),
        length("path").alias("chars"),
        col("path").endswith("/").alias("folder"),
    ).distinct()
    shapes_json = shapes.agg(to_json(collect_list(struct("*")))).first()[0]
    return from_json(
        lit(shapes_json), "array<struct<labels: int, chars: int, folder: boolean>>"
    )


def _lookup_expressions(host: Column, path: Column, shapes: Column) -> Column:
    """Build the URL's `host suffix + path prefix` expression for each applicable rule shape."""

    def is_applicable(shape: Column) -> Column:
        ends_at_slash = substring(path, shape["chars"], lit(1)) == "/"
        long_enough = (shape["labels"] <= _count_host_labels(host)) & (
            shape["chars"] <= length(path)
        )
        return long_enough & (ends_at_slash | ~shape["folder"])

    def build_expression(shape: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -shape["labels"])
        return concat(suffix, left(path, shape["chars"]))

    return transform(F.filter(shapes, is_applicable), build_expression)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return page_id, url, host, path, best-matching `rule` and `verdict` for each row of `pages`.

    `rules` has the columns verdict, host and path, and may be of any size. The longest match
    takes precedence; ties are broken by the longer host, then by block over allow. If no rule
    matches, `rule` is null and the verdict is `default`. A URL that is null or has no `://` has
    an empty host and path and matches no rule. A malformed rule raises ValueError.
    """
    rules = _validate_rules(rules)
    rule_text = concat("host", "path")
    precedence = struct(
        length(rule_text),
        length("host"),
        col("verdict") == BLOCK,
        rule_text.alias("rule"),
        "verdict",
    )
    hashed_rules = _with_hashes(
        rules.select(rule_text.alias("expression"), precedence.alias("fit")),
        prefix_bytes,
    )

    urls = pages.select(
        struct("page_id", "url").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    expressions = _lookup_expressions(col("host"), col("path"), _rule_shapes(rules))
    probes = _with_hashes(
        urls.select("page", explode(expressions).alias("expression")), prefix_bytes
    )
    prefixes = hashed_rules.select("prefix")
    candidates = lookup_join(
        probes, prefixes, ["prefix"], "left_semi", _PREFIX_ROW_BYTES
    )
    matches = lookup_join(
        candidates.select("page", "digest"),
        hashed_rules.select("digest", "fit"),
        ["digest"],
        row_bytes=3 * NARROW_ROW_BYTES + octet_length("fit.rule"),
    )
    best_matches = matches.groupBy("page").agg(F.max("fit").alias("fit"))
    verdict = coalesce("fit.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "page", "left").select(
        "page.*", "host", "path", "fit.rule", verdict
    )
