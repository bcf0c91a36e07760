"""PII detection and redaction using gradient-boosted trees over candidate spans.

Generators produce candidate spans, and the trees score each one on its format and context.
Isotonic regression on held-out candidates calibrates the scores into probabilities, and a
probability threshold selects the spans to redact. The fitted trees are compiled to a column
expression, so a corpus is processed in one pass of built-in functions, without a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from ordertide.llm.columns import let, text_or_empty, prefix_scan, with_text
from ordertide.llm.pii_candidates import KINDS, candidate_features, find_pii_candidates
from ordertide.llm.pii_examples import create_seed_examples
from ordertide.sources.workspace import materialized

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree ensemble as SQL over a feature array `x`, with its calibration curve.

    A candidate is selected if its calibrated probability of being PII is at least `confidence`.
    `confidence_by_kind` overrides that threshold for individual kinds.
    """

    trees: str
    margins: tuple[float, ...]
    probabilities: tuple[float, ...]
    confidence: float = 0.7
    confidence_by_kind: Mapping[str, float] = field(default_factory=dict)

    def threshold(self, kind: str) -> float:
        """Return the minimum margin at which a candidate of this kind is selected."""
        min_confidence = self.confidence_by_kind.get(kind, self.confidence)
        index = int(np.searchsorted(self.probabilities, min_confidence))
        if index in (0, len(self.margins)):
            return -np.inf if index == 0 else np.inf
        segment = slice(index - 1, index + 1)
        return float(
            np.interp(
                min_confidence, self.probabilities[segment], self.margins[segment]
            )
        )

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in a text as (start, end, kind, base flag), sorted by start.

        Base spans are always kept. Other spans are dropped if nested within a selected span. Null
        and empty texts have no spans.
        """
        thresholds = map_from_arrays(lit([*KINDS]), lit([*map(self.threshold, KINDS)]))

        def is_selected(candidate: Column) -> Column:
            margin = _margin(self.trees, candidate_features(candidate))
            return candidate["base"] | (margin >= thresholds[candidate["kind"]])

        return _drop_nested_spans(F.filter(find_pii_candidates(text), is_selected))


def _margin(ensemble_sql: str, features: Column) -> Column:
    return call_function("transform", array(features), expr(f"x -> {ensemble_sql}"))[0]


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of `end` over spans sorted by start."""
    return prefix_scan(spans["end"], greatest)


def _drop_nested_spans(candidates: Column) -> Column:
    def with_sort_key(candidate: Column) -> Column:
        span = candidate.dropFields("valid", "value", "before", "after")
        return struct(
            candidate["start"],
            -candidate["end"],
            ~candidate["base"],
            span.alias("span"),
        )

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda s, i: s["base"] | (i == 0) | (s["end"] > get(max_ends, i - 1))
        )

    sorted_spans = sort_array(transform(candidates, with_sort_key))["span"]
    return sort_array(
        let(
            sorted_spans,
            lambda s: let(_running_max_end(s), lambda ends: drop_nested(s, ends)),
        )
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's debug lines (`If (feature 3 <= 0.5)`, `Else`, `Predict: 1`) to SQL."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {_tree_to_sql(lines)})"


def ensemble_to_sql(model: GBTClassificationModel) -> str:
    """Return the weighted sum of a model's trees as SQL over a feature array `x`."""
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def fit_pii_model(
    annotated_docs: DataFrame,
    max_candidates: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 6,
) -> PiiModel:
    """Fit a model on texts whose `spans` list the kind, start and end of all their PII.

    A candidate is labelled positive if it exactly matches a span. At most `max_candidates` are
    sampled, by a hash of their text. Three quarters of the texts are used to train the trees and
    the rest are held out for calibration.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        return struct(span["kind"], span["start"], span["end"]) == struct(
            candidate["kind"], candidate["start"], candidate["end"]
        )

    candidates = annotated_docs.withColumn(
        "candidate", explode(find_pii_candidates("text"))
    )
    labelled = candidates.select(
        xxhash64("text").alias("lot"),
        candidate_features(candidate).alias("x"),
        exists("spans", matches_candidate)
        .eqNullSafe(True)
        .cast("double")
        .alias("label"),
    )
    with materialized(labelled.orderBy("lot", "x").limit(max_candidates)) as sample:
        is_holdout = pmod("lot", 4) == 0
        if sample.select(is_holdout, "label").distinct().count() < 4:
            raise ValueError(
                "too few right and wrong candidates to fit and calibrate a model"
            )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, minInstancesPerNode=5
        )
        model = classifier.fit(
            sample.filter(~is_holdout).withColumn("features", array_to_vector("x"))
        )
        ensemble_sql = ensemble_to_sql(model)
        scored = sample.filter(is_holdout).select(
            "label", _margin(ensemble_sql, col("x")).alias("features")
        )
        calibration = IsotonicRegression().fit(scored)
    margins = calibration.boundaries.tolist()
    probabilities = calibration.predictions.tolist()
    return PiiModel(ensemble_sql, tuple(margins), tuple(probabilities))


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> PiiModel:
    """Fit a model on the synthetic seed examples. It is corpus-independent, so cached per session."""
    return fit_pii_model(create_seed_examples(spark))


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span in the text with `<KIND>`. Overlapping spans share one placeholder."""

    def replace_spans(pii_spans: Column, max_ends: Column, utf32: Column) -> Column:
        # UTF-32 allows direct indexing by code point; UTF-8 would require a scan from the start.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), (length(utf32) / 4).cast("int"))
        return concat(array_join(transform(pii_spans, build_segment), ""), suffix)

    def redact_or_null(pii_spans: Column) -> Column:
        utf32 = encode(text_or_empty(text), "UTF-32")
        redacted = let(
            _running_max_end(pii_spans),
            lambda ends: let(utf32, lambda b: replace_spans(pii_spans, ends, b)),
        )
        return when(size(pii_spans) > 0, redacted)

    return coalesce(let(spans, redact_or_null), text)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return all rows of `docs` with PII redacted. Null texts and texts without PII are unchanged."""
    return with_text(docs, redact("text", model.spans("text")))
